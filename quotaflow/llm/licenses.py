"""Search for license notices that tolerates small edits.

A notice that may carry up to ``e`` edits is cut into ``e + 1`` pieces: however
the edits fall, one piece stays intact.  An Aho-Corasick automaton finds all
pieces of all notices in one pass over the text.  Only around such a hit does
the ``regex`` library match the whole notice with a bounded number of errors
and report where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import types as T

from quotaflow.llm.text import ALNUM_WORDS, arrow_column, byte_texts, struct_array


class Notice(NamedTuple):
    label: str
    words: str
    edits: int
    # A start of the notice that begins a word and carries no edits, as short words are soon mistaken for others.
    fixed: str = ""
    # A last word that ends with the match and has one letter too many at most, so that it isn't taken for a longer one.
    last: str = ""


# Names of licenses, matched word for word.
PHRASES = (
    Notice("mit", "mit license", 0),
    Notice("apache", "apache license", 0),
    Notice("gpl", "general public license", 0),
)
# The same names and lines by which texts declare a license, matched with about one edit per ten characters.
NOTICES = (
    Notice("mit", "mit license", 1, "mit ", "license"),
    Notice("apache", "apache license", 2, last="license"),
    Notice("gpl", "general public license", 2, last="license"),
    Notice("mit", "released under the mit license", 3),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 7),
    Notice("apache", "licensed under the apache license version 2 0", 4),
    Notice("gpl", "licensed under the gnu general public license", 4),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 7),
    Notice("cc", "licensed under cc by", 2),
    Notice("cc", "creative commons attribution", 2),
    Notice("reserved", "all rights reserved", 1),
)

SCAN = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("findings", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()),
        T.StructField("exact", T.BooleanType()),
        T.StructField("first_word", T.LongType()),
        T.StructField("last_word", T.LongType()),
        T.StructField("similarity", T.DoubleType()),
    ]))),
])


def _pieces(pattern: str, edits: int) -> Iterator[tuple[int, str]]:
    """The pattern cut into ``edits + 1`` pieces of about equal length, with their offsets."""
    cuts = [len(pattern) * i // (edits + 1) for i in range(edits + 2)]
    return ((a, pattern[a:b]) for a, b in zip(cuts, cuts[1:]))


class NoticeFinder:
    """Finds notices in a text given as words joined by single spaces, with a space at either end."""

    def __init__(self, notices: tuple[Notice, ...]):
        import ahocorasick
        import regex

        self.notices = notices
        # A phrase includes the spaces around it, so it starts and ends with whole words.
        patterns = [n.words if n.edits else f" {n.words} " for n in notices]
        self._lengths = [len(p) for p in patterns]
        self._fuzzy = [regex.compile(self._expression(n), regex.BESTMATCH) for n in notices]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for i, (notice, pattern) in enumerate(zip(notices, patterns)):
            for offset, piece in _pieces(pattern, notice.edits):
                seeds.setdefault(piece, []).append((i, offset))
        self._automaton = ahocorasick.Automaton()
        for piece, uses in seeds.items():
            self._automaton.add_word(piece, (len(piece), uses))
        self._automaton.make_automaton()

    @staticmethod
    def _expression(notice: Notice) -> str:
        middle = notice.words[len(notice.fixed):len(notice.words) - len(notice.last)]
        return (
            (f"(?<= ){notice.fixed}" if notice.fixed else "") + (f"(?:{middle}){{e<={notice.edits}}}" if middle else "")
            + (f"(?:{notice.last}){{i<=1,d<={notice.edits},s<={notice.edits},e<={notice.edits}}}(?= )" if notice.last else ""))

    def _matches(self, i: int, starts: list[int], text: str) -> list[tuple[int, int, int, int]]:
        """Matches of a notice that may begin near ``starts``; of overlapping ones that with the fewest edits.

        Each search is limited to a stretch little longer than the notice, so a
        text that repeats a notice takes time in proportion to its length.
        """
        length, slack = self._lengths[i], self.notices[i].edits
        found: list[tuple[int, int, int, int]] = []

        def search(lo: int, hi: int) -> None:
            if hi - lo >= length - slack and (m := self._fuzzy[i].search(text, lo, hi)) and sum(m.fuzzy_counts) <= slack:
                found.append((i, m.start(), m.end(), sum(m.fuzzy_counts)))

        starts = sorted(starts)
        first = 0
        for k in range(1, len(starts) + 1):
            if k < len(starts) and starts[k] - starts[first] <= 2 * slack:
                continue
            # One more character, to see that the last word ends.
            lo, hi = max(0, starts[first] - slack), min(len(text), starts[k - 1] + length + slack + 1)
            first, before = k, len(found)
            search(lo, hi)
            if len(found) == before or before == 0 or found[-1][1] >= found[-2][2]:
                continue
            new, old = found.pop(), found.pop()
            free = found[-1][2] if found else 0
            if new[3] < old[3]:
                search(max(free, old[1] - slack), new[1])
                found.append(new)
            else:
                found.append(old)
                search(old[2], hi)
        return found

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """``(notice, start, end, edits)`` of every match, by start."""
        near: dict[int, list[int]] = {}
        found = []
        for last, (length, uses) in self._automaton.iter(text):
            for i, offset in uses:
                start = last + 1 - length - offset
                if self.notices[i].edits:
                    near.setdefault(i, []).append(start)
                else:
                    found.append((i, start, start + self._lengths[i], 0))
        for i, starts in near.items():
            found += self._matches(i, starts, text)
        return sorted(found, key=lambda x: (x[1], x[0]))


def scan_licenses(text: Column, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES) -> Column:
    """Word count and license findings of each text.

    ``phrases`` are found as consecutive whole words (``exact``), ``notices``
    with up to their number of character edits.  Words are runs of letters and
    digits, compared in lower case (A-Z).  A finding has its label, its first
    and last word counted from 0, and its similarity: 1 less the edited share.
    A null or empty text has no words and no findings.
    """
    catalogue = tuple(phrases) + tuple(notices)

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = NoticeFinder(catalogue)
        for column in batches:
            counts, findings = [], []
            for raw in byte_texts(column):
                words = raw.translate(ALNUM_WORDS).split()
                joined = (b" " + b" ".join(words) + b" ").decode("latin-1")
                rows, at, word = [], 1, 0
                for i, start, end, edits in finder.find(joined):
                    start += joined[start] == " "
                    end -= joined[end - 1] == " "
                    word += joined.count(" ", at, start) if start >= at else -joined.count(" ", start, at)
                    at = start
                    rows.append({
                        "label": catalogue[i].label, "exact": not catalogue[i].edits, "first_word": word,
                        "last_word": word + joined.count(" ", start, end),
                        "similarity": 1 - edits / len(catalogue[i].words),
                    })
                counts.append(len(words))
                findings.append(rows)
            yield struct_array({"n_words": counts, "findings": findings}, SCAN)

    return arrow_column(scan, SCAN, text)
