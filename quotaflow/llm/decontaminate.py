"""Finds test questions that leaked into training documents.

The test items form a small inverted index with BM25 weights.  Every passage of
every document is a query against it: block-max WAND skips the blocks of items,
and within a block the items, whose upper bounds can't reach the threshold, and
returns all that do.  A retrieved item counts as leaked if the passage also has
the words of its question and its answer in order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quotaflow.llm.text import ALNUM_WORDS, RollingHash, arrow_column, utf8, word_codes

SHINGLE = 5
ITEMS_PER_BLOCK = 16
SLOT_BITS = 16
# Items are indexed and sent to the tasks in shares of about this many.
SHARE_ITEMS = 2000
# A passage is this many chunks long, and one starts at each chunk.
CHUNKS = 5
K1, B = 1.2, 0.75
END = float("inf")

LEAKS = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("first_word", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("question_overlap", T.DoubleType()),
    T.StructField("answer_overlap", T.DoubleType()),
]))


def _words(text: str) -> list[bytes]:
    return pc.utf8_lower(pa.scalar(text)).as_py().encode().translate(ALNUM_WORDS).split()


def words_in_order(part: list[bytes], passage: list[bytes]) -> int:
    """The most words of ``part`` that stand in order in a stretch of ``passage`` of at most twice its length.

    This is the longest common subsequence, with a bit for each word of ``part``
    that is cleared once the word is matched.  Every stretch of up to one and a
    half times the length of ``part`` is compared as a whole.
    """
    places: dict[bytes, int] = {}
    for i, word in enumerate(part):
        places[word] = places.get(word, 0) | 1 << i
    hits = [(at, places[word]) for at, word in enumerate(passage) if word in places]
    starts, full, most = [at for at, _ in hits], (1 << len(part)) - 1, 0
    step = -(-len(part) // 2)
    for lo in range(0, max(1, len(passage) - len(part)), step):
        own = hits[bisect_left(starts, lo):bisect_left(starts, lo + 2 * len(part))]
        if len(own) > most:
            free = full
            for _, place in own:
                matched = free & place
                free = (free + matched) | (free - matched)
            most = max(most, len(part) - (free & full).bit_count())
    return most


def _stands_in(part: list[bytes], passage: list[bytes]) -> bool:
    """Whether all words of ``part`` stand in ``passage`` one after another."""
    return b" " + b" ".join(part) + b" " in b" " + b" ".join(passage) + b" "


def words_found(part: list[bytes], passage: list[bytes], size: int = SHINGLE) -> int:
    """How many words of ``part`` are in ``passage``: in order and close together, or in unbroken runs of ``size``.

    The order survives changed words, the runs survive moved sentences; the larger count holds.
    """
    if not part:
        return 0
    size = min(size, len(part))
    found = set(zip(*(passage[i:] for i in range(size))))
    covered = bytearray(len(part))
    for i in range(len(part) - size + 1):
        if tuple(part[i:i + size]) in found:
            covered[i:i + size] = b"\1" * size
    run = sum(covered)
    return run if run == len(part) else max(run, words_in_order(part, passage))


class Totals(NamedTuple):
    """Number of test items and of their words, and how many items hold each word."""

    items: int
    words: int
    holding: Counter

    @classmethod
    def of(cls, items: Iterable[tuple[int, str, str]]) -> Totals:
        count, words, holding = 0, 0, Counter()
        for _, question, answer in items:
            own = _words(question) + _words(answer)
            if len(own) > 1:
                count, words = count + 1, words + len(own)
                holding.update(set(own))
        return cls(count, words, holding)


class BenchmarkIndex:
    """BM25 index of test items; scores are shares of what an item scores against itself.

    ``items`` has ``(item_id, question, answer)``; those of a single word are
    left out, since any text may hold it.  The weights are those of the whole benchmark, described by ``totals``
    if ``items`` is a share of it.
    """

    def __init__(self, items: list[tuple[int, str, str]], threshold: float, totals: Totals | None = None):
        self.threshold = threshold
        self.items = [p for p in ((i, _words(q), _words(a)) for i, q, a in items) if len(p[1]) + len(p[2]) > 1]
        totals = totals or Totals.of(items)
        counts = [Counter(q + a) for _, q, a in self.items]
        lengths = [sum(c.values()) for c in counts]
        self.longest = max(lengths, default=SHINGLE)
        mean = totals.words / max(1, totals.items)
        docs = Counter(w for c in counts for w in c)
        idf = {w: log(1 + (totals.items - totals.holding[w] + 0.5) / (totals.holding[w] + 0.5)) for w in docs}
        postings = defaultdict(list)
        for i, (own, length) in enumerate(zip(counts, lengths)):
            weights = {w: idf[w] * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean)) for w, n in own.items()}
            total = sum(weights.values())
            for w, weight in weights.items():
                postings[w].append((i, weight / total))
        # Of each word: by block, its items, their weights and the largest weight.
        self.postings: dict[bytes, dict[int, tuple[list, list, float]]] = {}
        for w, rows in postings.items():
            blocks = defaultdict(list)
            for i, weight in rows:
                blocks[i // ITEMS_PER_BLOCK].append((i, weight))
            self.postings[w] = {
                block: ([i for i, _ in own] + [END], [x for _, x in own], max(x for _, x in own))
                for block, own in blocks.items()
            }
        self._bound_blocks(docs, postings)

    def _bound_blocks(self, docs: Counter, postings: dict[bytes, list[tuple[int, float]]]) -> None:
        """Upper bounds of a word's weight in each block, by hashed word, to test many passages at once.

        The most frequent words are left out.  Instead the most that they add up
        to in any item of a block is granted to every passage, as long as that
        stays under half the threshold.
        """
        blocks = -(-len(self.items) // ITEMS_PER_BLOCK)
        together = np.zeros(blocks * ITEMS_PER_BLOCK)
        words = [w for w, _ in docs.most_common()]
        while words:
            items, weights = zip(*postings[words[0]])
            together[list(items)] += weights
            if together.max() > self.threshold / 2:
                together[list(items)] -= weights
                break
            words.pop(0)
        self.granted = together.reshape(blocks, ITEMS_PER_BLOCK).max(axis=1, initial=0)
        self.bounds = np.zeros((1 << SLOT_BITS, blocks), np.float32)
        if words:
            ends = np.cumsum([len(w) for w in words])
            codes = RollingHash(np.frombuffer(b"".join(words), np.uint8)).windows(np.r_[0, ends[:-1]], ends)
            for w, slot in zip(words, _slots(codes)):
                for block, (_, _, most) in self.postings[w].items():
                    self.bounds[slot, block] = max(self.bounds[slot, block], most)

    def search(self, words: set[bytes], block: int) -> Iterator[tuple[int, float]]:
        """All items of a block that score ``threshold`` or more against a passage with these words.

        The lists are kept in order of their next item.  The first item at which
        the largest weights add up to the threshold is the pivot: none before it
        can reach it.
        """
        lists = [self.postings[w][block] for w in words if w in self.postings and block in self.postings[w]]
        if sum(most for _, _, most in lists) < self.threshold:
            return
        cursors = [[items[0], 0, items, weights, most] for items, weights, most in lists]
        while True:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, END
            for cursor in cursors:
                bound += cursor[4]
                if bound >= self.threshold:
                    pivot = cursor[0]
                    break
            if pivot == END:
                return
            target = pivot
            if cursors[0][0] == pivot:
                score = sum(c[3][c[1]] for c in cursors if c[0] == pivot)
                if score >= self.threshold:
                    yield pivot, score
                target = pivot + 1
            for cursor in cursors:
                if cursor[0] >= target:
                    break
                cursor[1] = bisect_left(cursor[2], target, cursor[1])
                cursor[0] = cursor[2][cursor[1]]


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _likely(index: BenchmarkIndex, codes: np.ndarray, first_words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Row, first word, last word and block of all passages whose bounds reach the threshold.

    ``first_words`` has the first word of each row.  A passage is so long that
    any stretch of the length of an item lies in one.
    """
    size = -(-index.longest // (CHUNKS - 1))
    counts = -(-np.diff(first_words) // size)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = first_words[row] + size * place
    end = np.minimum(start + CHUNKS * size, first_words[row + 1])
    # A row's later passages that end where an earlier one does add nothing.
    whole = (place == 0) | (start + (CHUNKS - 1) * size < first_words[row + 1])
    for lo in range(0, len(row), 4096):
        own = slice(lo, min(lo + 4096 + CHUNKS - 1, len(row)))
        chunk_starts = start[own]
        last = min(first_words[row[own][-1] + 1], chunk_starts[-1] + size)
        sums = np.add.reduceat(
            index.bounds[_slots(codes[chunk_starts[0]:last])], chunk_starts - chunk_starts[0], axis=0, dtype=np.float64)
        sums = np.r_[np.zeros((1, sums.shape[1])), np.cumsum(sums, axis=0)]
        here = np.arange(lo, min(lo + 4096, len(row)))
        stop = np.minimum(here + CHUNKS, np.searchsorted(row, row[here], side="right"))
        bound = sums[stop - lo] - sums[here - lo] + index.granted + 1e-6
        for p, block in zip(*np.nonzero((bound >= index.threshold) & whole[here, None])):
            yield int(row[lo + p]), int(start[lo + p]), int(end[lo + p]), int(block)


def _leaks(index: BenchmarkIndex, column: pa.Array, min_question: float, min_answer: float) -> list[list[dict]]:
    data, offsets = utf8(pc.utf8_lower(column))
    codes, rows, starts, ends = word_codes(data, offsets)
    first_words = np.searchsorted(rows, np.arange(len(column) + 1))
    found: list[dict[int, dict]] = [{} for _ in range(len(column))]
    passage, known_at = [], None
    for row, lo, hi, block in _likely(index, codes, first_words):
        if known_at != lo:
            passage, known_at = data[starts[lo]:ends[hi - 1]].tobytes().translate(ALNUM_WORDS).split(), lo
            distinct = set(passage)
        for i, score in index.search(distinct, block):
            item_id, question, answer = index.items[i]
            in_question, in_answer = words_found(question, passage), words_found(answer, passage)
            asked = in_question / len(question) if question else 1.0
            told = in_answer / len(answer) if answer else 1.0
            missing = len(question) + len(answer) - in_question - in_answer
            if len(question) + len(answer) < SHINGLE:
                # So short an item is told from ordinary text only if it stands there word for word.
                if not _stands_in(question + answer, passage):
                    continue
            elif missing > 1 and (asked < min_question or told < min_answer):
                continue
            known = found[row].get(item_id)
            if known is None or (asked + told, score) > (known["question_overlap"] + known["answer_overlap"], known["score"]):
                found[row][item_id] = {
                    "item_id": item_id, "first_word": int(lo - first_words[row]), "score": min(score, 1.0),
                    "question_overlap": asked, "answer_overlap": told}
    return [list(own.values()) for own in found]


def find_leaks(
    text: Column, items: DataFrame, threshold: float = 0.7, min_question: float = 0.8, min_answer: float = 0.5
) -> Column:
    """The test items found in each text, with scores and the first word of the passage.

    ``items`` has ``item_id``, ``question`` and ``answer``; nulls are empty.  An
    item is found if a passage reaches ``threshold`` of the item's own BM25
    score and has the given shares of the words of its question and answer, in
    order or in runs of five.  One missing word in all is always forgiven, since
    it can be a large share of a short part; but an item of under five words has
    to stand in the text word for word.  Items are sent to the tasks in shares of
    bounded size, with weights taken over all of them.  A null or empty text has no leaks.
    """
    items = items.select(
        F.col("item_id").cast("long"), F.coalesce("question", F.lit("")).alias("question"),
        F.coalesce("answer", F.lit("")).alias("answer")).distinct()
    shares = -(-items.count() // SHARE_ITEMS) or 1
    totals = Totals.of(items.toLocalIterator())

    def leaks_of(share: int) -> Column:
        own = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(shares)) == share).collect()
        index = BenchmarkIndex(sorted(tuple(r) for r in own), threshold, totals)

        def emit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in batches:
                yield pa.array(_leaks(index, column, min_question, min_answer), to_arrow_type(LEAKS))

        return arrow_column(emit, LEAKS, text)

    return F.concat(*map(leaks_of, range(shares)))


def split_items(benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Items of one text each, taken apart: the last sentence is the answer, what stands before it the question."""
    parts = r"(?s)^(.*[.!?])\s+(\S.*)$"
    text = F.coalesce(F.col(text_col), F.lit(""))
    two = text.rlike(parts)
    return benchmark.select(
        "item_id", F.when(two, F.regexp_extract(text, parts, 1)).otherwise(text).alias("question"),
        F.when(two, F.regexp_extract(text, parts, 2)).otherwise("").alias("answer"))
