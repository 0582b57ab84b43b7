"""Documents rearranged so that a model learns to fill in their middle.

A text is cut at two line ends into prefix, middle and suffix, and the middle
goes last.  The line ends of a text form a compressed set: containers for
65,536 positions each, stored in the smallest of three forms.  Counts per
container lead straight to the one that holds the line end asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotaflow.llm.text import arrow_column, struct_array, utf8

CONTAINER_BITS = 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")])


class ArrayContainer(NamedTuple):
    """Few positions: a sorted list."""

    values: np.ndarray

    def select(self, rank: int) -> int:
        return int(self.values[rank])


class RunContainer(NamedTuple):
    """Positions in a row: where each run starts, and how many positions lie before it."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, rank: int) -> int:
        run = np.searchsorted(self.before, rank, side="right") - 1
        return int(self.starts[run]) + rank - int(self.before[run])


class BitmapContainer(NamedTuple):
    """Many scattered positions: a bit for each."""

    words: np.ndarray

    def select(self, rank: int) -> int:
        counts = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        word = np.searchsorted(counts, rank, side="right")
        inside = rank - (int(counts[word - 1]) if word else 0)
        bits = np.flatnonzero(np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little"))
        return int(word) * 64 + int(bits[inside])


def container(low: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
    """The smallest container for sorted distinct positions below 65,536."""
    first = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    sizes = {ArrayContainer: 2 * len(low), RunContainer: 4 * len(first), BitmapContainer: 1 << (CONTAINER_BITS - 3)}
    kind = min(sizes, key=sizes.get)
    if kind is RunContainer:
        return RunContainer(low[first].astype(np.uint16), first.astype(np.uint16))
    if kind is ArrayContainer:
        return ArrayContainer(low.astype(np.uint16))
    bits = np.zeros(1 << CONTAINER_BITS, bool)
    bits[low] = True
    return BitmapContainer(np.packbits(bits, bitorder="little").view(np.uint64))


class BoundarySet:
    """A sorted set of positions in a text, from which the k-th is found without unpacking the others."""

    def __init__(self, positions: np.ndarray):
        high = positions >> CONTAINER_BITS
        cuts = np.flatnonzero(np.diff(high, prepend=-1))
        self.keys = high[cuts]
        self.containers = [container(part & ((1 << CONTAINER_BITS) - 1)) for part in np.split(positions, cuts[1:])] if len(cuts) else []
        # How many positions the containers up to each one hold.
        self.cumulative = np.r_[cuts[1:], len(positions)] if len(cuts) else np.zeros(0, np.int64)

    def __len__(self) -> int:
        return int(self.cumulative[-1]) if len(self.cumulative) else 0

    def select(self, rank: int) -> int:
        """The position with ``rank`` smaller ones."""
        at = int(np.searchsorted(self.cumulative, rank, side="right"))
        inside = rank - (int(self.cumulative[at - 1]) if at else 0)
        return (int(self.keys[at]) << CONTAINER_BITS) + self.containers[at].select(inside)


def line_ends(data: np.ndarray) -> BoundarySet:
    """The ends of all lines of a text in bytes; the last line may lack its line break."""
    ends = np.flatnonzero(data == 10) + 1
    if len(data) and data[-1] != 10:
        ends = np.append(ends, len(data))
    return BoundarySet(ends)


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def line_cuts(text: Column, first_draw: Column, second_draw: Column) -> Column:
    """The number of lines ``n`` of a text and two cuts between lines, ``first`` and ``second``, in characters.

    Each draw is a non-negative number that picks one of the ``n + 1`` places
    before, between and after the lines.  A null text has none, so both cuts are 0.
    """

    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            data, offsets = utf8(texts)
            found = []
            for row, (a, b) in enumerate(zip(*(d.to_pylist() for d in draws))):
                whole = data[offsets[row]:offsets[row + 1]]
                ends = line_ends(whole)
                low, high = (ends.select(k - 1) if k else 0 for k in sorted((a % (len(ends) + 1), b % (len(ends) + 1))))
                first = _characters(whole[:low])
                found.append((len(ends), first, first + _characters(whole[low:high])))
            yield struct_array(dict(zip(CUTS.names, zip(*found))) if found else dict.fromkeys(CUTS.names, ()), CUTS)

    return arrow_column(cut, CUTS, text, first_draw, second_draw)


def draws(id_col: Column, seed: int, count: int) -> list[Column]:
    """``count`` (at most 8) random numbers below 2^32 that depend on the id and the seed only (null id: empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 100, suffix_first: int = 50, seed: int = 7
) -> DataFrame:
    """Each document's id, number of lines ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of those
    in the form ``spm`` (suffix, prefix, middle), the others as ``psm``.  The
    rest stay ``plain`` and have null lengths, as do empty and null texts and
    those that hold a marker already.  Rows that share an id are cut alike.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.array(*draws(F.col(id_col), seed, 4)).alias("h"))
    h = F.col("h")
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = F.when((F.col("text") == "") | marked | (h[2] % 100 >= percent), "plain").when(
        h[3] % 100 < suffix_first, "spm").otherwise("psm")
    cut = rows.select("id", "text", form.alias("form"), line_cuts(F.col("text"), h[0], h[1]).alias("c"))
    first, second = F.col("c.first").cast("int"), F.col("c.second").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.char_length("text"))
    output = F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)).when(
        F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    ).otherwise(F.col("text"))
    moved = F.col("form") != "plain"
    return cut.select(
        F.col("id").alias(id_col), F.col("c.n").alias("n"), "form", F.when(moved, F.col("c.first")).alias("prefix_chars"),
        F.when(moved, F.col("c.second") - F.col("c.first")).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
