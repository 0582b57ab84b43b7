"""Shared helpers: whole texts as bytes, words, hashes of byte windows, Arrow column functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Texts vary from a word to many megabytes, so batches sent to Python are limited by bytes, not rows.
BATCH_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """A table of the data folder, with Arrow batches of the session held to ``BATCH_BYTES``."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def lower_words_table(is_word: Callable[[int], bool]) -> bytes:
    """Translation table: A-Z to lower case, ASCII characters outside words to a space, other bytes kept."""
    lowered = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
    return bytes(b if b >= 128 or is_word(b) else 32 for b in lowered)


# Letters and digits form words; so does everything outside ASCII.
ALNUM_WORDS = lower_words_table(lambda b: 48 <= b <= 57 or 97 <= b <= 122)
# Everything but white space forms words.
SPACED_WORDS = lower_words_table(lambda b: b != 32 and not 9 <= b <= 13)


def byte_texts(column: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes (null: empty)."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column laid end to end, and the offsets between its rows (null: empty)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


class RollingHash:
    """64-bit polynomial hashes of any window of a byte block, each in constant time.

    A byte stands for a random 64-bit code, a window for the sum of its codes
    times powers of an odd base, so equal bytes hash alike wherever they stand.
    """

    BASE = 0x9E3779B97F4A7C15
    CODES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, block: np.ndarray):
        size = len(block) + 1
        if len(self._powers) < size:
            type(self)._powers = self._series(self.BASE, size)
            type(self)._inverse = self._series(pow(self.BASE, -1, 1 << 64), size)
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(self.CODES[block] * self._powers[:size - 1], out=self._sums[1:])

    @staticmethod
    def _series(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def windows(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the windows ``[first, end)``."""
        return mixed((self._sums[end] - self._sums[first]) * self._inverse[first])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all windows of one length, by start."""
        count = len(self._sums) - length
        return mixed((self._sums[length:] - self._sums[:count]) * self._inverse[:count])


def mixed(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values that spreads the entropy over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def arrow_column(fn: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], kind: T.DataType, *columns: Column) -> Column:
    """A column made by a function with type hints over the Arrow batches of a partition."""
    return F.arrow_udf(fn, kind)(*columns)


def struct_array(fields: dict[str, object], kind: T.StructType) -> pa.Array:
    """Struct rows out of one sequence per field, typed like ``kind``."""
    arrays = [pa.array(fields[f.name], to_arrow_type(f.dataType)) for f in kind.fields]
    return pa.StructArray.from_arrays(arrays, names=kind.names)


def word_codes(
    data: np.ndarray, offsets: np.ndarray, table: bytes = ALNUM_WORDS, longest: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every lower-cased word of texts laid end to end: its hash, row, first byte and end.

    With ``longest``, a word is hashed by that many bytes at its start only.
    """
    data = np.frombuffer(table, np.uint8)[data]
    inside = np.r_[False, data != 32, False]
    starts_row = np.zeros(len(data) + 1, bool)
    starts_row[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | starts_row))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | starts_row))
    if longest:
        ends = np.minimum(ends, starts + longest)
    codes = np.zeros(len(starts), np.uint64)
    for part in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts >> 19)) + 1):
        if len(part):
            lo = starts[part[0]]
            codes[part] = RollingHash(data[lo:ends[part[-1]]]).windows(starts[part] - lo, ends[part] - lo)
    return codes, np.searchsorted(offsets, starts, side="right") - 1, starts, ends


def row_sums(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sums of ``values`` (one line each) by row number; ``rows`` ascends, and rows without values get 0."""
    out = np.zeros((count, *values.shape[1:]), np.float64)
    if len(rows):
        first = np.flatnonzero(np.r_[True, np.diff(rows) != 0])
        out[rows[first]] = np.add.reduceat(values, first, axis=0)
    return out
