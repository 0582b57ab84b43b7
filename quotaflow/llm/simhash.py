"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``max_bits`` bits are linked, and linked
documents form a group.  To find the links without comparing all pairs, a
fingerprint is split into ``max_bits + 4`` blocks: two close ones agree on at
least four of them, so they meet in a join on some choice of four blocks
(about 43 of 64 bits for two bits).  The join then verifies the bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotaflow.llm.text import SPACED_WORDS, arrow_column, byte_texts
from quotaflow.operators.components import connected_components
from quotaflow.session import materialize

BITS = 64
SHARED_BLOCKS = 4


def _hashes(raw: bytes, shingle_words: int) -> np.ndarray:
    import xxhash

    words = raw.translate(SPACED_WORDS).split()
    if not words:
        return np.zeros(0, np.uint64)
    count = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*(words[i:i + count] for i in range(min(shingle_words, len(words))))))
    return np.array([digest(s, 42) for s in shingles], np.uint64)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles, as a signed long.

    Words are separated by white space and compared in lower case (A-Z).  A bit
    is set if it is set in over half of the shingles' XXH64 hashes (seed 42),
    repeated shingles counting each time.  A text shorter than a shingle is
    hashed whole; an empty or null text has fingerprint 0.
    """

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            out = np.zeros(len(column), np.int64)
            for row, raw in enumerate(byte_texts(column)):
                hashes = _hashes(raw, shingle_words)
                ones = np.zeros(BITS, np.int64)
                for at in range(0, len(hashes), 1 << 16):
                    part = np.ascontiguousarray(hashes[at:at + (1 << 16)]).view(np.uint8).reshape(-1, 8)
                    ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                out[row] = np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0]
            yield pa.array(out)

    return arrow_column(fingerprints, T.LongType(), text)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs of ``node`` whose ``fingerprint`` differs in 1 to ``max_bits`` bits.

    The fingerprints must be distinct, so a group of equal texts is one row.
    Each pair is reported once: by the first choice of blocks on which it agrees.
    A fingerprint has a bounded number of neighbours within ``max_bits`` bits
    (2,080 for two bits), so links grow in proportion to the fingerprints.
    """
    blocks = max_bits + SHARED_BLOCKS
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(cuts, cuts[1:])]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    choices = list(combinations(range(blocks), SHARED_BLOCKS))

    keys = F.array(*[
        F.struct(F.lit(i).alias("choice"),
                 F.col("fingerprint").bitwiseAND(F.lit(_union(signed, choice))).alias("block"))
        for i, choice in enumerate(choices)
    ])
    keyed = fingerprints.select("node", "fingerprint", F.inline(keys))
    a, b = keyed.alias("a"), keyed.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    agreeing = F.array(*[F.when(differing.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(signed)])
    first_choice = F.slice(F.array_compact(agreeing), 1, SHARED_BLOCKS)
    this_choice = F.element_at(F.array(*[F.array(*map(F.lit, c)) for c in choices]), F.col("a.choice") + 1)
    return a.join(
        b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.block") == F.col("b.block"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.bit_count(differing) <= max_bits)
    ).where(first_choice == this_choice).select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))


def _union(masks: list[int], choice: tuple[int, ...]) -> int:
    total = 0
    for i in choice:
        total |= masks[i]
    return total


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints at most ``max_bits`` bits apart, the document itself included.
    Documents without text share fingerprint 0 and are linked like any other.
    Rows that share an id are grouped each by its own text; a null id never
    names a group unless the group has no other.
    """
    prints = materialize(
        docs.select(F.col(id_col).alias("_id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")),
        "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("_id").alias("node"))
    distinct = materialize(distinct, "distinct-fingerprints")
    components = connected_components(fingerprint_links(distinct.where(F.col("node").isNotNull()), max_bits))
    named = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("_id").alias(id_col), "fingerprint", "component_id")
