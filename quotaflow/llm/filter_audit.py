"""Which filter removes what, in every order in which filters can be applied.

Filters overlap, so what one removes depends on those before it.  Documents
are counted once by the set of filters they fail, a bit mask.  A recursive
query then builds all orders filter by filter and follows each mask through
them; it sees the masks only, so its size doesn't depend on the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.quality import SPACE
from quotaflow.session import materialize

# With seven filters the recursion would exceed Spark's default limit of a million rows.
MOST_FILTERS = 6

# Each level of the recursion puts one more unused filter behind every prefix, for every mask.  A mask that holds a
# bit applied before is gone by then.
ORDERS = """
WITH RECURSIVE cells AS (
    SELECT explode(sequence(0, shiftleft(1, length(:letters)) - 1)) AS mask
), unused AS (
    SELECT mask AS applied, letter, shiftleft(1, pos) AS bit
    FROM cells LATERAL VIEW posexplode(split(:letters, '')) AS pos, letter
    WHERE mask & shiftleft(1, pos) = 0
), steps (prefix, step, applied, mask, letter, kept, removed, redundant, unique_fails) AS (
    SELECT '', 0, 0, mask, '', 1, 0, 0, 0 FROM cells
    UNION ALL
    SELECT concat(prefix, unused.letter), step + 1, steps.applied | bit, mask, unused.letter,
        CAST(mask & (steps.applied | bit) = 0 AS INT), CAST(mask & (steps.applied | bit) = bit AS INT),
        CAST(mask & bit <> 0 AND mask & steps.applied <> 0 AS INT), CAST(mask = bit AS INT)
    FROM steps JOIN unused ON steps.applied = unused.applied
), orders AS (
    SELECT prefix AS filter_order, explode(sequence(1, step)) AS place FROM steps WHERE step = length(:letters) AND mask = 0
)
SELECT filter_order, step, mask, kept, removed, redundant, unique_fails,
    sum(removed) OVER (PARTITION BY mask, letter) AS shapley
FROM orders JOIN steps ON prefix = left(filter_order, place)
"""


def filter_outcomes(spark: SparkSession, letters: str) -> DataFrame:
    """What becomes of a document that fails the filters in ``mask``, at each step of each order (1 or 0 each).

    Bit 0 of ``mask`` stands for the first of ``letters``.  ``shapley`` says in
    how many orders the step's filter removes such a document.
    """
    if not 0 < len(letters) <= MOST_FILTERS or len(set(letters)) < len(letters):
        raise ValueError(f"give 1 to {MOST_FILTERS} different letters, not {letters!r}")
    return spark.sql(ORDERS, args={"letters": letters})


def audit_filters(failed: DataFrame, letters: str, part_col: str = "part", tallies: Sequence[str] = ()) -> DataFrame:
    """Counts of documents for every part, order of the filters and step.

    ``failed`` has a row per document with a boolean column per letter (null:
    passed).  ``kept`` passed all filters up to this step, ``removed`` failed
    first here, ``redundant`` also fail here but went before, ``unique_fails``
    fail no other filter.  ``shapley`` adds up what the step's filter removes
    over all orders.  For each boolean column in ``tallies``, ``<name>_lost``
    counts the removed documents that have it.  A table without rows gives none.
    """
    # At most 720 orders, 6 steps and 64 masks, so it can always be broadcast.
    outcomes = F.broadcast(filter_outcomes(failed.sparkSession, letters))
    mask = sum((F.coalesce(F.col(c), F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(letters)), F.lit(0))
    cells = failed.groupBy(F.col(part_col).alias("part"), mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("docs"), *[F.count_if(F.col(c)).alias(c) for c in tallies])
    total = lambda name: F.sum(F.col("docs") * F.col(name)).alias(name)
    return cells.join(outcomes, "mask").groupBy("part", "filter_order", "step").agg(
        *[total(name) for name in ("kept", "removed", "redundant", "unique_fails")],
        *[F.sum(F.col(c) * F.col("removed")).alias(f"{c}_lost") for c in tallies], total("shapley"))


def text_failures(text: Column, min_words: int = 50, min_distinct: int = 65, max_capitals: int = 5) -> dict[str, Column]:
    """Failures of filters A to D for a text: too short, too repetitive, too many capitals, odd symbols.

    ``min_distinct`` is in percent of the words, ``max_capitals`` in percent of the characters.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < min_words,
        "B": 100 * F.size(F.array_distinct(words)) < min_distinct * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > max_capitals * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Each document's ``id``, ``part`` (null: empty) and failures ``A`` to ``E``.

    ``E`` marks a text that a document with a smaller id has as well.  A null
    text counts as empty.  A document without an id never fails ``E``, nor
    makes others fail it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = materialize(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), *[c.alias(name) for name, c in text_failures(text).items()]),
        "filter-failures")
    # Joined by text and id, so a text with many copies isn't gathered in one task.
    first = measured.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    return measured.join(first, ["digest", "id"], "left").select(
        "id", "part", "A", "B", "C", "D", (F.col("id").isNotNull() & F.col("first").isNull()).alias("E"))
