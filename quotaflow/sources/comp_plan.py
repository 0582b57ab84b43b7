"""The territory pay plan.

A plan gives, per territory, the retention and acquisition weights, the two
monthly goals and the base commission rate.  It comes as a table (one row per
territory) or as a JSON document ``{"territories": {name: {field: value}}}``.
A rule without a rate or a weight is rejected; an absent goal is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_FIELDS = ["retention_weight", "acquisition_weight", "retention_goal", "acquisition_goal", "base_rate"]
REQUIRED_RULE_FIELDS = ["retention_weight", "acquisition_weight", "base_rate"]

# Rule applied to a territory the plan does not name.
FALLBACK_RULE = {
    "retention_weight": 0.6,
    "acquisition_weight": 0.4,
    "retention_goal": 50000.0,
    "acquisition_goal": 30000.0,
    "base_rate": 0.08,
}

_JSON_SCHEMA = (
    "territories map<string, struct<retention_weight: double, acquisition_weight: double, "
    "retention_goal: double, acquisition_goal: double, base_rate: double>>"
)


def validate_plan(plan: DataFrame) -> DataFrame:
    """Typed plan rows.  Reading a rate or weight of a rule that lacks one raises an error.

    The check sits inside the rate and weight columns themselves, so it runs
    wherever the rule is used and cannot be pruned away.
    """
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_RULE_FIELDS])
    bad = F.lit(False)
    for c in REQUIRED_RULE_FIELDS:
        bad = bad | F.col(c).isNull()
    message = F.concat(
        F.lit("pay rule for territory "), F.coalesce(F.col("Territory"), F.lit("<null>")), F.lit(" lacks "), missing
    )
    failure = F.when(bad, F.raise_error(message)).cast("double")
    return plan.select(
        F.col("Territory").cast("string").alias("Territory"),
        *[
            (F.coalesce(failure, F.col(c).cast("double")) if c in REQUIRED_RULE_FIELDS else F.col(c).cast("double"))
            .alias(c)
            for c in RULE_FIELDS
        ],
    )


def read_plan_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON pay plan into one row per territory."""
    doc = spark.read.schema(_JSON_SCHEMA).option("multiLine", True).json(path)
    rules = doc.select(F.explode("territories").alias("Territory", "rule"))
    return rules.select("Territory", *[F.col(f"rule.{c}").alias(c) for c in RULE_FIELDS])
