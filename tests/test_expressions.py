"""Rounding, date parsing and day counting expressions."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from quotaflow.functions.dates import crm_timestamp, days_between
from quotaflow.functions.rounding import round_exact, round_scaled_even


def _values():
    grid = [i / 1000 for i in range(0, 10001)]
    rng = random.Random(7)
    noise = [rng.uniform(-50, 50) for _ in range(3000)]
    products = [a * w for a in (2.675, 3.725, 5.125, 1.005, 0.125) for w in (0.4, 0.35, 0.25, 1.0)]
    return grid + noise + products + [0.0, -0.0, -2.675, 1e-9]


def test_round_exact_matches_python_round(spark):
    values = _values()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_exact(F.col("x"), 2).alias("r2"), round_exact(F.col("x"), 1).alias("r1")).collect()
    for row in got:
        assert row.r2 == round(row.x, 2), row
        assert row.r1 == round(row.x, 1), row


def test_round_scaled_even_matches_numpy(spark):
    values = _values()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_scaled_even(F.col("x"), 2).alias("n2"), round_scaled_even(F.col("x"), 1).alias("n1"))
    for row in got.collect():
        assert row.n2 == float(np.round(np.float64(row.x), 2)), row
        assert row.n1 == float(np.round(np.float64(row.x), 1)), row


def test_known_ties():
    # 2.675 is stored just below the tie, 0.125 exactly on it.
    assert round(2.675, 2) == 2.67 and float(np.round(2.675, 2)) == 2.68


def test_known_ties_in_spark(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (0.375,)], "x double")
    got = [tuple(r) for r in df.select(round_exact(F.col("x"), 2), round_scaled_even(F.col("x"), 2)).collect()]
    assert got == [(2.67, 2.68), (0.12, 0.12), (0.38, 0.38)]


def test_date_rule(spark):
    cases = [
        ("2025-03-01", dt.datetime(2025, 3, 1)),
        (" 2025-03-01 ", dt.datetime(2025, 3, 1)),
        ("2025-03-01 13:45:10", dt.datetime(2025, 3, 1, 13, 45, 10)),
        ("2024-02-29", dt.datetime(2024, 2, 29)),
        ("2025-02-29", None),
        ("2025-02-30", None),
        ("03/14/2025", None),
        ("TBD", None),
        ("", None),
        ("   ", None),
        (None, None),
        ("2025-3-1", None),
        ("2025-03-01T10:00:00", None),
        ("2025-03-01 24:00:00", None),
        ("2025-03-01 23:59:60", None),
        ("2025-13-01", None),
        ("20250-03-01", None),
    ]
    df = spark.createDataFrame(cases, "s string, expected timestamp_ntz")
    for row in df.select("s", "expected", crm_timestamp("s").alias("got")).collect():
        assert row.got == row.expected, row


def test_date_rule_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on this day does not exist in New York; the wall-clock value must survive.
        df = spark.createDataFrame([("2025-03-09 02:30:00",)], "s string")
        assert df.select(crm_timestamp("s")).first()[0] == dt.datetime(2025, 3, 9, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_days_between_floors(spark):
    as_of = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    rows = [
        (dt.datetime(2025, 12, 31, 0, 0),), (dt.datetime(2025, 12, 31, 0, 0, 1),),
        (dt.datetime(2026, 1, 1, 1, 0),), (dt.datetime(2025, 12, 21),), (None,),
    ]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(days_between(F.col("t"), as_of)).collect()]
    assert got == [1, 0, -1, 11, None]


def test_date_rule_trims_unicode_space(spark):
    df = spark.createDataFrame([(" 2025-03-01　",), ("\t2025-03-01 10:00:00\n",)], "s string")
    got = [r[0] for r in df.select(crm_timestamp("s")).collect()]
    assert got == [dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 1, 10)]
