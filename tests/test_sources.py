"""CSV exports, the pay-plan document and writers."""

import json
import math

import pytest
from pyspark.sql import functions as F

from quotaflow.plans.call_sheet import call_sheet
from quotaflow.sources.comp_plan import read_plan_json
from quotaflow.sources.csv import ACCOUNT_CSV_TYPES, read_csv_typed, write_csv
from quotaflow.sources.sinks import write_by_key
from quotaflow.sources.tables import read_table
from tests.compare import assert_same

TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]


def test_csv_round_trip_of_odd_values(spark, tmp_path):
    # Made-up account rows with commas, quotes, line breaks, padding and missing-value tokens.
    rows = [
        (1, 'Smith, "Jr" & Co', " East ", "Ann\nLee", None, "Café", "2025-01-01", "N/A", float("nan"), 5000.9, 0.5, 1),
        (2, "  padded  ", "West", "", "x", "NA", "TBD", "#N/A", -1.0, None, 1e-7, 2),
        (None, "Ünïcödé ✓", None, None, None, None, None, None, 1e21, 5000.0, 12.5, 3),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{k} {v}" for k, v in ACCOUNT_CSV_TYPES.items()))
    path = str(tmp_path / "csv")
    write_csv(df.select(*reversed(df.columns)), path)
    back = read_csv_typed(spark, path, ACCOUNT_CSV_TYPES, required=["Account_ID"])
    assert back.columns == list(ACCOUNT_CSV_TYPES)
    # Reading two columns of them must not tear a record at its line break.
    assert back.select("Account_ID", "Territory").count() == len(rows)

    def expected(v):
        if isinstance(v, str) and (v == "" or v in TOKENS):
            return None
        if isinstance(v, float) and math.isnan(v):
            return None
        return v

    assert_same([tuple(r) for r in back.collect()], [tuple(expected(v) for v in r) for r in rows], "csv")


def test_csv_of_all_accounts(spark, sf01, tmp_path):
    accounts = read_table(spark, sf01, "accounts")
    path = str(tmp_path / "accounts")
    write_csv(accounts, path)
    back = read_csv_typed(spark, path, ACCOUNT_CSV_TYPES)
    cleaned = accounts.select(*[
        F.when(~F.col(c).isin(*TOKENS) & (F.col(c) != ""), F.col(c)).alias(c) if t == "string"
        else F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if t == "double" else F.col(c)
        for c, t in ACCOUNT_CSV_TYPES.items()])
    assert_same([tuple(r) for r in back.collect()], [tuple(r) for r in cleaned.collect()], "accounts csv")


def test_csv_missing_file_and_columns(spark, tmp_path):
    with pytest.raises(Exception):
        read_csv_typed(spark, str(tmp_path / "nothing.csv"), ACCOUNT_CSV_TYPES).collect()
    path = str(tmp_path / "thin")
    write_csv(spark.createDataFrame([(1,)], "Account_ID bigint"), path)
    with pytest.raises(ValueError, match="Account_Name, Territory"):
        read_csv_typed(spark, path, ACCOUNT_CSV_TYPES, required=["Account_ID", "Account_Name", "Territory"])


def test_plan_json(spark, tmp_path):
    doc = {"territories": {"East": {"retention_weight": 0.6, "acquisition_weight": 0.4, "retention_goal": 50000,
                                    "acquisition_goal": 30000, "base_rate": 0.08},
                           "West": {"retention_weight": 0.5, "acquisition_weight": 0.5, "base_rate": 0.1}}}
    path = tmp_path / "plan.json"
    path.write_text(json.dumps(doc, indent=2))
    got = {r.Territory: tuple(r)[1:] for r in read_plan_json(spark, str(path)).collect()}
    assert got == {"East": (0.6, 0.4, 50000.0, 30000.0, 0.08), "West": (0.5, 0.5, None, None, 0.1)}


def test_write_by_key_replaces_only_written_keys(spark, tmp_path):
    path = str(tmp_path / "out")
    write_by_key(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), path, "k")
    write_by_key(spark.createDataFrame([("b", 3)], "k string, v int"), path, "k")
    write_by_key(spark.createDataFrame([], "k string, v int"), path, "k")
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v").collect()) == [("a", 1), ("b", 3)]
    write_by_key(spark.createDataFrame([("c", 4)], "k string, v int"), path, "k", covered=["b", "c", "d"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v").collect()) == [("a", 1), ("c", 4)]


def test_runner_takes_csv_exports_with_line_breaks(spark, sf01, tmp_path):
    from quotaflow import cli

    folder = str(tmp_path / "exports")
    tables = {name: read_table(spark, sf01, name) for name in ("accounts", "contacts", "activities", "prospects", "call_log", "comp_plan")}
    # Made-up names with a line break, a quote and a comma in every seventh listing.
    tables["prospects"] = tables["prospects"].withColumn("Prospect_Name", F.expr(
        """if(Prospect_ID % 7 = 0, concat('Line one\\nline "two", ', Prospect_ID), Prospect_Name)"""))
    for name, table in tables.items():
        write_csv(table, f"{folder}/{name}.csv")
    out = str(tmp_path / "sheet")
    assert cli.main(["call_sheet", folder, out, "--day", "2025-12-30"]) == 0
    key = ["Prospect_ID", "Prospect_Name", "Combined_Score"]
    expected = call_sheet(tables["prospects"], "2025-12-30 00:00:00").select(*key)
    assert_same(spark.read.parquet(out).select(*key).collect(), expected.collect(), "sheet from csv")
    assert expected.where(F.col("Prospect_Name").contains("\n")).count() > 0

    published = str(tmp_path / "published")
    assert cli.main(["daily_run", folder, published, "--day", "2025-12-30"]) == 0
    assert spark.read.parquet(f"{published}/call_sheets/sheet/Run_Date=2025-12-30").count() == expected.count()
    with pytest.raises(SystemExit):
        cli.main(["daily_run", folder, published])
