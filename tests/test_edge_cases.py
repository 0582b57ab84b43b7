"""Edge cases: input order, absent optional columns, layout, repartitioning."""

import datetime as dt

from pyspark.sql import functions as F

from quotaflow import jobs
from quotaflow.plans import master as ms
from quotaflow.sources import loaders
from quotaflow.sources.tables import read_table
from tests.compare import assert_same


def test_scan_order_decides_without_export_sequence(spark, tmp_path):
    path = str(tmp_path / "acc")
    rows = [(1, "first", "East"), (2, "only", "West"), (1, "second", "East")]
    spark.createDataFrame(rows, "Account_ID bigint, Account_Name string, Territory string").coalesce(1).write.parquet(
        path)
    got = {r.Account_ID: r.Account_Name for r in loaders.load_accounts(spark.read.parquet(path)).collect()}
    assert got == {1: "first", 2: "only"}


def test_contacts_without_phone_or_email(spark):
    accounts = spark.createDataFrame([(1, "A", "East", 1)],
                                     "Account_ID bigint, Account_Name string, Territory string, Export_Seq bigint")
    contacts = spark.createDataFrame([(5, 1, "Pat", 1)],
                                     "Contact_ID bigint, Account_ID bigint, Full_Name string, Export_Seq bigint")
    row = ms.build_master(accounts, contacts).first()
    assert (row.Full_Name, row.Phone, row.Email) == ("Pat", None, None)


def test_results_survive_repartitioning(spark, sf01, tmp_path):
    shuffled = str(tmp_path / "shuffled")
    for name in ("prospects", "call_log", "comp_plan"):
        read_table(spark, sf01, name).repartition(7, F.rand(5)).write.parquet(f"{shuffled}/{name}.parquet")
    for job in ("call_sheet", "prioritize_prospects", "compensation_all_months", "daily_report_all_days"):
        a = [tuple(r) for r in getattr(jobs, job)(spark, sf01).collect()]
        b = [tuple(r) for r in getattr(jobs, job)(spark, shuffled).collect()]
        if job == "daily_report_all_days":
            a = [r[:8] + (str(r[8]), str(r[9])) for r in a]
            b = [r[:8] + (str(r[8]), str(r[9])) for r in b]
        assert_same(a, b, job)


def test_sheet_has_no_rep_over_cap_on_data(spark, sf01):
    sheet = jobs.call_sheet(spark, sf01)
    assert sheet.groupBy("Rep_Name").count().agg(F.max("count")).first()[0] <= 25
    assert sheet.where(F.col("Rep_Name").isNull()).count() == 0


def test_master_keys_are_unique(spark, sf01):
    master = jobs.build_master(spark, sf01)
    assert master.count() == master.select("Account_ID").distinct().count()
