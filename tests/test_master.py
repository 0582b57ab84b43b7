"""Account master, dedup, primary contact and data-quality findings."""

import pytest
from pyspark.sql import functions as F

from quotaflow.plans import master as ms
from quotaflow.sources import loaders
from tests.compare import assert_same

ACC = ("Account_ID bigint, Account_Name string, Territory string, Created_Date string, Last_Activity_Date string, "
       "Company_Size double, Revenue_Potential double, Export_Seq bigint")
CON = "Contact_ID bigint, Account_ID bigint, Full_Name string, Phone string, Email string, Export_Seq bigint"
ACT = "Activity_ID bigint, Account_ID bigint, Activity_Type string, Activity_Date string"


@pytest.fixture()
def accounts(spark):
    # Made-up account rows, including bad dates and repeated keys, for the test.
    return spark.createDataFrame([
        (1, "First", "East", "2026-03-01", "2026-02-30", 5000.9, 5000.9, 1),
        (1, "Later", "East", "x", "", None, None, 2),
        (None, "Null one", "West", None, None, float("nan"), -1.0, 3),
        (None, "Null two", "West", None, None, 2.0, 2.0, 4),
        (2, "Second", None, "2026-01-05 10:00:00", "2026-01-06", 10.0, 1.0, 5),
    ], ACC)


def test_first_record_survives(accounts):
    got = {r.Account_ID: r.Account_Name for r in loaders.load_accounts(accounts).collect()}
    assert got == {1: "First", None: "Null one", 2: "Second"}


def test_duplicate_count(spark, accounts):
    contacts = spark.createDataFrame([(10, 1, "a", None, None, 1)], CON)
    got = {r.dataset: (r.Rows, r.Keys, r.Duplicates) for r in ms.duplicate_count(accounts, contacts).collect()}
    assert got == {"accounts": (5, 3, 2), "contacts": (1, 1, 0)}


def test_primary_contact_lowest_id(spark):
    contacts = spark.createDataFrame(
        [(10, 1, "Ten", "1", None, 1), (9, 1, "Nine", "2", None, 2), (None, 1, "NoId", "3", None, 3),
         (9, 2, "Nine again", "4", None, 4), (5, None, "Orphan", "5", None, 5)], CON)
    got = {r.Account_ID: (r.Contact_ID, r.Full_Name) for r in ms.primary_contact(contacts).collect()}
    assert got == {1: (9, "Nine"), None: (5, "Orphan")}


def test_string_ids_order_as_text(spark):
    contacts = spark.createDataFrame([("10", "1", "Ten", None, None, 1), ("9", "1", "Nine", None, None, 2)],
                                     "Contact_ID string, Account_ID string, Full_Name string, Phone string, "
                                     "Email string, Export_Seq bigint")
    assert ms.primary_contact(contacts).first().Contact_ID == "10"


def test_build_master(spark, accounts):
    contacts = spark.createDataFrame([(7, None, "Null acct contact", None, None, 1), (8, 2, "Eight", "p", "e", 2)],
                                     CON)
    activities = spark.createDataFrame([
        (1, 2, "Call", "2025-05-01"), (1, 2, "Call", "2025-05-01"), (2, 2, "call", "2025-06-01 08:00:00"),
        (3, 2, "Meeting", "bad"), (4, None, "Call", "2025-01-01"), (5, 99, "Email", "2025-01-01"),
    ], ACT)
    master = ms.build_master(accounts, contacts, activities)
    rows = {r.Account_ID: r for r in master.collect()}
    assert len(rows) == 3
    a2 = rows[2]
    assert (a2.Total_Interactions, a2.Calls, a2.Emails, a2.Meetings) == (4, 2, 0, 1)
    assert str(a2.Last_Contact) == "2025-06-01 08:00:00" and a2.Full_Name == "Eight"
    assert rows[None].Full_Name == "Null acct contact"
    assert (rows[1].Company_Size, rows[1].Revenue_Potential, rows[1].Total_Interactions) == (5000, 5000, 0)
    assert rows[None].Company_Size == 0
    assert master.columns[-9:] == ["Full_Name", "Phone", "Email", "Total_Interactions", "Last_Contact",
                                   "First_Contact", "Calls", "Emails", "Meetings"]


def test_build_master_without_optional_inputs(accounts):
    rows = ms.build_master(accounts).collect()
    assert all(r.Full_Name is None and r.Total_Interactions == 0 and r.Last_Contact is None for r in rows)


def test_required_columns(spark):
    df = spark.createDataFrame([(1,)], "Account_ID bigint")
    with pytest.raises(ValueError, match="Account_Name, Territory"):
        ms.build_master(df)


def test_invalid_dates_and_quality_report(spark, accounts):
    activities = spark.createDataFrame(
        [(1, 1, "Call", "2026-03-01"), (2, 1, "Call", "2026-02-30"), (3, 1, "Call", "x"), (4, 1, "Call", " "),
         (5, 1, "Call", "N/A")], ACT)
    got = {(r.dataset, r.column): (r.Present, r.Invalid)
           for r in ms.invalid_date_count(accounts, activities).collect()}
    assert got[("activities", "Activity_Date")] == (3, 2)
    assert got[("accounts", "Created_Date")] == (2, 0)
    assert got[("accounts", "Last_Activity_Date")] == (2, 1)
    findings = {(r.dataset, r.check, r.column): r.n for r in ms.quality_report(accounts, None, activities).collect()}
    assert findings == {("accounts", "duplicate", "Account_ID"): 2,
                        ("accounts", "invalid_date", "Last_Activity_Date"): 1,
                        ("activities", "invalid_date", "Activity_Date"): 2}


def test_contact_coverage_and_orphans(spark, accounts):
    contacts = spark.createDataFrame([(7, 1, "x", None, None, 1), (8, 99, "y", None, None, 2),
                                      (9, None, "z", None, None, 3)], CON)
    activities = spark.createDataFrame([(1, 2, "Call", "2025-01-01")], ACT)
    cov = {r.Territory: (r.Accounts, r.Without_Contact, r.Without_Activity)
           for r in ms.contact_coverage(accounts, contacts, activities).collect()}
    assert cov == {"East": (1, 0, 1), None: (1, 1, 0)}
    orphans = {r.dataset: (r.Rows, r.Null_Account, r.Orphans)
               for r in ms.orphan_records(accounts, {"contacts": contacts}).collect()}
    assert orphans == {"contacts": (3, 1, 1)}


def test_merge_is_order_safe_and_idempotent(spark, accounts, tmp_path):
    path = str(tmp_path / "accounts")
    first = accounts.where(F.col("Export_Seq") <= 3)
    later = accounts.where(F.col("Export_Seq") > 3)
    loaders.load_accounts(first).write.parquet(path)
    stats = {r.metric: r.n for r in ms.merge_account_export(spark, path, later).collect()}
    assert stats == {"rows_read": 2, "rows_inserted": 1, "keys_skipped": 1}
    expected = [tuple(r) for r in loaders.load_accounts(accounts).collect()]
    assert_same([tuple(r) for r in spark.read.parquet(path).collect()], expected, "merged table")
    again = {r.metric: r.n for r in ms.merge_account_export(spark, path, later).collect()}
    assert again["rows_inserted"] == 0
    assert spark.read.parquet(path).count() == len(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_master_build_equals_separate_jobs(spark, data_root, folder):
    import os

    from quotaflow.sources.tables import read_table

    d = os.path.join(data_root, folder)
    acc, con, act = (read_table(spark, d, t) for t in ("accounts", "contacts", "activities"))
    master, findings = ms.master_build(acc, con, act)
    assert master.columns == ms.build_master(acc, con, act).columns
    assert_same([tuple(r) for r in master.collect()], [tuple(r) for r in ms.build_master(acc, con, act).collect()],
                "master")
    assert_same([tuple(r) for r in findings.collect()], [tuple(r) for r in ms.quality_report(acc, con, act).collect()],
                "findings")
