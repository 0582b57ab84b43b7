"""CSV exports as users have them: no sequence column, odd text in number and date columns, own phone numbers."""

import pytest
from quotaflow.plans import master as ms
from quotaflow.sources import csv
from quotaflow.sources.loaders import load_call_log, load_prospects
from quotaflow.sources.tables import read_optional


def read(spark, folder, text, types):
    for i, part in enumerate(text):
        (folder / f"part{i}.csv").write_text(part)
    return csv.read_csv_typed(spark, str(folder), types)


def test_master_from_rough_accounts(spark, tmp_path):
    # The second file is larger, so Spark reads it first; its record of account 1 must still lose.
    filler = "".join(f"{i},Name {i},East,,x\n" for i in range(100, 4000))
    accounts = read(spark, tmp_path, [
        "Account_ID,Account_Name,Territory,Phone,Revenue_Potential\n1,First,East,555,lots\n",
        "Account_ID,Account_Name,Territory,Phone,Revenue_Potential\n1,Later,West,556,7\n" + filler], csv.ACCOUNT_CSV_TYPES)
    contacts = spark.createDataFrame([(1, 1, "Al", "777")], "Contact_ID long, Account_ID long, Full_Name string, Phone string")
    row = ms.build_master(accounts, contacts).where("Account_ID = 1").first()
    assert (row.Account_Name, row.Account_Phone, row.Phone, row.Revenue_Potential) == ("First", "555", "777", 0)
    assert ms.build_master(accounts).where("Account_ID = 1").first().Account_Phone == "555"
    assert [r.n for r in ms.quality_report(accounts, contacts, None).collect()] == [1]
    master, findings = ms.master_build(accounts, contacts)
    assert master.count() == 3901 and findings.count() == 1


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_optional_tables_are_found_by_path_and_uri(spark, tmp_path, prefix):
    spark.range(3).write.parquet(str(tmp_path / "contacts.parquet"))
    assert read_optional(spark, f"{prefix}{tmp_path}", "contacts").count() == 3
    assert read_optional(spark, f"{prefix}{tmp_path}", "activities") is None
