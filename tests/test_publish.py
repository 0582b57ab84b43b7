"""Publishing writes the outputs and the summaries of exactly what was written."""

import os

from pyspark.sql import functions as F

from quotaflow import jobs
from quotaflow.plans import call_sheet as cs
from quotaflow.plans import compensation as comp
from quotaflow.plans import publish
from quotaflow.sources.tables import read_table


def test_publish_call_sheet_replaces_only_its_date(spark, sf01, tmp_path):
    path = str(tmp_path / "sheets")
    sheet = jobs.call_sheet(spark, sf01)
    publish.publish_call_sheet(sheet.limit(5), path, "2025-12-31")
    out = publish.publish_call_sheet(sheet, path, "2026-01-01")
    assert out["sheet"].count() == sheet.count()
    total = out["tier_breakdown"].where(F.col("Label") == "Total").first().Rows
    assert total == sheet.count()
    assert spark.read.parquet(f"{path}/sheet").where(F.col("Run_Date") == "2025-12-31").count() == 5


def test_publish_master_and_ranking(spark, sf01, tmp_path):
    master = jobs.build_master(spark, sf01)
    findings = jobs.quality_report(spark, sf01)
    m, q = publish.publish_master(master, findings, str(tmp_path / "m"))
    assert m.count() == master.count() and q.count() == findings.count()
    out = publish.publish_lead_ranking(jobs.prioritize_prospects(spark, sf01), str(tmp_path / "l"), "Prospect_ID")
    assert out["top_leads"].count() == 10 and out["lead_summary"].first().Leads == out["ranking"].count()


def test_publish_statements_skips_empty_months(spark, sf01, tmp_path):
    log, plan = read_table(spark, sf01, "call_log"), read_table(spark, sf01, "comp_plan")
    path = str(tmp_path / "pay")
    total = publish.publish_statements(comp.compensation(log, plan, "2024-02"), path, "2024-02").first()
    assert (total.Statements, total.Total_Commission) == (0, 0.0)
    assert not os.path.exists(f"{path}/statements/Period=2024-02")
    june = comp.compensation(log, plan, "2025-06")
    total = publish.publish_statements(june, path, "2025-06").first()
    assert total.Statements == june.count()


def test_empty_reruns_leave_nothing_of_the_run_before(spark, sf01, tmp_path):
    sheet = jobs.call_sheet(spark, sf01)
    publish.publish_call_sheet(sheet.limit(5), str(tmp_path), "2026-01-01")
    publish.publish_call_sheet(sheet.limit(4), str(tmp_path), "2026-01-02")
    assert publish.publish_call_sheet(sheet.limit(0), str(tmp_path), "2026-01-01")["sheet"].count() == 0
    assert spark.read.parquet(str(tmp_path / "sheet")).count() == 4
    june = jobs.compensation(spark, sf01)
    publish.publish_statements(june, str(tmp_path), "2025-06")
    total = publish.publish_statements(june.limit(0), str(tmp_path), "2025-06").first()
    assert (total.Statements, total.Total_Commission) == (0, 0.0)


def test_call_sheet_writer_clears_an_empty_date(spark, sf01, tmp_path):
    sheet = jobs.call_sheet(spark, sf01)
    for rows, day in ((5, "2026-01-01"), (4, "2026-01-02"), (0, "2026-01-01")):
        cs.write_call_sheet(sheet.limit(rows), str(tmp_path), day)
    assert [str(r.Run_Date) for r in spark.read.parquet(str(tmp_path)).collect()] == ["2026-01-02"] * 4


def test_histories_replace_the_days_and_months_they_cover(spark, sf01, tmp_path):
    def kept(path, key):
        return {str(r[0]): r[1] for r in spark.read.parquet(path).groupBy(key).count().collect()}

    prospects, path = read_table(spark, sf01, "prospects"), str(tmp_path / "sheets")
    history = cs.call_sheet_history(prospects, "2025-12-01", "2025-12-04", 3)
    publish.publish_call_sheet_history(history, path, "2025-12-01", "2025-12-04")
    before = kept(path, "Run_Date")
    publish.publish_call_sheet_history(history.where("Run_Date = '2025-12-03'").limit(2), path, "2025-12-02", "2025-12-03")
    assert kept(path, "Run_Date") == {"2025-12-01": before["2025-12-01"], "2025-12-03": 2, "2025-12-04": before["2025-12-04"]}

    for i, statements in enumerate((jobs.compensation_all_months(spark, sf01), jobs.compensation_dated_plan(spark, sf01))):
        path = str(tmp_path / f"pay{i}")
        publish.publish_statement_months(statements, path)
        before = kept(path, "Period")
        publish.publish_statement_months(statements.where("Period = '2025-03'").limit(1), path, ["2025-03", "2025-04"])
        assert len(before) == 12 and kept(path, "Period") == {**{k: v for k, v in before.items() if k != "2025-04"}, "2025-03": 1}

    reports, path = jobs.daily_report_all_days(spark, sf01).where("date < '2025-01-10'"), str(tmp_path / "reports")
    publish.publish_report_history(reports, path)
    before = kept(path, "date")
    publish.publish_report_history(reports.limit(0), path, ["2025-01-06"])
    assert kept(path, "date") == {k: v for k, v in before.items() if k != "2025-01-06"}


def test_review_lists_hold_the_latest_findings_only(spark, sf01, tmp_path):
    details, path = jobs.suspicious_values_detail(spark, sf01), str(tmp_path)
    publish.publish_review_lists(details, path)
    assert spark.read.parquet(path).count() == details.count()
    one = details.where(F.col("dataset") == details.first().dataset)
    publish.publish_review_lists(one, path)
    assert spark.read.parquet(path).count() == one.count() < details.count()
