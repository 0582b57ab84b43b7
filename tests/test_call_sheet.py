"""Call-sheet scoring, tiers, the per-rep cap and sheet order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotaflow.plans import call_sheet as cs

AS_OF = "2026-03-04 00:00:00"
SCHEMA = ("Prospect_ID bigint, Prospect_Name string, Rep_Name string, Territory string, Campaign_Type string, "
          "Last_Contact string, Total_Interactions double, Company_Size double, Revenue_Potential double, "
          "Historical_Conversion_Rate double")


def _day(days_ago):
    return str(dt.date(2026, 3, 4) - dt.timedelta(days=days_ago))


@pytest.fixture()
def four(spark):
    rows = [
        (1, "Alpha", "Rep A", "East", "Subscription Winback", _day(2), 10.0, 300.0, 15000.0, 0.8),
        (2, "Bravo", "Rep A", "East", "Acquisition Winback", _day(30), 3.0, 50.0, 3000.0, 0.3),
        (3, "Charlie", "Rep B", "West", "Expired with Payment", _day(10), 6.0, 150.0, 8000.0, 0.6),
        (4, "Delta", "Rep B", "West", "Subscription Winback", _day(1), 15.0, 500.0, 25000.0, 0.9),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_worked_example_scores(four):
    got = {r.Prospect_ID: r for r in cs.score_prospects(four, AS_OF).collect()}
    expected = {
        1: (7.76, 3.73, 8.0, 6.41, 2), 2: (3.00, 1.05, 6.0, 3.07, 3),
        3: (6.00, 2.38, 7.0, 4.98, 2), 4: (8.88, 5.12, 8.0, 7.34, 1),
    }
    for pid, (e, ltv, fit, comb, tier) in expected.items():
        r = got[pid]
        assert (r.Engagement_Score, r.LTV_Score, r.Fit_Score, r.Combined_Score, r.Tier) == (e, ltv, fit, comb, tier)


def test_scores_within_bounds_and_recent_beats_stale(four):
    rows = cs.score_prospects(four, AS_OF).collect()
    assert all(0 <= r.Engagement_Score <= 10 and 0 <= r.LTV_Score <= 10 for r in rows)
    by_id = {r.Prospect_ID: r for r in rows}
    assert by_id[4].Engagement_Score > by_id[2].Engagement_Score


def test_tier_thresholds(spark):
    df = spark.createDataFrame([(7.0,), (6.99,), (4.5,), (4.49,)], "s double")
    from quotaflow.functions.scoring import assign_tier

    assert [r[0] for r in df.select(assign_tier(F.col("s"))).collect()] == [1, 2, 2, 3]


def test_sheet_order_and_columns(four):
    sheet = cs.call_sheet(four, AS_OF, 25)
    rows = sheet.collect()
    assert [r.Prospect_ID for r in rows] == [4, 1, 3, 2]
    assert sheet.columns == cs.SHEET_COLUMNS + ["Prospect_ID"]


def test_phone_and_email_pass_through(four):
    with_contact = four.withColumn("Phone", F.lit("555")).withColumn("Email", F.lit("x@y.test"))
    assert cs.call_sheet(with_contact, AS_OF).columns[-3:] == ["Phone", "Email", "Prospect_ID"]


def test_cap_and_null_rep(spark, four):
    extra = spark.createDataFrame(
        [(10 + i, f"P{i}", "Rep A" if i < 5 else None, "East", "Referral", _day(i), 1.0, 1.0, 1.0, 0.1)
         for i in range(8)], SCHEMA)
    data = four.unionByName(extra)
    capped = cs.call_sheet(data, AS_OF, 3).collect()
    per_rep = {}
    for r in capped:
        per_rep[r.Rep_Name] = per_rep.get(r.Rep_Name, 0) + 1
    assert None not in per_rep and max(per_rep.values()) <= 3
    # Rep A's three best rows in sheet order survive.
    full = cs.call_sheet(data, AS_OF, 0).collect()
    assert len(full) == data.count()
    best_a = [r.Prospect_ID for r in full if r.Rep_Name == "Rep A"][:3]
    assert [r.Prospect_ID for r in capped if r.Rep_Name == "Rep A"] == best_a


def test_trailing_space_is_another_rep(spark):
    rows = [(i, f"P{i}", "Rep A" if i % 2 else "Rep A ", "East", "Referral", _day(1), 1.0, 1.0, 1.0, 0.1)
            for i in range(10)]
    sheet = cs.call_sheet(spark.createDataFrame(rows, SCHEMA), AS_OF, 2).collect()
    assert sorted(r.Rep_Name for r in sheet) == ["Rep A", "Rep A", "Rep A ", "Rep A "]


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([(1, "x")], "Prospect_ID bigint, Prospect_Name string")
    with pytest.raises(ValueError) as err:
        cs.call_sheet(df, AS_OF)
    for name in ("Rep_Name", "Territory", "Campaign_Type", "Last_Contact"):
        assert name in str(err.value)


def test_blank_numbers_score_zero_on_the_sheet(spark):
    df = spark.createDataFrame(
        [(1, "A", "R", "T", "Referral", _day(1), None, float("nan"), None, None)], SCHEMA)
    assert cs.score_prospects(df, AS_OF).first().LTV_Score == 0.0


def test_tier_breakdown_and_rep_distribution(four):
    sheet = cs.call_sheet(four, AS_OF)
    tiers = [tuple(r) for r in cs.tier_breakdown(sheet).collect()]
    assert tiers == [(1, "High", 1), (2, "Medium", 2), (3, "Standard", 1), (None, "Total", 4)]
    assert [tuple(r) for r in cs.rep_distribution(sheet).collect()] == [("Rep A", 2), ("Rep B", 2)]


def test_history_scores_each_day_as_of_its_midnight(spark, four):
    hist = cs.call_sheet_history(four, "2026-03-03", "2026-03-04", 25)
    day4 = {r.Prospect_ID: r.Combined_Score for r in hist.where(F.col("Run_Date") == "2026-03-04").collect()}
    single = {r.Prospect_ID: r.Combined_Score for r in cs.call_sheet(four, AS_OF, 25).collect()}
    assert day4 == single
    assert hist.where(F.col("Run_Date") == "2026-03-03").count() == 4


def test_history_sorts_a_bounded_number_of_prospects_per_task(spark, monkeypatch, capsys):
    rows = [(i, f"P{i}", f"Rep {i % 5}", "East", "Winback", _day(60 + i % 90), float(i % 7), 10.0 * i, 99.0 * i, 0.1) for i in range(200)]
    prospects = spark.createDataFrame(rows, SCHEMA)
    whole = cs.call_sheet_history(prospects, "2025-12-01", "2025-12-10", 3).collect()
    monkeypatch.setattr(cs, "SORTED_PER_TASK", 100)
    spread = cs.call_sheet_history(prospects, "2025-12-01", "2025-12-10", 3)
    spread.explain()
    assert ", 21), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert spread.collect() == whole


def test_roster_capacity(spark, four):
    roster = spark.createDataFrame(
        [("Rep A", "East", 1, "M", dt.date(2020, 1, 1), True), ("Rep B", "West", 0, "M", dt.date(2020, 1, 1), True)],
        "Rep_Name string, Territory string, Capacity bigint, Manager string, Hire_Date date, Active boolean")
    sheet = cs.call_sheet_by_roster_capacity(four, roster, AS_OF).collect()
    assert [r.Prospect_ID for r in sheet] == [1]
    util = {r.Rep_Name: r for r in cs.rep_capacity_utilization(four, roster, AS_OF).collect()}
    assert util["Rep A"].Backlog == 1 and util["Rep A"].Utilization == 1.0 and util["Rep B"].Utilization is None


def test_assign_calls_round_robin(spark, four):
    roster = spark.createDataFrame(
        [("Ann", "East", 1, "M", dt.date(2020, 1, 1), True), ("Bob", "East", 5, "M", dt.date(2020, 1, 1), True),
         ("Cid", "East", 5, "M", dt.date(2020, 1, 1), False)],
        "Rep_Name string, Territory string, Capacity bigint, Manager string, Hire_Date date, Active boolean")
    data = four.withColumn("Territory", F.lit("East"))
    dealt = cs.assign_calls_by_roster(data, roster, AS_OF).collect()
    assert [(r.Slot, r.Assigned_Rep, r.Prospect_ID) for r in dealt] == [
        (1, "Ann", 4), (2, "Bob", 1), (3, "Bob", 3), (4, "Bob", 2)]


def test_basic_call_sheet_properties(spark, four):
    """The properties a call-sheet user relies on, on the four-row example."""
    from quotaflow.sources.loaders import load_prospects
    from quotaflow.functions.scoring import assign_tier, call_fit_score

    assert load_prospects(four).count() == 4
    scored = cs.score_prospects(four, AS_OF).collect()
    assert all(0 <= r.Engagement_Score <= 10 and 0 <= r.LTV_Score <= 10 for r in scored)
    camps = spark.createDataFrame([("Subscription Winback",), ("Acquisition Winback",), ("Expired with Payment",)],
                                  "c string")
    assert [r[0] for r in camps.select(call_fit_score(F.col("c"))).collect()] == [8.0, 6.0, 7.0]
    tiers = spark.createDataFrame([(8.0,), (5.5,), (3.0,)], "s double")
    assert [r[0] for r in tiers.select(assign_tier(F.col("s"))).collect()] == [1, 2, 3]
    sheet = cs.call_sheet(four, AS_OF).collect()
    assert sheet and {"Tier", "Combined_Score"} <= set(sheet[0].asDict())
    assert [r.Tier for r in sheet] == sorted(r.Tier for r in sheet)
    by_id = {r.Prospect_ID: r.Engagement_Score for r in scored}
    assert by_id[1] > by_id[2]
