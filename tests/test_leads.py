"""Lead ranking: scores on raw inputs, the distributed dense rank and next actions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quotaflow.functions import scoring
from quotaflow.operators.ranking import dense_rank_by_value
from quotaflow.plans import leads

AS_OF = "2026-01-01 00:00:00"
SCHEMA = ("Prospect_ID bigint, Prospect_Name string, Rep_Name string, Territory string, Campaign_Type string, "
          "Last_Contact string, Total_Interactions double, Company_Size double, Revenue_Potential double, "
          "Historical_Conversion_Rate double")


def test_blank_inputs_score_full_share(spark):
    df = spark.createDataFrame([(1, "A", "R", "T", "Referral", "2025-12-30", None, None, None, float("nan"))], SCHEMA)
    row = leads.prioritize_prospects(df, AS_OF).first()
    assert row.LTV_Score == 10.0
    # Blank interactions: frequency counts as 10.  Recency is 10 - 2/5 = 9.6.
    assert row.Engagement_Score == round(min(10, 9.6 * 0.5 + 10 * 0.3), 2)
    assert row.Fit_Score == 5.0


def test_blank_inputs_score_nothing_if_asked(spark):
    df = spark.createDataFrame([
        (1, "A", "R", "T", "Referral", "2025-12-30", None, None, None, float("nan")),
        (2, "A", "R", "T", "Referral", "2025-12-30", 0.0, 0.0, 0.0, 0.0),
        (3, "A", "R", "T", "Referral", None, 4.0, 200.0, None, 0.1)], SCHEMA)
    blank, zero, partly = leads.prioritize_prospects(df, AS_OF, null_as_zero=True).orderBy("Prospect_ID").collect()
    assert blank[11:-1] == zero[11:-1] and blank.LTV_Score == 0.0 and blank.Engagement_Score == 4.8
    assert (partly.LTV_Score, partly.Engagement_Score) == (1.05, 0.0)
    numbers = [F.col(c) for c in ("Company_Size", "Revenue_Potential", "Historical_Conversion_Rate")]
    alone = df.orderBy("Prospect_ID").select(
        scoring.ltv_score(*numbers, null_as_zero=True).alias("l"),
        scoring.lead_engagement_score(
            F.lit(AS_OF).cast("timestamp_ntz"), F.col("Total_Interactions"), F.lit(0), F.lit(AS_OF).cast("timestamp_ntz"), True
        ).alias("e")).collect()
    assert [tuple(r) for r in alone] == [(0.0, 5.0), (0.0, 5.0), (1.05, 5.6)]


def test_absent_columns_score_zero(spark):
    df = spark.createDataFrame([(1, "A", "R", "T", "Referral", "2025-12-30")],
                               "Prospect_ID bigint, Prospect_Name string, Rep_Name string, Territory string, "
                               "Campaign_Type string, Last_Contact string")
    row = leads.prioritize_prospects(df, AS_OF).first()
    assert row.LTV_Score == 0.0


def test_future_contact(spark):
    # Ten days in the future and 20 interactions: the call model exceeds 10, the lead model caps at 10.
    from quotaflow.plans import call_sheet as cs

    df = spark.createDataFrame([(1, "A", "R", "T", "Referral", "2026-01-11", 20.0, 0.0, 0.0, 0.0)], SCHEMA)
    assert cs.score_prospects(df, AS_OF).first().Engagement_Score == 11.2
    assert leads.prioritize_prospects(df, AS_OF).first().Engagement_Score == 9.0


def test_fit_bonus_is_strict(spark):
    rows = [(1, "A", "R", "T", "Subscription Winback", None, 0.0, 0.0, 5000.0, 0.0),
            (2, "B", "R", "T", "Subscription Winback", None, 0.0, 0.0, 5000.01, 0.0)]
    got = {r.Prospect_ID: r.Fit_Score for r in leads.prioritize_prospects(spark.createDataFrame(rows, SCHEMA),
                                                                            AS_OF).collect()}
    assert got == {1: 8.0, 2: 9.0}


def test_dense_rank_matches_brute_force(spark):
    rng = random.Random(3)
    values = [round(rng.uniform(-3, 14), 2) for _ in range(400)] + [None, None, 5.0, 5.0, 12.5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v double")
    got = {r.id: r.rank for r in dense_rank_by_value(df, "v", "rank").collect()}
    distinct = sorted({v for v in values if v is not None}, reverse=True)
    expected = {i: (distinct.index(v) + 1 if v is not None else None) for i, v in enumerate(values)}
    assert got == expected


def test_next_action_rules(spark):
    e = F.col("e")
    rows = [(8.0, 8.0, 1), (6.0, 2.0, 10), (6.0, 2.0, 20), (3.0, 7.5, 5), (2.0, 2.0, 40), (2.0, 2.0, None),
            (2.0, 2.0, 20)]
    df = spark.createDataFrame(rows, "e double, l double, d int")
    as_of = F.lit(AS_OF).cast("timestamp_ntz")
    lc = F.when(F.col("d").isNotNull(), F.expr("timestamp_ntz'2026-01-01 00:00:00' - make_interval(0,0,0,d)"))
    got = [r[0] for r in df.select(scoring.next_action(e, F.col("l"), lc, as_of)).collect()]
    assert got == [scoring.ACTION_CLOSE, scoring.ACTION_FOLLOW_UP, scoring.ACTION_STANDARD, scoring.ACTION_REENGAGE,
                   scoring.ACTION_WINBACK, scoring.ACTION_WINBACK, scoring.ACTION_STANDARD]


def test_rank_over_data_has_no_gaps(spark, sf01):
    from quotaflow import jobs

    ranked = jobs.prioritize_prospects(spark, sf01)
    ranks = sorted({r[0] for r in ranked.select("Priority_Rank").distinct().collect()})
    assert ranks == list(range(1, len(ranks) + 1))
    summary = leads.lead_summary(ranked).first()
    assert summary.Max_Rank == len(ranks)


def test_top_leads_takes_rows_not_ranks(spark):
    rows = [(i, f"P{i}", "R", "T", "Referral", "2025-12-30", 1.0, 1.0, 1.0, 0.1) for i in range(15)]
    ranked = leads.prioritize_prospects(spark.createDataFrame(rows, SCHEMA), AS_OF)
    top = leads.top_leads(ranked).collect()
    assert [r.Prospect_ID for r in top] == list(range(10)) and {r.Priority_Rank for r in top} == {1}


def test_percentiles_are_actual_scores(spark, sf01):
    from quotaflow import jobs

    ranked = jobs.prioritize_prospects(spark, sf01)
    pct = leads.lead_score_percentiles(ranked).collect()
    for row in pct:
        scores = sorted(r[0] for r in ranked.where(F.col("Territory") == row.Territory).select(
            "Priority_Score").collect())
        n = len(scores)
        assert row.N == n
        for q, value in ((0.1, row.P10), (0.5, row.P50), (0.9, row.P90)):
            import math

            target = math.ceil(q * n)
            positions = [i + 1 for i, s in enumerate(scores) if s == value]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_inactive_rep_book_lists_every_inactive_rep(spark):
    roster = spark.createDataFrame(
        [("Old Rep", "East", 25, "M", dt.date(2020, 1, 1), False), ("New Rep", "East", 25, "M", dt.date(2020, 1, 1),
                                                                     True)],
        "Rep_Name string, Territory string, Capacity bigint, Manager string, Hire_Date date, Active boolean")
    prospects = spark.createDataFrame([(1, "A", "Old Rep", "East", "x", None, 0.0, 0.0, float("nan"), 0.0),
                                       (2, "B", "Old Rep ", "East", "x", None, 0.0, 0.0, 5.0, 0.0)], SCHEMA)
    accounts = spark.createDataFrame(
        [(1, "A", "East", "New Rep", 1), (1, "A2", "East", "Old Rep", 2)],
        "Account_ID bigint, Account_Name string, Territory string, Rep_Name string, Export_Seq bigint"
    ).withColumn("Revenue_Potential", F.lit(3.0))
    got = {(r.dataset, r.Rep_Name): (r.Rows, r.Revenue_Potential)
           for r in leads.inactive_rep_book(roster, prospects, accounts).collect()}
    assert got == {("prospects", "Old Rep"): (1, 0.0), ("accounts", "Old Rep"): (0, 0.0)}


def test_salted_top_n_equals_plain_top_n(spark):
    from quotaflow.operators.ranking import top_n_per_group

    rng = random.Random(11)
    rows = [(i, rng.choice(["A", "B", None]), rng.randint(0, 50)) for i in range(6000)]
    df = spark.createDataFrame(rows, "id bigint, g string, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {(r.g, r.pos, r.id) for r in top_n_per_group(df, ["g"], order, 1500, position="pos").collect()}
    expected = set()
    for g in ("A", "B", None):
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))[:1500]
        expected |= {(g, i + 1, r[0]) for i, r in enumerate(members)}
    assert got == expected


def test_fit_by_industry_bonuses(spark):
    accounts = spark.createDataFrame(
        [(1, "A", "East", "Plumbing", 100.0, 6000.0, "Subscription Winback", 1),
         (2, "B", "East", "Dental", 10.0, 100.0, "Referral", 2),
         (3, "C", "East", "Roofing", float("nan"), None, "Acquisition Winback", 3)],
        "Account_ID bigint, Account_Name string, Territory string, Industry string, Company_Size double, "
        "Revenue_Potential double, Campaign_Type string, Export_Seq bigint")
    got = {r.Account_ID: (r.Fit_Score, r.Industry_Fit_Score) for r in leads.fit_by_industry(accounts).collect()}
    assert got == {1: (9.0, 10.0), 2: (5.0, 5.0), 3: (6.0, 7.0)}


def test_column_forms_equal_staged_forms(spark):
    from quotaflow.functions.dates import ts_literal

    rng = random.Random(5)
    campaigns = ["Subscription Winback", "Expired with Payment", "Acquisition Winback", "Referral", None]

    def num():
        return rng.choice([None, float("nan"), -1.0, 0.0, round(rng.uniform(0, 30000), 2), 5000.0])

    rows = [
        (i, rng.choice(campaigns),
         None if i % 9 == 0 else dt.datetime(2026, 1, 1) - dt.timedelta(hours=rng.randint(-300, 2000)),
         num(), num(), num(), rng.choice([None, float("nan"), 0.3, 1.5, 0.07]))
        for i in range(400)
    ]
    df = spark.createDataFrame(rows, "id bigint, Campaign_Type string, Last_Contact timestamp_ntz, "
                                     "Total_Interactions double, Company_Size double, Revenue_Potential double, "
                                     "Historical_Conversion_Rate double")
    as_of = ts_literal(AS_OF)
    lc, ti = F.col("Last_Contact"), F.col("Total_Interactions")
    cs, rp, hcr = F.col("Company_Size"), F.col("Revenue_Potential"), F.col("Historical_Conversion_Rate")

    filled = df.select("id", "Campaign_Type", "Last_Contact",
                       *[scoring.zero_filled(F.col(c)).alias(c) for c in
                         ("Total_Interactions", "Company_Size", "Revenue_Potential", "Historical_Conversion_Rate")])
    staged = scoring.with_call_scores(filled, as_of).select(
        "id", "Combined_Score", "Tier",
        scoring.call_engagement_score(lc, ti, as_of).alias("e"), "Engagement_Score",
        scoring.ltv_score(cs, rp, hcr).alias("l"), "LTV_Score",
        scoring.call_fit_score(F.col("Campaign_Type")).alias("f"), "Fit_Score",
    )
    staged = staged.withColumn("c", scoring.weighted_score(F.col("e"), F.col("l"), F.col("f"))).withColumn(
        "t", scoring.assign_tier(F.col("c")))
    assert staged.where(
        (F.col("e") != F.col("Engagement_Score")) | (F.col("l") != F.col("LTV_Score"))
        | (F.col("f") != F.col("Fit_Score")) | (F.col("c") != F.col("Combined_Score")) | (F.col("t") != F.col("Tier"))
    ).count() == 0

    lead = scoring.with_lead_scores(df, lc, as_of).select(
        "Engagement_Score", "LTV_Score", "Fit_Score", "Next_Action",
        scoring.lead_engagement_score(lc, ti, F.lit(0), as_of).alias("e"),
        scoring.ltv_score(cs, rp, hcr).alias("l"),
        scoring.lead_fit_score(F.col("Campaign_Type"), rp).alias("f"),
        scoring.next_action(F.col("Engagement_Score"), F.col("LTV_Score"), lc, as_of).alias("a"),
    )
    assert lead.where(
        (F.col("e") != F.col("Engagement_Score")) | (F.col("l") != F.col("LTV_Score"))
        | (F.col("f") != F.col("Fit_Score")) | (F.col("a") != F.col("Next_Action"))
    ).count() == 0
