"""Results stay whole and exact when one key holds a third of the rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quotaflow.operators.dedup import keep_first
from quotaflow.operators.ranking import dense_rank_by_value
from quotaflow.plans import call_sheet as cs
from quotaflow.plans import crm_checks as crm
from quotaflow.plans import master as ms

N = 3000
RNG = random.Random(42)


def _hot(i, hot_value, cold):
    return hot_value if i % 3 == 0 else cold


def test_activity_summary_with_a_hot_account(spark):
    rows = [(i, _hot(i, 1, RNG.randint(2, 400)), RNG.choice(["Call", "Email", "Meeting", "Note"]),
             f"2025-{RNG.randint(1, 12):02d}-{RNG.randint(1, 28):02d}") for i in range(N)]
    df = spark.createDataFrame(rows, "Activity_ID bigint, Account_ID bigint, Activity_Type string, "
                                     "Activity_Date string").repartition(8)
    got = {r.Account_ID: (r.Total_Interactions, r.Calls, r.Emails, r.Meetings) for r in
           ms.activity_summary(df).collect()}
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for _, acc, kind, _ in rows:
        e = expected[acc]
        e[0] += 1
        e[1] += kind == "Call"
        e[2] += kind == "Email"
        e[3] += kind == "Meeting"
    assert got == {k: tuple(v) for k, v in expected.items()}
    plan = ms.activity_summary(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_first_record_with_a_hot_key(spark):
    rows = [(_hot(i, 7, i), f"name {i}", N - i) for i in range(N)]
    df = spark.createDataFrame(rows, "k bigint, name string, seq bigint").repartition(8)
    got = {r.k: r.name for r in keep_first(df, ["k"], "seq").collect()}
    best = {}
    for k, name, seq in rows:
        if k not in best or seq < best[k][0]:
            best[k] = (seq, name)
    assert got == {k: v[1] for k, v in best.items()}
    plan = keep_first(df, ["k"], "seq")._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan


def test_call_sheet_with_a_hot_rep(spark):
    rows = [(i, f"P{i}", _hot(i, "Busy Rep", f"Rep {i % 40}"), "East", "Referral",
             str(dt.date(2025, 12, 1) + dt.timedelta(days=i % 30)), float(i % 17), 100.0, 1000.0, 0.1)
            for i in range(N)]
    df = spark.createDataFrame(rows, "Prospect_ID bigint, Prospect_Name string, Rep_Name string, Territory string, "
                                     "Campaign_Type string, Last_Contact string, Total_Interactions double, "
                                     "Company_Size double, Revenue_Potential double, "
                                     "Historical_Conversion_Rate double").repartition(8)
    sheet = cs.call_sheet(df, "2026-01-01 00:00:00", 25)
    per_rep = Counter(r.Rep_Name for r in sheet.collect())
    assert per_rep["Busy Rep"] == 25 and len(per_rep) == 41 and set(per_rep.values()) == {25}
    full = cs.call_sheet(df, "2026-01-01 00:00:00", 0).where(F.col("Rep_Name") == "Busy Rep").limit(25)
    assert [r.Prospect_ID for r in full.collect()] == [r.Prospect_ID for r in sheet.collect()
                                                      if r.Rep_Name == "Busy Rep"]
    plan = sheet._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_dense_rank_with_a_hot_value(spark):
    values = [_hot(i, 5.0, round(RNG.uniform(0, 10), 2)) for i in range(N)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v double").repartition(8)
    ranked = dense_rank_by_value(df, "v", "r")
    distinct = sorted(set(values), reverse=True)
    assert {r.id: r.r for r in ranked.collect()} == {i: distinct.index(v) + 1 for i, v in enumerate(values)}
    assert "BroadcastHashJoin" in ranked._jdf.queryExecution().executedPlan().toString()


def test_linked_groups_with_a_hot_email(spark):
    # Made-up contacts and email addresses for the test.
    contacts = [(i, _hot(i, 1, i % 500 + 1), "n", None, _hot(i, "shared@hub.test", f"u{i}@x.test"), i)
                for i in range(N)]
    contacts.append((N, 2, "n", None, "shared@hub.test", N))
    accounts = spark.createDataFrame([(a, f"A{a}", "East", a) for a in range(1, 501)],
                                     "Account_ID bigint, Account_Name string, Territory string, Export_Seq bigint")
    df = spark.createDataFrame(contacts, "Contact_ID bigint, Account_ID bigint, Full_Name string, Phone string, "
                                         "Email string, Export_Seq bigint").repartition(8)
    got = {r.Account_ID: (r.Group_ID, r.Group_Size, r.Emails) for r in
           crm.linked_account_groups(accounts, df).collect()}
    assert got == {1: (1, 2, 1), 2: (1, 2, 1)}
