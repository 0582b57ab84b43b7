"""Forecasts beat last week's numbers; intervals are those of a plain bootstrap."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from quotaflow.plans.estimates import call_volume_forecast, campaign_lift_intervals
from quotaflow.sources.tables import read_table


def test_forecast_beats_repeating_the_last_week(spark, sf01):
    log = read_table(spark, sf01, "call_log")
    found = call_volume_forecast(log).toPandas()
    past = found[found.Actual_Calls.notna()]
    calls = log.where("Date IS NOT NULL AND Territory IS NOT NULL").select("Call_ID", "Territory", F.to_date("Date").alias("Day")).distinct()
    counts = calls.groupBy("Territory", "Day").count().toPandas().set_index(["Territory", "Day"])["count"].to_dict()
    origin = dt.date(2025, 12, 4)
    assert set(past.Origin) == {origin} and len(found) == 28 * found.groupby("Origin").Territory.nunique().sum()
    assert all(r.Actual_Calls == counts.get((r.Territory, r.Day), 0) for r in past.itertuples())
    repeated = [counts.get((r.Territory, origin - dt.timedelta(7 - (r.Day - origin).days % 7)), 0) for r in past.itertuples()]
    error = lambda guess: np.abs(np.asarray(guess) - past.Actual_Calls).sum()
    assert error(past.Expected_Calls) <= 0.9 * error(repeated)
    earlier = call_volume_forecast(log.where(F.col("Date") < F.lit(str(origin)).cast("timestamp_ntz"))).where(F.col("Origin") == F.lit(origin))
    assert np.allclose(earlier.orderBy("Territory", "Day").toPandas().Expected_Calls, past.sort_values(["Territory", "Day"]).Expected_Calls)


def test_forecast_of_a_steady_week(spark):
    # Made-up calls: two every Monday up to the last, none on other days.
    rows = [(2 * w + i, dt.datetime(2025, 10, 20, 9 + i) + dt.timedelta(weeks=w), "East") for w in range(11) for i in range(2)]
    log = spark.createDataFrame(rows + rows[:3], "Call_ID long, Date timestamp_ntz, Territory string")
    for r in call_volume_forecast(log).collect():
        assert abs(r.Expected_Calls - 2 * (r.Day.weekday() == 0)) < 1e-9, r


def test_intervals_equal_those_of_redrawn_accounts(spark):
    rng = np.random.default_rng(8)
    rows, call = [], 0
    for account in range(300):
        chance = rng.beta(1, 4)
        for _ in range(rng.integers(1, 12)):
            campaign = rng.choice(["A", "B", "C"])
            rows.append((call, account, str(campaign), "Converted" if rng.random() < chance * (1.5 if campaign == "A" else 1) else "Busy"))
            call += 1
    schema = "Call_ID long, Account_ID long, Campaign_Type string, Outcome string"
    found = {r.Campaign_Type: r for r in campaign_lift_intervals(spark.createDataFrame(rows + rows[:40], schema)).collect()}
    again = campaign_lift_intervals(spark.createDataFrame(rows[::-1], schema).repartition(5)).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in found.values()}

    table = np.zeros((300, 3, 2))
    for _, account, campaign, outcome in rows:
        table[account, "ABC".index(campaign)] += (1, outcome == "Converted")
    total = lambda t: t[..., 1] / t[..., 0] - (t.sum(-2)[..., None, 1] - t[..., 1]) / (t.sum(-2)[..., None, 0] - t[..., 0])
    lifts = total(np.einsum("da,acx->dcx", rng.poisson(1, (20000, 300)), table))
    for i, name in enumerate("ABC"):
        r = found[name]
        assert abs(r.Lift - total(table.sum(0))[i]) < 1e-12 and r.Calls == table[:, i, 0].sum()
        low, high = np.quantile(lifts[:, i], [0.01, 0.04]), np.quantile(lifts[:, i], [0.96, 0.99])
        assert low[0] <= r.Low <= low[1] and high[0] <= r.High <= high[1]


def test_interval_of_a_single_campaign(spark):
    log = spark.createDataFrame([(1, 1, "A", "Converted"), (2, None, "B", "Busy")], "Call_ID long, Account_ID long, Campaign_Type string, Outcome string")
    assert [tuple(r) for r in campaign_lift_intervals(log).collect()] == [("A", 1, 1, None, None, None)]
    assert campaign_lift_intervals(log.limit(0)).count() == 0
