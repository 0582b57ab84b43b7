"""Campaign credit and stored account sketches against plain computations."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotaflow import jobs
from quotaflow.plans import call_patterns, reach
from quotaflow.sources.tables import read_table


def plain_attribution(calls):
    paths = defaultdict(list)
    for _, account, date, campaign, outcome in sorted({c for c in calls if None not in c[1:4]}, key=lambda c: (c[2], c[0])):
        if not paths[account] or paths[account][-1] != "won":
            paths[account] += [campaign] + ["won"] * (outcome == "Converted")
    moves = Counter()
    for path in paths.values():
        path = ["start", *path] + ["lost"] * (path[-1] != "won")
        moves.update(zip(path, path[1:]))
    names = sorted({a for a, _ in moves} - {"start"})

    def chance(removed=None):
        """Probability of getting from the start to a conversion, by repeated steps."""
        at, won = {"start": 1.0}, 0.0
        for _ in range(3000):
            following = defaultdict(float)
            for place, p in at.items():
                total = sum(n for (a, _), n in moves.items() if a == place)
                for (a, b), n in moves.items():
                    if a == place and b not in ("lost", removed):
                        following[b] += p * n / total
            won += following.pop("won", 0.0)
            at = following
            if sum(at.values()) < 1e-13:
                break
        return won

    whole = chance()
    effects = {c: 1 - chance(c) / whole if whole else 0.0 for c in names}
    won = Counter(p[-2] for p in paths.values() if p[-1] == "won")
    return {c: (sum(c in p for p in paths.values()), won[c], effects[c],
                won.total() * effects[c] / sum(effects.values()) if whole else 0.0) for c in names}


@pytest.mark.parametrize("rate", [0.1, 0.0])
def test_campaign_attribution_equals_a_walk_through_the_chain(spark, rate):
    import datetime as dt

    rng = random.Random(4)
    rows = [(i, rng.choice([None, *range(40)]), dt.datetime(2025, 3, 1) + dt.timedelta(hours=rng.randrange(400)),
             rng.choice(["Referral", "Winback", "Cold", None]), "Converted" if rng.random() < rate else rng.choice(["Busy", None]))
            for i in range(600)]
    log = spark.createDataFrame(rows + rows[:50], "Call_ID long, Account_ID long, Date timestamp_ntz, Campaign_Type string, Outcome string")
    found = {r[0]: tuple(r)[1:] for r in call_patterns.campaign_attribution(log).collect()}
    expected = plain_attribution(rows)
    assert found.keys() == expected.keys()
    for name, values in expected.items():
        assert np.allclose(found[name], values, atol=1e-9), name
    assert call_patterns.campaign_attribution(log.limit(0)).count() == 0


def test_accounts_reached_in_any_range(spark, sf01, tmp_path):
    log = read_table(spark, sf01, "call_log").where("Date IS NOT NULL AND Territory IS NOT NULL AND Account_ID IS NOT NULL")
    found = jobs.accounts_reached_any_range(spark, sf01).collect()
    assert len({(r.From_Day, r.To_Day) for r in found}) == 78
    days = log.select("Territory", F.to_date("Date").alias("d"), "Account_ID").toPandas()
    for r in found[::7]:
        inside = days[(days.d >= r.From_Day) & (days.d <= r.To_Day) & (days.Territory == r.Territory)]
        assert r.Call_Rows == len(inside) and abs(r.Accounts - inside.Account_ID.nunique()) <= 0.03 * inside.Account_ID.nunique()


def test_only_days_with_new_calls_are_renewed(spark, sf01, tmp_path):
    log, path = read_table(spark, sf01, "call_log"), str(tmp_path / "renewed")
    reach.store_daily_reach(log.where("Logged_At < '2025-12-01'"), path)
    before = {d: os.stat(os.path.join(path, d)).st_ino for d in os.listdir(path) if d.startswith("Day=")}
    reach.store_daily_reach(log, path, "2025-12-01 00:00:00")
    same = [d for d, node in before.items() if os.stat(os.path.join(path, d)).st_ino == node]
    assert "Day=2025-06-02" in same and len(same) < len(before)
    whole = str(tmp_path / "whole")
    reach.store_daily_reach(log, whole)
    year = reach.month_ranges(2025)
    assert set(reach.accounts_reached(spark, path, year).collect()) == set(reach.accounts_reached(spark, whole, year).collect())
