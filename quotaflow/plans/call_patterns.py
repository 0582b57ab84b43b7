"""What the order of calls tells: calling blocks, winning sequences, campaign credit, shifts of a rep's results.

All jobs count each call once, however often the dialer posted it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.operators.sequences import merge_blocks, with_previous
from quotaflow.session import materialize


def converted() -> Column:
    return F.col("Outcome") == "Converted"


def distinct_calls(call_log: DataFrame, *columns: str) -> DataFrame:
    """``Call_ID`` and ``columns`` of every call with none of them null; posts of one call are copies."""
    return call_log.select("Call_ID", *columns).dropna(subset=list(columns)).distinct()


def rep_call_sessions(call_log: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Each rep's blocks of calls that follow one another within ``gap``, with talk time and results.

    Calls are merged per rep and day first, so a rep with very many calls isn't
    sorted in one task; blocks that run past midnight are joined afterwards.
    """
    reached = F.col("Outcome").isin("Connected", "Qualified", "Converted")
    calls = call_log.where(F.col("Date").isNotNull() & F.col("Rep_Name").isNotNull()).select(
        "Call_ID", "Rep_Name", "Date", "Outcome", "Duration_Sec").distinct()
    count = lambda condition: F.coalesce(condition, F.lit(False)).cast("bigint")
    sums = ["Calls", "Reached", "Conversions", "Talk_Sec"]
    single = calls.select(
        "Rep_Name", F.to_date("Date").alias("_day"), F.col("Date").alias("Started_At"), F.col("Date").alias("Ended_At"),
        F.lit(1).cast("bigint").alias("Calls"), count(reached).alias("Reached"), count(converted()).alias("Conversions"),
        F.coalesce("Duration_Sec", F.lit(0)).cast("bigint").alias("Talk_Sec"))
    daily = merge_blocks(single, ["Rep_Name", "_day"], gap, sums)
    return merge_blocks(daily.drop("_day"), ["Rep_Name"], gap, sums)


def winning_call_sequences(call_log: DataFrame) -> DataFrame:
    """How often the next call converts after each sequence of one to three outcomes of an account's calls."""
    calls = with_previous(distinct_calls(call_log, "Account_ID", "Date", "Outcome"), "Account_ID", "Date", "Call_ID", "Outcome", 3)
    back = lambda k, length: F.when(F.lit(length) >= k, F.get("previous", F.size("previous") - k))
    names = ["Third_Last", "Second_Last", "Last_Outcome"]
    sequences = F.array(*[
        F.struct(F.lit(length).alias("length"), *[back(k, length).alias(name) for k, name in zip((3, 2, 1), names)])
        for length in (1, 2, 3)])
    known = F.filter(sequences, lambda s: s["length"] <= F.size("previous"))
    counts = calls.select(converted().alias("won"), F.explode(known).alias("s")).groupBy(*[F.col(f"s.{c}").alias(c) for c in names]).agg(
        F.count(F.lit(1)).alias("Next_Calls"), F.count_if("won").alias("Conversions"))
    return counts.withColumn("Conversion_Rate", F.col("Conversions") / F.col("Next_Calls"))


def removal_effects(start: np.ndarray, moves: np.ndarray, won: np.ndarray) -> np.ndarray:
    """Share of conversions lost if a campaign led nowhere, for every campaign of a Markov chain.

    ``start`` and ``won`` hold the probabilities of starting with a campaign and
    of converting right after it, ``moves`` those of going from one to another.
    """
    visits = np.linalg.inv(np.eye(len(start)) - moves)
    later = visits @ won
    reached = start @ visits / np.diag(visits)
    total = start @ later
    return reached * later / total if total > 0 else np.zeros(len(start))


def campaign_attribution(call_log: DataFrame) -> DataFrame:
    """Conversions divided among the campaigns of the accounts' calls, by how many would be lost without each.

    An account's path is its campaigns up to its first conversion.  The paths
    are counted as moves between campaigns; only these counts, one per pair of
    campaign names, reach the driver.
    """
    calls = materialize(distinct_calls(call_log.withColumn("won", F.coalesce(converted(), F.lit(False))),
                                       "Account_ID", "Date", "Campaign_Type", "won"), "campaign-calls")
    at = F.struct("Date", "Call_ID", "Campaign_Type")
    # Written, so that Spark can split an account with very many calls in the join.
    ends = materialize(calls.groupBy("Account_ID").agg(F.min(F.when(F.col("won"), at)).alias("won"), F.max(at).alias("last")), "path-ends")
    path = calls.drop("won").join(ends.select("Account_ID", F.col("won").alias("first")), "Account_ID").where(
        F.col("first").isNull() | (F.struct("Date", "Call_ID") <= F.struct("first.Date", "first.Call_ID"))).drop("first")
    before = F.get("previous", F.lit(0)).alias("before")
    moves = with_previous(path, "Account_ID", "Date", "Call_ID", "Campaign_Type", 1).groupBy(before, "Campaign_Type").count().collect()
    final = ends.groupBy(F.coalesce("won.Campaign_Type", "last.Campaign_Type").alias("last")).agg(
        F.count("won").alias("won"), F.count(F.lit(1)).alias("paths")).collect()
    accounts = dict(path.select("Account_ID", "Campaign_Type").distinct().groupBy("Campaign_Type").count().collect())

    names = sorted(accounts)
    place = {name: i for i, name in enumerate(names)}
    start, between, won, leaving = np.zeros(len(names)), np.zeros((len(names), len(names))), np.zeros(len(names)), np.zeros(len(names))
    for source, target, n in moves:
        if source is None:
            start[place[target]] += n
        else:
            between[place[source], place[target]] += n
    for last, n_won, paths in final:
        won[place[last]], leaving[place[last]] = n_won, paths
    leaving += between.sum(axis=1)
    effects = removal_effects(start / max(start.sum(), 1), between / leaving[:, None], won / leaving) if names else start
    shares = effects / effects.sum() if effects.sum() > 0 else effects
    return call_log.sparkSession.createDataFrame(
        [(name, accounts[name], int(won[i]), float(effects[i]), float(shares[i] * won.sum())) for i, name in enumerate(names)],
        "Campaign_Type string, Accounts bigint, Last_Touch bigint, Removal_Effect double, Attributed double")


def _log_likelihood(part: Column, whole: Column) -> Column:
    """``part * ln(part / whole)``, 0 if there is no part."""
    return F.when(part > 0, part * F.log(part / whole)).otherwise(0.0)


def rep_conversion_shifts(call_log: DataFrame, threshold: float = 12.0) -> DataFrame:
    """The week that best divides each rep's calls into two periods of different conversion rates.

    ``Gain`` is the likelihood-ratio statistic of the division; from
    ``threshold`` on, the change is more than chance.
    """
    weekly = distinct_calls(call_log, "Rep_Name", "Date", "Outcome").groupBy(
        "Rep_Name", F.to_date(F.date_trunc("week", "Date")).alias("Week")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(converted()).alias("c"))
    whole = Window.partitionBy("Rep_Name")
    earlier = whole.orderBy("Week").rowsBetween(Window.unboundedPreceding, -1)
    split = weekly.select(
        "Rep_Name", "Week", F.sum("n").over(earlier).alias("n1"), F.sum("c").over(earlier).alias("c1"),
        F.sum("n").over(whole).alias("n"), F.sum("c").over(whole).alias("c")).where(F.col("n1").isNotNull())
    split = split.withColumns({"n2": F.col("n") - F.col("n1"), "c2": F.col("c") - F.col("c1")})
    fit = lambda c, n: _log_likelihood(F.col(c), F.col(n)) + _log_likelihood(F.col(n) - F.col(c), F.col(n))
    gains = split.withColumn("Gain", 2 * (fit("c1", "n1") + fit("c2", "n2") - fit("c", "n"))).withColumn(
        "_most", F.max("Gain").over(whole))
    best = gains.where(F.col("Gain") > F.col("_most") - 1e-9).groupBy("Rep_Name").agg(
        F.min_by(F.struct("Week", "n1", "c1", "n2", "c2", "Gain"), "Week").alias("b"))
    return best.select(
        "Rep_Name", "b.Week", F.col("b.n1").alias("Calls_Before"), (F.col("b.c1") / F.col("b.n1")).alias("Rate_Before"),
        F.col("b.n2").alias("Calls_After"), (F.col("b.c2") / F.col("b.n2")).alias("Rate_After"), "b.Gain",
        (F.col("b.Gain") >= threshold).alias("Shifted"))
