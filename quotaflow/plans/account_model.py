"""Which accounts will convert in the coming month, learned from the months before.

For each of the last months it is known which accounts converted, and what was
known of them when that month began.  A logistic regression learns from these
pairs and is then asked about the month to come.
"""

from __future__ import annotations

import logging

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.dates import ts_literal
from quotaflow.plans.win_model import area_under_curve, log1p_or_null, logistic_pipeline, share_or_null, with_missing_flags
from quotaflow.session import materialize
from quotaflow.sources.loaders import load_accounts, load_activities

log = logging.getLogger(__name__)

CATEGORICAL = ["Territory", "Industry", "Campaign_Type"]
ATTRIBUTES = ["log_size", "log_revenue_potential", "conversion_rate"]
# Calls, conversions and activities are counted over these many months before the month in question.
SPANS = (1, 3, 6)
COUNTED = [f"{what}_{span}" for what in ("calls", "conversions", "activities") for span in SPANS]


def _history(what: dict[str, Column], at: Column, known: Column, starts: list[Column]) -> list[Column]:
    """Counts of rows that were known when each month began, over each span before it."""
    return [
        F.count_if(holds & (at < start) & (known < start) & (at >= start - F.make_ym_interval(F.lit(0), F.lit(span)))).alias(
            f"{name}_{span}_{back}")
        for back, start in enumerate(starts) for name, holds in what.items() for span in SPANS]


def account_months(accounts: DataFrame, activities: DataFrame, call_log: DataFrame, as_of: str, months: int = 3) -> DataFrame:
    """A row per account and month: what was known when the month began, and ``label``, whether the account converted in it.

    ``back`` is 0 for the month that ``as_of`` begins and counts the ``months``
    before it.  Labels of the latter come from calls logged before ``as_of``.
    ``last_logged`` is when the account's latest call was logged.  Each table is
    read once and reduced to a row per account before any join.
    """
    starts = [ts_literal(as_of) - F.make_ym_interval(F.lit(0), F.lit(back)) for back in range(months + 1)]
    end = starts[0] + F.make_ym_interval(F.lit(0), F.lit(1))
    date, logged = F.col("Date").cast("timestamp_ntz"), F.col("Logged_At").cast("timestamp_ntz")
    converted = F.col("Outcome") == "Converted"
    calls = call_log.where(date >= starts[-1] - F.make_ym_interval(F.lit(0), F.lit(max(SPANS)))).groupBy("Account_ID").agg(
        *_history({"calls": F.lit(True), "conversions": converted}, date, logged, starts),
        F.count_if(converted & (date >= starts[0]) & (date < end)).alias("label_0"),
        *[F.count_if(converted & (date >= starts[back]) & (date < starts[back - 1]) & (logged < starts[0])).alias(f"label_{back}")
          for back in range(1, months + 1)],
        F.max(logged).alias("last_logged"))
    done = F.col("Activity_Date")
    acts = load_activities(activities).groupBy("Account_ID").agg(
        *_history({"activities": F.lit(True)}, done, done, starts))
    known = load_accounts(accounts, [
        *CATEGORICAL, "Company_Size", "Revenue_Potential", "Historical_Conversion_Rate"]).where("Account_ID IS NOT NULL")
    counts = [c for c in [*calls.columns, *acts.columns] if c not in ("Account_ID", "last_logged")]
    joined = known.join(calls, "Account_ID", "left").join(acts, "Account_ID", "left").fillna(0, counts)
    per_month = F.array(*[
        F.struct(F.lit(back).alias("back"), *[F.log1p(F.col(f"{c}_{back}")).alias(c) for c in COUNTED],
                 (F.col(f"label_{back}") > 0).cast("double").alias("label"))
        for back in range(months + 1)])
    return joined.select(
        "Account_ID", "last_logged", *[F.coalesce(F.col(c).cast("string"), F.lit("<none>")).alias(c) for c in CATEGORICAL],
        log1p_or_null(F.col("Company_Size")).alias("log_size"),
        log1p_or_null(F.col("Revenue_Potential")).alias("log_revenue_potential"),
        share_or_null(F.col("Historical_Conversion_Rate")).alias("conversion_rate"), F.inline(per_month))


def account_conversion_scores(
    accounts: DataFrame, activities: DataFrame, call_log: DataFrame, as_of: str, months: int = 3
) -> DataFrame:
    """``Conversion_Probability`` of every account in the month that ``as_of`` begins, called before or not.

    Only what was logged before ``as_of`` is used.  If that month is over, the
    log says how well the probabilities rank the accounts that did convert.
    """
    rows = materialize(account_months(accounts, activities, call_log, as_of, months), "account-months")
    numeric = [*COUNTED, *ATTRIBUTES]
    ready = with_missing_flags(rows, numeric).fillna(0.0, numeric)
    if rows.isEmpty():
        return rows.select("Account_ID", F.lit(0.0).alias("Conversion_Probability"))
    model = logistic_pipeline(CATEGORICAL, numeric).fit(ready.where("back > 0"))
    # Sums over partitions differ in their last digits from run to run; the rounding hides that.
    scored = model.transform(ready.where("back = 0")).select(
        "Account_ID", F.round(vector_to_array("probability")[1], 6).alias("Conversion_Probability"), "label")
    after = ts_literal(as_of) + F.make_ym_interval(F.lit(0), F.lit(1))
    if rows.agg(F.max("last_logged") >= after).first()[0]:
        log.info("Account conversions from %s: area under the curve %s", as_of, area_under_curve(scored, "Conversion_Probability"))
    return scored.select("Account_ID", "Conversion_Probability")
