"""Commission pay from the sales log and the territory pay plan.

Revenue is split per month, rep and territory into retention and acquisition
sums (exact decimals, map-side partially aggregated), joined to the pay rule
of the territory (a territory-sized table that Spark broadcasts when its
measured size allows) and turned into commission and goal attainment.  Goals
never change pay.  A single month is cut with a timestamp range so that the
filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import month_key, month_range, ts_literal
from quotaflow.functions.money import MONEY, exact_sum_decimal
from quotaflow.functions.rounding import round_exact, round_scaled_even
from quotaflow.session import materialize
from quotaflow.sources.comp_plan import FALLBACK_RULE, RULE_FIELDS, validate_plan
from quotaflow.sources.loaders import CALL_LOG_REQUIRED, require_columns

STATEMENT_COLUMNS = [
    "Rep_Name", "Territory", "Period", "Retention_Revenue", "Acquisition_Revenue", "Retention_Commission",
    "Acquisition_Commission", "Total_Commission", "Retention_Goal_Pct", "Acquisition_Goal_Pct",
]


def comp_rules(plan: DataFrame, call_log: DataFrame | None = None) -> DataFrame:
    """The rule in force for every territory of the plan or the log; unknown ones get the fallback."""
    rules = validate_plan(plan)
    names = rules.select("Territory")
    if call_log is not None:
        names = names.unionByName(call_log.select(F.col("Territory").cast("string")))
    names = names.where(F.col("Territory").isNotNull()).distinct()
    planned = rules.withColumnRenamed("Territory", "_t").withColumn("_has", F.lit(True))
    joined = names.join(planned, names["Territory"] == planned["_t"], "left")
    has_rule = F.coalesce(F.col("_has"), F.lit(False))
    return joined.select(
        "Territory",
        *[F.when(has_rule, F.col(c)).otherwise(F.lit(float(FALLBACK_RULE[c]))).alias(c) for c in RULE_FIELDS],
        has_rule.alias("Has_Rule"),
    )


def revenue_split(call_log: DataFrame, period: str | None = None) -> DataFrame:
    """Retention and acquisition revenue and row count per month, rep and territory."""
    require_columns(call_log, CALL_LOG_REQUIRED, "call_log")
    log = call_log.where(F.col("Date").isNotNull() & F.col("Rep_Name").isNotNull() & F.col("Territory").isNotNull())
    if period is not None:
        start, end = month_range(period)
        log = log.where((F.col("Date") >= start) & (F.col("Date") < end))
    kind = F.col("Revenue_Type")
    return log.groupBy(month_key(F.col("Date")).alias("Period"), "Rep_Name", "Territory").agg(
        F.count(F.lit(1)).alias("Rows"),
        exact_sum_decimal(F.col("Revenue"), kind == "Retention").alias("_ret"),
        exact_sum_decimal(F.col("Revenue"), kind == "Acquisition").alias("_acq"),
    ).select(
        "Period", "Rep_Name", "Territory", "Rows",
        F.col("_ret").cast("double").alias("Retention_Revenue"),
        F.col("_acq").cast("double").alias("Acquisition_Revenue"),
    )


def _goal_pct(revenue, goal):
    return F.when(goal.isNull() | (goal == 0), F.lit(0.0)).otherwise(
        round_scaled_even(revenue / goal * F.lit(100.0), 1))


def statements(split: DataFrame, rules: DataFrame) -> DataFrame:
    """Commission statements from a revenue split and the territory rules."""
    r = rules.withColumnRenamed("Territory", "_t")
    joined = split.join(r, split["Territory"] == r["_t"], "left")
    fb = {c: F.coalesce(F.col(c), F.lit(float(FALLBACK_RULE[c]))) for c in ("retention_weight", "acquisition_weight",
                                                                             "base_rate")}
    has_rule = F.col("_t").isNotNull()
    ret_goal = F.when(has_rule, F.col("retention_goal")).otherwise(F.lit(FALLBACK_RULE["retention_goal"]))
    acq_goal = F.when(has_rule, F.col("acquisition_goal")).otherwise(F.lit(FALLBACK_RULE["acquisition_goal"]))
    ret = F.col("Retention_Revenue")
    acq = F.col("Acquisition_Revenue")
    ret_pay = ret * fb["base_rate"] * fb["retention_weight"]
    acq_pay = acq * fb["base_rate"] * fb["acquisition_weight"]
    return joined.select(
        "Rep_Name", "Territory", "Period",
        ret.alias("Retention_Revenue"),
        acq.alias("Acquisition_Revenue"),
        round_scaled_even(ret_pay, 2).alias("Retention_Commission"),
        round_scaled_even(acq_pay, 2).alias("Acquisition_Commission"),
        round_scaled_even(ret_pay + acq_pay, 2).alias("Total_Commission"),
        _goal_pct(ret, ret_goal).alias("Retention_Goal_Pct"),
        _goal_pct(acq, acq_goal).alias("Acquisition_Goal_Pct"),
    )


def compensation(call_log: DataFrame, plan: DataFrame, period: str = "2025-06") -> DataFrame:
    """Commission statement per rep and territory for one month, highest pay first."""
    out = statements(revenue_split(call_log, period), validate_plan(plan))
    return out.select(*STATEMENT_COLUMNS).orderBy(F.col("Total_Commission").desc(), "Rep_Name", "Territory")


def commission_total(statement_rows: DataFrame, period: str) -> DataFrame:
    """Statement count and total payable (sum of rounded totals, exact to the cent)."""
    return statement_rows.agg(
        F.count(F.lit(1)).alias("Statements"),
        F.coalesce(F.sum(F.col("Total_Commission").cast(MONEY)), F.lit(0).cast(MONEY)).cast("double")
        .alias("Total_Commission"),
    ).select(F.lit(period).alias("Period"), "Statements", "Total_Commission")


def compensation_all_months(call_log: DataFrame, plan: DataFrame) -> DataFrame:
    """Statements for every month of the log, each month independent."""
    out = statements(revenue_split(call_log), validate_plan(plan))
    return out.select("Period", *[c for c in STATEMENT_COLUMNS if c != "Period"])


def compensation_dated_plan(call_log: DataFrame, history: DataFrame) -> DataFrame:
    """Statements of every month under the rule in force on the month's first day.

    Of a territory's rules that began by then, the latest counts, and of equal
    dates the last one entered.  Without one the fallback rule applies.
    """
    # Read three times below; the log itself only once.
    split = materialize(revenue_split(call_log), "revenue-split")
    months = split.select("Period", "Territory").distinct()
    started = F.col("Valid_From") <= F.to_date(F.concat("Period", F.lit("-01")))
    rules = months.join(history, "Territory").where(started).groupBy("Period", "Territory").agg(
        F.max_by(F.struct("Rule_ID", *RULE_FIELDS), F.struct("Valid_From", "Rule_ID")).alias("rule"))
    # A rule holds for one month and territory, so the pair takes the place of the territory in the statements.
    pair = F.struct("Period", "Territory")
    dated = statements(
        split.withColumn("Territory", pair), rules.select(pair.alias("Territory"), *[f"rule.{c}" for c in RULE_FIELDS]))
    named = dated.withColumn("Territory", F.col("Territory.Territory")).join(
        rules.select("Period", "Territory", "rule.Rule_ID"), ["Period", "Territory"], "left")
    return named.select("Period", "Rep_Name", "Territory", "Rule_ID", *STATEMENT_COLUMNS[3:])


def late_pay_adjustments(call_log: DataFrame, plan: DataFrame) -> DataFrame:
    """Commission to add to or take from closed months because calls reached the log late.

    A month's pay closes when the next month begins.  Every statement with a
    call logged after that is compared with what was payable at the close.
    """
    log = call_log.where(F.col("Date").isNotNull() & F.col("Rep_Name").isNotNull() & F.col("Territory").isNotNull())
    closes = F.add_months(F.trunc("Date", "month"), 1).cast("timestamp_ntz")
    late = F.col("Logged_At").cast("timestamp_ntz") >= closes
    keys = ["Period", "Rep_Name", "Territory"]
    kinds = ("Retention", "Acquisition")
    # Priced twice below; the log is read only once.
    sums = materialize(log.groupBy(month_key(F.col("Date")).alias("Period"), "Rep_Name", "Territory").agg(
        F.count_if(late).alias("Late_Rows"),
        *[exact_sum_decimal(F.col("Revenue"), F.col("Revenue_Type") == k).alias(f"final_{k}") for k in kinds],
        *[exact_sum_decimal(F.col("Revenue"), (F.col("Revenue_Type") == k) & ~late).alias(f"paid_{k}") for k in kinds],
    ).where("Late_Rows > 0"), "late-revenue")
    rules = validate_plan(plan)

    def pay(state: str) -> DataFrame:
        split = sums.select(*keys, *[F.col(f"{state}_{k}").cast("double").alias(f"{k}_Revenue") for k in kinds])
        return statements(split, rules).select(*keys, F.col("Total_Commission").alias(f"{state.title()}_Commission"))

    change = F.col("Final_Commission").cast(MONEY) - F.col("Paid_Commission").cast(MONEY)
    return sums.select(*keys, "Late_Rows").join(pay("paid"), keys).join(pay("final"), keys).select(
        *keys, "Late_Rows", "Paid_Commission", "Final_Commission", change.cast("double").alias("Adjustment"))


def payroll_ledger(call_log: DataFrame, plan: DataFrame) -> DataFrame:
    """What each monthly pay run pays or reclaims, for its own month and as corrections to earlier ones.

    A run pays what the log shows by the end of its month, less what was paid
    before, so the amounts of a statement add up to its final commission.
    """
    log = call_log.where(F.col("Date").isNotNull() & F.col("Rep_Name").isNotNull() & F.col("Territory").isNotNull())
    kinds, statement = ("Retention", "Acquisition"), ["Period", "Rep_Name", "Territory"]
    monthly = log.groupBy(
        month_key(F.col("Logged_At")).alias("Pay_Month"), month_key(F.col("Date")).alias("Period"), "Rep_Name", "Territory"
    ).agg(*[exact_sum_decimal(F.col("Revenue"), F.col("Revenue_Type") == k).alias(k) for k in kinds])
    by_month = Window.partitionBy(*statement).orderBy("Pay_Month")
    known = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The pay month travels with the rep through the pricing.
    split = monthly.select(
        "Period", F.struct("Pay_Month", "Rep_Name").alias("Rep_Name"), "Territory",
        *[F.sum(k).over(known).cast("double").alias(f"{k}_Revenue") for k in kinds])
    due = statements(split, validate_plan(plan)).select(
        "Rep_Name.*", "Period", "Territory", F.col("Total_Commission").alias("Due"))
    paid = due.withColumn("Paid_Before", F.lag("Due", 1, 0.0).over(by_month))
    return paid.select(
        "Pay_Month", *statement, (F.col("Period") < F.col("Pay_Month")).alias("Correction"), "Paid_Before", "Due",
        (F.col("Due").cast(MONEY) - F.col("Paid_Before").cast(MONEY)).cast("double").alias("Amount"))


def ytd_commission(all_months: DataFrame) -> DataFrame:
    """Year-to-date commission per rep and territory after each month with a statement."""
    year = F.substring("Period", 1, 4)
    w = Window.partitionBy("Rep_Name", "Territory", year).orderBy("Period").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return all_months.select(
        "Period", "Rep_Name", "Territory", "Total_Commission",
        F.sum(F.col("Total_Commission").cast(MONEY)).over(w).cast("double").alias("YTD_Commission"),
    )


def projected_pay(
    call_log: DataFrame, plan: DataFrame, period: str = "2025-06", cutoff: str = "2025-06-16 00:00:00"
) -> DataFrame:
    """Month-to-date commission before ``cutoff`` and its straight-line projection to month end."""
    start, _ = month_range(period)
    before = call_log.where(F.col("Date") < ts_literal(cutoff))
    mtd = statements(revenue_split(before, period), validate_plan(plan))
    first_day = F.to_date(start)
    elapsed = F.datediff(F.to_date(ts_literal(cutoff)), first_day).cast("bigint")
    month_days = F.dayofmonth(F.last_day(first_day)).cast("bigint")
    return mtd.select(
        "Rep_Name", "Territory", "Period",
        F.col("Total_Commission").alias("MTD_Commission"),
        elapsed.alias("Elapsed"),
        month_days.alias("Month_Days"),
        F.when(elapsed > 0, round_scaled_even(
            F.col("Total_Commission") * month_days.cast("double") / elapsed.cast("double"), 2)
        ).alias("Projected_Commission"),
    )


def territory_commission_summary(all_months: DataFrame) -> DataFrame:
    """Per month and territory: statements, revenues and commission, exact sums."""
    def total(c):
        return F.sum(F.col(c).cast(MONEY)).cast("double").alias(c)

    return all_months.groupBy("Period", "Territory").agg(
        F.count(F.lit(1)).alias("Statements"),
        total("Retention_Revenue"), total("Acquisition_Revenue"), total("Total_Commission"),
    )


def rep_month_scorecard(call_log: DataFrame, all_months: DataFrame) -> DataFrame:
    """Per month and rep: calls, conversions, rate and revenue with the commission earned."""
    log = call_log.where(F.col("Date").isNotNull() & F.col("Rep_Name").isNotNull())
    activity = log.groupBy(month_key(F.col("Date")).alias("Period"), "Rep_Name").agg(
        F.count("Outcome").alias("Calls"),
        F.count_if(F.col("Outcome") == "Converted").alias("Conversions"),
        F.sum(F.col("Revenue").cast(MONEY)).cast("double").alias("Revenue"),
    )
    pay = all_months.groupBy(F.col("Period").alias("_p"), F.col("Rep_Name").alias("_r")).agg(
        F.sum(F.col("Total_Commission").cast(MONEY)).alias("_pay"))
    joined = activity.join(pay, (activity["Period"] == pay["_p"]) & (activity["Rep_Name"] == pay["_r"]), "left")
    rate = F.when(F.col("Calls") == 0, F.lit(0.0)).otherwise(
        round_exact(F.col("Conversions").cast("double") / F.col("Calls").cast("double") * F.lit(100.0), 1))
    return joined.select(
        "Period", "Rep_Name", "Calls", "Conversions", rate.alias("Conversion_Rate"), "Revenue",
        F.coalesce(F.col("_pay"), F.lit(0).cast(MONEY)).cast("double").alias("Total_Commission"),
    )
