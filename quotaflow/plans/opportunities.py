"""Opportunity analytics: account pipeline totals, deal velocity and win likelihood."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import month_key, strip_space, ts_literal
from quotaflow.functions.money import MONEY, exact_sum_decimal
from quotaflow.sources.loaders import load_accounts

WON = "Closed Won"
LOST = "Closed Lost"


def account_opportunity_summary(accounts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per exported account: open, won and lost counts and amounts of its opportunities.

    Opportunities are summed per account first; the per-account totals then
    meet the deduplicated accounts one row to one row.
    """
    stage = F.col("Stage")
    won = stage == WON
    lost = stage == LOST
    open_ = ~(won | lost)
    amount = F.col("Amount").cast(MONEY)
    per_account = opportunities.where(F.col("Account_ID").isNotNull()).groupBy(
        F.col("Account_ID").alias("_id")).agg(
        F.count_if(open_).alias("Open"),
        F.count_if(won).alias("Won"),
        F.count_if(lost).alias("Lost"),
        F.sum(F.when(open_, amount)).alias("_open_amt"),
        F.sum(F.when(won, amount)).alias("_won_amt"),
        F.sum(F.when(open_ & F.col("Amount").isNotNull() & F.col("Probability").isNotNull(),
                     F.col("Amount").cast("double") * F.col("Probability") / F.lit(100.0))).alias("_weighted"),
        F.max(F.when(won | lost, F.col("Close_Date"))).alias("Last_Close_Date"),
    )
    acc = load_accounts(accounts, ["Account_Name"]).where(F.col("Account_ID").isNotNull())
    out = acc.join(per_account, acc["Account_ID"] == per_account["_id"], "left")
    zero = F.lit(0).cast(MONEY)
    return out.select(
        "Account_ID", "Account_Name",
        F.coalesce(F.col("Open"), F.lit(0)).cast("bigint").alias("Open"),
        F.coalesce(F.col("Won"), F.lit(0)).cast("bigint").alias("Won"),
        F.coalesce(F.col("Lost"), F.lit(0)).cast("bigint").alias("Lost"),
        F.coalesce(F.col("_open_amt"), zero).cast("double").alias("Open_Amount"),
        F.coalesce(F.col("_won_amt"), zero).cast("double").alias("Won_Amount"),
        F.col("_weighted").alias("Weighted_Open_Amount"),
        F.col("Last_Close_Date").cast("date").alias("Last_Close_Date"),
    )


def deal_velocity(opportunities: DataFrame) -> DataFrame:
    """Per rep: closed deals, wins, win rate and mean days from creation to close of won deals."""
    closed = opportunities.where(F.col("Rep_Name").isNotNull() & F.col("Stage").isin(WON, LOST))
    won = F.col("Stage") == WON
    days = F.datediff(F.col("Close_Date"), F.to_date("Created_Date"))
    out = closed.groupBy("Rep_Name").agg(
        F.count(F.lit(1)).alias("Closed"),
        F.count_if(won).alias("Won"),
        F.avg(F.when(won & F.col("Close_Date").isNotNull(), days.cast("double"))).alias("Avg_Days_To_Close"),
    )
    return out.select("Rep_Name", "Closed", "Won",
                      (F.col("Won").cast("double") / F.col("Closed").cast("double")).alias("Win_Rate"),
                      "Avg_Days_To_Close")


def _stage_key(stage: Column) -> Column:
    """Stages are compared without case and outer white space."""
    return F.lower(strip_space(stage))


def _stays(stage_history: DataFrame) -> DataFrame:
    """Each stay of an opportunity in a stage, from ``Entered_At`` to ``_end`` (null for the last one).

    Saving the same stage again doesn't begin a new stay.
    """
    order = Window.partitionBy("Opportunity_ID").orderBy("Entered_At", "Change_ID")
    changes = stage_history.where(F.col("Entered_At").isNotNull()).select(
        "Opportunity_ID", "Entered_At", "Change_ID", _stage_key(F.col("Stage")).alias("Stage"))
    return changes.withColumn("_before", F.lag("Stage").over(order)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("Stage"))
    ).withColumn("_end", F.lead("Entered_At").over(order))


def _days(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(86400000000.0)


def stage_velocity(stage_history: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per pipeline stage: stays, their mean length in days, and how many deals that reached it were won."""
    stays = _stays(stage_history)
    days = _days(F.col("Entered_At"), F.col("_end"))
    # One row per opportunity and stage, so that a deal that came back counts once.
    reached = stays.groupBy("Opportunity_ID", "Stage").agg(
        F.count(F.lit(1)).alias("Stays"), F.count("_end").alias("Finished"), F.sum(days).alias("_days"))
    closed = opportunities.where(F.col("Is_Won").isNotNull()).select("Opportunity_ID", "Is_Won")
    out = reached.join(closed, "Opportunity_ID", "left").groupBy("Stage").agg(
        F.sum("Stays").alias("Stays"), F.sum("Finished").alias("Finished"), F.sum("_days").alias("_days"),
        F.count("Is_Won").alias("Closed"), F.count_if("Is_Won").alias("Won"))
    return out.select(
        "Stage", "Stays", "Finished", F.try_divide("_days", F.col("Finished").cast("double")).alias("Avg_Days"),
        "Closed", "Won", F.try_divide(F.col("Won").cast("double"), F.col("Closed").cast("double")).alias("Win_Share"))


def stalled_opportunities(
    stage_history: DataFrame, opportunities: DataFrame, as_of="2026-01-01 00:00:00"
) -> DataFrame:
    """Open opportunities that have been in their stage for longer than deals usually stay there.

    The usual stay is the mean length of all finished stays in the stage.
    """
    when = ts_literal(as_of)
    present = _stays(stage_history).where(F.col("Entered_At") < when).groupBy("Opportunity_ID").agg(
        F.max_by(F.struct("Stage", "Entered_At"), F.struct("Entered_At", "Change_ID")).alias("stay")
    ).select("Opportunity_ID", "stay.Stage", _days(F.col("stay.Entered_At"), when).alias("Days_In_Stage"))
    usual = stage_velocity(stage_history, opportunities).select("Stage", F.col("Avg_Days").alias("Usual_Days"))
    deals = opportunities.where(F.col("Is_Won").isNull()).select(
        "Opportunity_ID", "Rep_Name", "Account_ID", F.col("Amount").cast(MONEY).alias("Amount"))
    return deals.join(present, "Opportunity_ID").join(usual, "Stage").where("Days_In_Stage > Usual_Days").select(
        "Opportunity_ID", "Rep_Name", "Account_ID", "Amount", "Stage", "Days_In_Stage", "Usual_Days")


def open_deal_forecast(stage_history: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per closing month and rep: open deals, their amount, and the part of it that is likely to be won.

    An amount is weighted by the share of won deals among those that reached
    the same stage.  Amounts are summed per stage before they are weighted.
    """
    deals = opportunities.where(F.col("Is_Won").isNull() & F.col("Rep_Name").isNotNull()).groupBy(
        month_key(F.col("Close_Date")).alias("Month"), "Rep_Name", _stage_key(F.col("Stage")).alias("Stage")).agg(
        F.count(F.lit(1)).alias("_deals"), exact_sum_decimal(F.col("Amount")).alias("_amount"))
    shares = stage_velocity(stage_history, opportunities).select("Stage", "Win_Share")
    likely = F.col("_amount").cast("double") * F.coalesce("Win_Share", F.lit(0.0))
    return deals.join(shares, "Stage", "left").groupBy("Month", "Rep_Name").agg(
        F.sum("_deals").alias("Deals"), F.sum("_amount").cast("double").alias("Amount"),
        F.sum(likely).alias("Expected_Amount"))


def deal_survival(opportunities: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Share of each campaign's deals still open, and won, by days since creation.

    Open deals count as watched until ``as_of``, so young ones don't pull the
    shares up or down.  Deals are counted per age before any ordering.
    """
    limit, created = F.lit(as_of).cast("date"), F.to_date("Created_Date")
    closed = F.col("Is_Won").isNotNull() & (F.col("Close_Date") < limit)
    until = F.when(closed, F.col("Close_Date")).otherwise(limit)
    known = opportunities.where(F.col("Is_Won").isNull() | F.col("Close_Date").isNotNull())
    ages = known.select(
        "Campaign_Type", F.date_diff(until, created).cast("bigint").alias("Age"), F.coalesce(closed, F.lit(False)).alias("closed"),
        "Is_Won").where("Age >= 0").groupBy("Campaign_Type", "Age").agg(
        F.count(F.lit(1)).alias("deals"), F.count_if("closed").alias("Closed"), F.count_if(F.col("closed") & F.col("Is_Won")).alias("Won"))
    by_age = Window.partitionBy("Campaign_Type").orderBy("Age")
    so_far = by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = ages.withColumn("At_Risk", F.sum("deals").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    shares = at_risk.where("Closed > 0").withColumn(
        "Open_Share", F.product(1 - F.col("Closed") / F.col("At_Risk")).over(so_far))
    won = F.col("Won") / F.col("At_Risk") * F.lag("Open_Share", 1, 1.0).over(by_age)
    return shares.withColumn("_won", won).select(
        "Campaign_Type", "Age", "At_Risk", "Closed", "Won", "Open_Share", F.sum("_won").over(so_far).alias("Won_Share"))
