"""Checks across the CRM exports and the dialer log.

Range checks, dialer re-posts, rep names missing from the roster, calls off
the rep's home territory, per-account call summaries, accounts linked by
shared contact emails, and the reconciliation of CRM call activities with the
dialer log.  Every check aggregates before it joins, so an account or rep
holding a large share of the rows is reduced map-side first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import crm_timestamp, month_key, strip_space, ts_literal
from quotaflow.functions.money import MONEY, exact_sum
from quotaflow.operators.components import connected_components
from quotaflow.session import materialize


def _finite(c: Column) -> Column:
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def _range_checks(as_of) -> dict[str, list[tuple[str, str, Column]]]:
    """Per export: column, check and condition; nulls and NaN never meet a range condition."""
    limit = ts_literal(as_of)
    return {
        "accounts": [
            ("Company_Size", "negative_size", _finite(F.col("Company_Size")) < 0),
            ("Historical_Conversion_Rate", "rate_above_one", _finite(F.col("Historical_Conversion_Rate")) > 1),
            ("Revenue_Potential", "negative_revenue", _finite(F.col("Revenue_Potential")) < 0),
        ],
        "prospects": [
            ("Historical_Conversion_Rate", "rate_above_one", _finite(F.col("Historical_Conversion_Rate")) > 1),
            ("Last_Contact", "future_date", crm_timestamp("Last_Contact") > limit),
        ],
        "activities": [("Activity_Date", "future_date", crm_timestamp("Activity_Date") > limit)],
        "call_log": [
            ("Revenue", "negative_revenue", F.col("Revenue") < 0),
            ("Date", "missing_date", F.col("Date").isNull()),
        ],
    }


def suspicious_values(
    accounts: DataFrame, prospects: DataFrame, call_log: DataFrame, activities: DataFrame,
    as_of="2026-01-01 00:00:00",
) -> DataFrame:
    """One row per range check with the number of raw rows it hits; each export is read once."""
    exports = {"accounts": accounts, "prospects": prospects, "activities": activities, "call_log": call_log}

    def counts(dataset: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
        hits = exports[dataset].agg(F.array(*[
            F.struct(F.lit(dataset).alias("dataset"), F.lit(column).alias("column"), F.lit(check).alias("check"),
                     F.count_if(condition).alias("n"))
            for column, check, condition in checks
        ]).alias("hits"))
        return hits.select(F.inline("hits"))

    return reduce(DataFrame.unionByName, [counts(*item) for item in _range_checks(as_of).items()])


def suspicious_values_detail(
    accounts: DataFrame, prospects: DataFrame, call_log: DataFrame, activities: DataFrame,
    as_of="2026-01-01 00:00:00",
) -> DataFrame:
    """The rows behind ``suspicious_values``, one per row and check that it meets, as review lists."""
    exports = {
        "accounts": (accounts, "Export_Seq", "Rep_Name"), "prospects": (prospects, "Prospect_ID", "Rep_Name"),
        "activities": (activities, "Activity_ID", "Owner"), "call_log": (call_log, "Call_ID", "Rep_Name"),
    }

    def rows(dataset: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
        table, row_id, rep = exports[dataset]
        hits = F.array_compact(F.array(*[
            F.when(condition, F.struct(
                F.lit(column).alias("column"), F.lit(check).alias("check"),
                (F.lit(None) if check.endswith("date") else F.col(column)).cast("double").alias("Number"),
                (F.col(column) if check == "future_date" else F.lit(None)).cast("string").alias("Date_Text")))
            for column, check, condition in checks
        ]))
        return table.select(
            F.lit(dataset).alias("dataset"), F.col(row_id).alias("Row_ID"), "Account_ID", F.col(rep).alias("Rep_Name"),
            F.inline(hits),
        ).select("dataset", "column", "check", "Row_ID", "Account_ID", "Rep_Name", "Number", "Date_Text")

    return reduce(DataFrame.unionByName, [rows(*item) for item in _range_checks(as_of).items()])


def call_log_duplicates(call_log: DataFrame) -> DataFrame:
    """Call ids posted more than once: number of copies and of distinct versions (nulls equal).

    Versions are told apart by two independent hashes of the whole row (96
    bits, computed map-side), so only ids and hashes are shuffled, not the
    rows with their free-text notes.  Two different rows of one call id share
    both hashes with negligible probability.
    """
    # Null flags keep rows that differ only in which field is null apart (the hashes skip nulls).
    cols = [F.col(c) for c in call_log.columns] + [F.col(c).isNull() for c in call_log.columns]
    row_key = [F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2")]
    versions = call_log.groupBy("Call_ID", *row_key).agg(F.count(F.lit(1)).alias("_copies"))
    return versions.groupBy("Call_ID").agg(
        F.sum("_copies").cast("bigint").alias("Copies"), F.count(F.lit(1)).alias("Versions")
    ).where(F.col("Copies") > 1)


def unknown_reps(
    roster: DataFrame, prospects: DataFrame, accounts: DataFrame, call_log: DataFrame, activities: DataFrame
) -> DataFrame:
    """Rep names used in the exports that match no roster name, with the likely roster name."""
    names = reduce(DataFrame.unionByName, [
        prospects.select(F.lit("prospects").alias("dataset"), F.col("Rep_Name").alias("Name")),
        accounts.select(F.lit("accounts").alias("dataset"), F.col("Rep_Name").alias("Name")),
        call_log.select(F.lit("call_log").alias("dataset"), F.col("Rep_Name").alias("Name")),
        activities.select(F.lit("activities").alias("dataset"), F.col("Owner").alias("Name")),
    ]).where(F.col("Name").isNotNull())
    used = names.groupBy("dataset", "Name").agg(F.count(F.lit(1)).alias("Rows"))
    known = roster.select(F.col("Rep_Name").alias("_known"))
    unknown = used.join(known, used["Name"] == known["_known"], "left_anti")
    near = roster.groupBy(F.lower(strip_space(F.col("Rep_Name"))).alias("_norm")).agg(
        F.min("Rep_Name").alias("Near_Match"))
    out = unknown.join(near, F.lower(strip_space(unknown["Name"])) == near["_norm"], "left")
    return out.select("dataset", "Name", "Rows", "Near_Match")


def account_call_summary(call_log: DataFrame) -> DataFrame:
    """Per account referenced by the log: calls, conversions, revenue, first and last call."""
    return call_log.where(F.col("Account_ID").isNotNull()).groupBy("Account_ID").agg(
        F.count(F.lit(1)).alias("Calls"),
        F.count_if(F.col("Outcome") == "Converted").alias("Conversions"),
        exact_sum(F.col("Revenue")).alias("Revenue"),
        F.min("Date").alias("First_Call"),
        F.max("Date").alias("Last_Call"),
    )


def off_territory_calls(call_log: DataFrame, roster: DataFrame) -> DataFrame:
    """Per roster rep and month, calls logged under a territory other than the rep's home."""
    home = roster.select("Rep_Name", F.col("Territory").alias("Home_Territory"))
    per_territory = call_log.where(F.col("Date").isNotNull()).groupBy(
        "Rep_Name", month_key(F.col("Date")).alias("Month"), "Territory"
    ).agg(F.count(F.lit(1)).alias("_calls"), F.sum(F.col("Revenue").cast(MONEY)).alias("_revenue"))
    off = F.col("Territory") != F.col("Home_Territory")
    out = per_territory.join(home, "Rep_Name").groupBy("Rep_Name", "Month", "Home_Territory").agg(
        F.coalesce(F.sum(F.when(off, F.col("_calls"))), F.lit(0)).alias("Calls"),
        F.count_if(off).alias("Territories"),
        F.coalesce(F.sum(F.when(off, F.col("_revenue"))), F.lit(0)).cast("double").alias("Revenue"),
        F.sum("_calls").alias("All_Calls"),
    ).where(F.col("Calls") > 0)
    return out.select("Rep_Name", "Month", "Home_Territory", "Calls", "Territories", "Revenue", "All_Calls",
                      (F.col("Calls").cast("double") / F.col("All_Calls").cast("double")).alias("Share"))


def email_key(c: Column) -> Column:
    """Trimmed, lower-cased email; null unless it has exactly one @ with text on both sides."""
    key = F.lower(strip_space(c))
    valid = key.rlike(r"^[^@]+@[^@]+$")
    return F.when(valid, key)


def linked_account_groups(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Accounts connected through shared contact emails, directly or by chains of any length.

    Each account is linked to the smallest account that holds the same email,
    so an email shared by many accounts makes one link per account and never
    pairs of them.  Groups are the connected components of these links.
    """
    ids = accounts.where(F.col("Account_ID").isNotNull()).select("Account_ID").distinct()
    held = (
        contacts.select("Account_ID", email_key(F.col("Email")).alias("key"))
        .where(F.col("key").isNotNull())
        .join(ids, "Account_ID", "left_semi")
        .distinct()
    )
    # Only emails held by two or more accounts link anything.
    shared = held.groupBy("key").agg(
        F.count(F.lit(1)).alias("_accounts"), F.min("Account_ID").alias("_first")).where(F.col("_accounts") > 1)
    links = materialize(held.join(shared, "key").select("Account_ID", "_first"), "linked-emails")
    groups = connected_components(links.select(F.col("Account_ID").alias("src"), F.col("_first").alias("dst")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("Group_Size"))
    emails = links.groupBy("Account_ID").agg(F.count(F.lit(1)).alias("Emails"))
    out = groups.join(sizes, "component").join(emails, F.col("node") == F.col("Account_ID"))
    return out.select("Account_ID", F.col("component").alias("Group_ID"), "Group_Size", "Emails")


def activity_call_reconciliation(activities: DataFrame, call_log: DataFrame, year: int = 2025) -> DataFrame:
    """Per account and month of ``year``: distinct CRM call activities against distinct dialer calls.

    Distinct ids are found by grouping on (account, month, id) first, which
    spreads a hot account over many tasks, then counted per account and month.
    """
    lo, hi = ts_literal(f"{year}-01-01 00:00:00"), ts_literal(f"{year + 1}-01-01 00:00:00")
    act_date = crm_timestamp("Activity_Date")
    crm = (
        activities.where(F.col("Account_ID").isNotNull() & (F.col("Activity_Type") == "Call"))
        .select("Account_ID", act_date.alias("_d"), "Activity_ID")
        .where((F.col("_d") >= lo) & (F.col("_d") < hi))
        .select("Account_ID", month_key(F.col("_d")).alias("Month"), "Activity_ID")
        .where(F.col("Activity_ID").isNotNull())
        .distinct()
        .groupBy("Account_ID", "Month").agg(F.count(F.lit(1)).alias("Crm_Calls"))
    )
    dialer = (
        call_log.where(F.col("Account_ID").isNotNull() & (F.col("Date") >= lo) & (F.col("Date") < hi))
        .select("Account_ID", month_key(F.col("Date")).alias("Month"), "Call_ID")
        .distinct()
        .groupBy("Account_ID", "Month").agg(F.count(F.lit(1)).alias("Dialer_Calls"))
    )
    both = crm.join(dialer, ["Account_ID", "Month"], "full_outer")
    crm_n = F.coalesce(F.col("Crm_Calls"), F.lit(0)).cast("bigint")
    dialer_n = F.coalesce(F.col("Dialer_Calls"), F.lit(0)).cast("bigint")
    return both.select("Account_ID", "Month", crm_n.alias("Crm_Calls"), dialer_n.alias("Dialer_Calls"),
                       (dialer_n - crm_n).alias("Difference"))



def _contact_days(call_log: DataFrame, activities: DataFrame) -> DataFrame:
    """Distinct days on which an account was called or had an activity."""
    called = call_log.select("Account_ID", F.to_date("Date").alias("Contact_Day"))
    noted = activities.select("Account_ID", F.to_date(crm_timestamp("Activity_Date")).alias("Contact_Day"))
    return called.union(noted).dropna().distinct()


def missed_follow_ups(
    call_log: DataFrame, activities: DataFrame, as_of: str = "2026-01-01", days: int = 14
) -> DataFrame:
    """Qualified calls whose account had no contact in the ``days`` after, and when the next one came.

    The next contact is looked up once per account and day in the ordered
    contact days, so the account's calls never meet each other in a join.
    """
    limit = F.lit(as_of).cast("date")
    contacts = _contact_days(call_log, activities).where(F.col("Contact_Day") < limit)
    following = contacts.withColumn(
        "Next_Contact", F.lead("Contact_Day").over(Window.partitionBy("Account_ID").orderBy("Contact_Day")))
    missed = following.where(
        (F.date_add("Contact_Day", days) < limit)
        & (F.col("Next_Contact").isNull() | (F.col("Next_Contact") > F.date_add("Contact_Day", days))))
    qualified = call_log.where((F.col("Outcome") == "Qualified") & F.col("Date").isNotNull()).select(
        "Call_ID", F.to_date("Date").alias("Call_Day"), "Account_ID", "Rep_Name", "Territory").distinct()
    return qualified.join(
        missed.withColumnRenamed("Contact_Day", "Call_Day"), ["Account_ID", "Call_Day"]
    ).select("Call_ID", "Call_Day", "Account_ID", "Rep_Name", "Territory", "Next_Contact")


def touches_to_conversion(call_log: DataFrame, activities: DataFrame) -> DataFrame:
    """Per converted account: its first conversion, and the calls, activities and days that led to it."""
    calls = call_log.where(F.col("Account_ID").isNotNull() & F.col("Date").isNotNull())
    won = calls.where(F.col("Outcome") == "Converted").groupBy("Account_ID").agg(F.min_by(
        F.struct("Call_ID", F.col("Date").alias("Converted_At"), "Rep_Name", "Campaign_Type"),
        F.struct("Date", "Call_ID")).alias("won"))
    touches = calls.select("Account_ID", F.lit(True).alias("is_call"), F.col("Call_ID").alias("id"), F.col("Date").alias("at")).union(
        activities.select("Account_ID", F.lit(False), "Activity_ID", crm_timestamp("Activity_Date")).dropna()).distinct()
    day = F.to_date("won.Converted_At")
    # Days before the conversion count as a whole, so a busy account meets its conversion with a row per day.  Only
    # on the day itself do the times of its calls matter.
    daily = touches.groupBy("Account_ID", F.to_date("at").alias("day")).agg(
        F.count_if("is_call").alias("calls"), F.count_if(~F.col("is_call")).alias("activities"))
    same_day = touches.where("is_call").select("Account_ID", F.to_date("at").alias("day"), "at").join(
        won.select("Account_ID", day.alias("day"), F.col("won.Converted_At").alias("until")), ["Account_ID", "day"]
    ).where("at < until").groupBy("Account_ID", "day").agg(F.count(F.lit(1)).alias("calls"), F.lit(0).cast("bigint").alias("activities"))
    led = daily.join(won, "Account_ID").where(F.col("day") < day).select(*daily.columns).unionByName(same_day).groupBy("Account_ID").agg(
        F.sum("calls").alias("calls"), F.sum("activities").alias("activities"), F.min("day").alias("first"))
    first = F.coalesce("first", day)
    return won.join(led, "Account_ID", "left").select(
        "Account_ID", "won.*", F.coalesce("calls", F.lit(0)).alias("Calls_Before"),
        F.coalesce("activities", F.lit(0)).alias("Activities_Before"), first.alias("First_Touch"),
        F.date_diff(day, first).cast("bigint").alias("Days_To_Convert"))
