"""Lead ranking: score every lead, rank it and suggest the next action.

Leads are the account master (after the master build) or the prospect export
as it is.  The priority rank is a dense rank over the whole table, computed
without an unpartitioned window (see ``operators.ranking``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import crm_timestamp, ts_literal
from quotaflow.functions.scoring import (
    DEFAULT_SETTINGS,
    ScoreSettings,
    assign_tier,
    lead_fit_score,
    not_nan,
    with_lead_scores,
    zero_filled,
)
from quotaflow.operators.ranking import dense_rank_by_value
from quotaflow.plans.master import build_master
from quotaflow.session import materialize
from quotaflow.sources.loaders import EXPORT_ORDER, load_accounts, load_activities
from quotaflow.sources.sinks import write_table

LEAD_COLUMNS = ["Engagement_Score", "LTV_Score", "Fit_Score", "Priority_Score", "Priority_Rank", "Next_Action"]


def add_lead_scores(
    df: DataFrame, last_contact, as_of, settings: ScoreSettings = DEFAULT_SETTINGS, null_as_zero: bool = False
) -> DataFrame:
    """Add scores, dense priority rank and next action.

    ``last_contact`` is the parsed contact time (a column expression).  Blank
    numbers score the most, or nothing with ``null_as_zero``.
    """
    when = ts_literal(as_of) if not hasattr(as_of, "alias") else as_of
    scored = with_lead_scores(df, last_contact, when, settings, null_as_zero)
    # The rank reads the scores twice (distinct values, then the join back);
    # writing the scored table to the shared checkpoint folder computes it once.
    return dense_rank_by_value(materialize(scored, "scored-leads"), "Priority_Score", "Priority_Rank")


def prioritize_leads(
    accounts: DataFrame,
    contacts: DataFrame | None,
    activities: DataFrame | None,
    as_of="2026-01-01 00:00:00",
    settings: ScoreSettings = DEFAULT_SETTINGS,
    null_as_zero: bool = False,
) -> DataFrame:
    """Build the master, then score, rank and suggest an action for every account."""
    master = build_master(accounts, contacts, activities)
    ranked = add_lead_scores(master, F.col("Last_Contact"), as_of, settings, null_as_zero)
    return ranked.select(*master.columns, *LEAD_COLUMNS).orderBy(
        "Priority_Rank", F.col("Account_ID").asc_nulls_last())


def prioritize_prospects(
    prospects: DataFrame, as_of="2026-01-01 00:00:00", settings: ScoreSettings = DEFAULT_SETTINGS,
    null_as_zero: bool = False,
) -> DataFrame:
    """Lead ranking on the prospect export as it is; ``Last_Contact`` stays text."""
    ranked = add_lead_scores(prospects, crm_timestamp("Last_Contact"), as_of, settings, null_as_zero)
    return ranked.select(*prospects.columns, *LEAD_COLUMNS).orderBy("Priority_Rank", "Prospect_ID")


def write_leads(leads: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a ranking, replacing the previous one."""
    write_table(leads, path, fmt)


def display_name(df: DataFrame):
    """Prospect_Name if the column exists, else Account_Name, else the text Unknown."""
    for name in ("Prospect_Name", "Account_Name"):
        if name in df.columns:
            return F.col(name)
    return F.lit("Unknown")


def score_prospects_as_leads(
    prospects: DataFrame, as_of="2026-01-01 00:00:00", settings: ScoreSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """The lead scores and next action of every prospect, without a rank: enough for summaries."""
    return with_lead_scores(prospects, crm_timestamp("Last_Contact"), ts_literal(as_of), settings)


def top_leads(scored: DataFrame, id_col: str = "Prospect_ID", n: int = 10) -> DataFrame:
    """The first ``n`` rows by priority score, then id; only these are ranked."""
    best = scored.orderBy(F.col("Priority_Score").desc(), F.col(id_col).asc_nulls_last()).limit(n)
    rank = F.dense_rank().over(Window.orderBy(F.col("Priority_Score").desc()))
    return best.select(id_col, rank.cast("bigint").alias("Priority_Rank"), display_name(scored).alias("Name"), "Priority_Score", "Next_Action")


def lead_summary(scored: DataFrame) -> DataFrame:
    """Lead count, mean priority score and the number of distinct scores, which is the largest rank."""
    return scored.agg(
        F.count(F.lit(1)).alias("Leads"),
        F.avg("Priority_Score").alias("Avg_Priority_Score"),
        F.count_distinct("Priority_Score").alias("Max_Rank"),
    )


def next_action_mix(ranked: DataFrame) -> DataFrame:
    """Leads per rep and suggested action."""
    return ranked.groupBy("Rep_Name", "Next_Action").agg(F.count(F.lit(1)).alias("Leads"))


def lead_score_percentiles(ranked: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10/25/50/75/90th percentile priority scores per territory.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a large territory costs no single task its whole
    row set; the returned values are actual scores of the group.
    """
    qs = [0.10, 0.25, 0.50, 0.75, 0.90]
    agg = ranked.where(F.col("Territory").isNotNull()).groupBy("Territory").agg(
        F.count(F.lit(1)).alias("N"),
        F.percentile_approx("Priority_Score", qs, accuracy).alias("_p"),
    )
    names = ["P10", "P25", "P50", "P75", "P90"]
    return agg.select("Territory", "N", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def prospect_duplicates(prospects: DataFrame) -> DataFrame:
    """Prospect names listed more than once, with listings, distinct reps and the first id."""
    return (
        prospects.groupBy("Prospect_Name")
        .agg(
            F.count(F.lit(1)).alias("Listings"),
            F.count_distinct("Rep_Name").alias("Reps"),
            F.min("Prospect_ID").alias("First_Prospect_ID"),
        )
        .where(F.col("Listings") > 1)
    )


# Industries whose accounts get an extra fit point by default: the building
# trades the call programme targets.
TARGET_INDUSTRIES = ("Plumbing", "Electrical", "Roofing", "HVAC")


def fit_by_industry(
    accounts: DataFrame,
    target_industries=TARGET_INDUSTRIES,
    size_band=(20, 500),
) -> DataFrame:
    """Lead fit that also rewards target industries and a target company-size band.

    ``Fit_Score`` is the lead-ranking fit (campaign points plus the revenue
    bonus); ``Industry_Fit_Score`` adds 1 for a target industry (exact name) and
    1 for a company size inside ``size_band`` (inclusive), capped at 10.
    """
    acc = load_accounts(
        accounts, ["Account_Name", "Industry", "Company_Size", "Campaign_Type", "Revenue_Potential"])
    base = lead_fit_score(F.col("Campaign_Type"), F.col("Revenue_Potential"))
    size = not_nan(F.col("Company_Size").cast("double"))
    industry_bonus = F.when(F.col("Industry").isin(*target_industries), F.lit(1.0)).otherwise(F.lit(0.0))
    size_bonus = F.when(size.between(float(size_band[0]), float(size_band[1])), F.lit(1.0)).otherwise(F.lit(0.0))
    return acc.select(
        "Account_ID", "Account_Name", "Industry", "Company_Size", "Campaign_Type",
        base.alias("Fit_Score"),
        industry_bonus.alias("Industry_Bonus"),
        size_bonus.alias("Size_Bonus"),
        F.least(F.lit(10.0), base + industry_bonus + size_bonus).alias("Industry_Fit_Score"),
    )


def inactive_rep_book(roster: DataFrame, prospects: DataFrame, accounts: DataFrame) -> DataFrame:
    """Prospects and accounts still owned by inactive reps, per rep and book (zeros included)."""
    def book(df: DataFrame, dataset: str) -> DataFrame:
        revenue = not_nan(F.col("Revenue_Potential").cast("double"))
        return df.groupBy("Rep_Name").agg(
            F.count(F.lit(1)).alias("_rows"), F.sum(revenue).alias("_rev")
        ).select(F.lit(dataset).alias("_dataset"), F.col("Rep_Name").alias("_rep"), "_rows", "_rev")

    books = book(prospects, "prospects").unionByName(book(load_accounts(accounts, ["Rep_Name", "Revenue_Potential"]), "accounts"))
    inactive = roster.where(~F.col("Active")).select(
        F.explode(F.array(F.lit("prospects"), F.lit("accounts"))).alias("dataset"), "Rep_Name", "Territory"
    )
    out = inactive.join(
        books, (inactive["dataset"] == books["_dataset"]) & (inactive["Rep_Name"] == books["_rep"]), "left"
    )
    return out.select(
        "dataset", "Rep_Name", "Territory",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("Rows"),
        F.coalesce(F.col("_rev"), F.lit(0.0)).alias("Revenue_Potential"),
    )


def reassign_inactive_book(
    roster: DataFrame, prospects: DataFrame, accounts: DataFrame, pieces: int = 1024
) -> DataFrame:
    """A new owner for every prospect and account of an inactive rep: active reps of the territory in turn.

    The rows of a book and territory are numbered in ``pieces`` chosen by a hash
    of their id, each piece going on where the one before it ends, so a large
    territory isn't sorted in one task.  A territory without an active rep
    leaves the new owner null.
    """
    rows = prospects.select(F.lit("prospects").alias("dataset"), F.col("Prospect_ID").alias("Row_ID"), "Rep_Name").union(
        load_accounts(accounts, ["Rep_Name"]).select(F.lit("accounts"), "Account_ID", "Rep_Name"))
    inactive = roster.where(~F.col("Active")).select("Rep_Name", "Territory")
    book, piece = ["dataset", "Territory"], ["dataset", "Territory", "_piece"]
    owned = rows.join(inactive, "Rep_Name").withColumn("_piece", F.pmod(F.xxhash64("Row_ID"), F.lit(pieces)))
    before = Window.partitionBy(*book).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = owned.groupBy(*piece).agg(F.count(F.lit(1)).alias("_rows")).select(
        *piece, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(*piece).orderBy("Row_ID")) - 1

    active = roster.where("Active").select(
        "Territory", F.col("Rep_Name").alias("New_Rep"),
        (F.row_number().over(Window.partitionBy("Territory").orderBy("Rep_Name")) - 1).cast("bigint").alias("_turn"))
    reps = active.groupBy("Territory").agg(F.count(F.lit(1)).alias("_reps"))
    numbered = owned.withColumn("_place", place).join(offsets, piece).join(reps, "Territory", "left")
    return numbered.withColumn("_turn", (F.col("_place") + F.col("_offset")) % F.col("_reps")).join(
        active, ["Territory", "_turn"], "left").select(
        "dataset", "Row_ID", F.col("Rep_Name").alias("Old_Rep"), "Territory", "New_Rep")


def priority_score_backtest(
    accounts: DataFrame, activities: DataFrame, call_log: DataFrame, settings: ScoreSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """How many accounts of each priority tier were called and converted in the month after scoring.

    Accounts are scored at the start of every month with calls, from what was
    known then, once by the rule of the ranking (a blank conversion rate counts
    as the highest) and once with blanks as 0.  Activities and calls are summed
    per account and month before they meet the scores.
    """
    month = lambda c: F.trunc(c, "month")
    calls = call_log.where(F.col("Date").isNotNull()).groupBy(month("Date").alias("As_Of"), "Account_ID").agg(
        F.bool_or(F.coalesce(F.col("Outcome") == "Converted", F.lit(False))).alias("_converted"))
    # One value per calendar month of the log.
    months = [r[0] for r in calls.select("As_Of").distinct().orderBy("As_Of").collect()]
    months = F.array(*map(F.lit, months)).cast("array<date>")

    monthly = load_activities(activities).where(
        F.col("Account_ID").isNotNull() & F.col("Activity_Date").isNotNull()
    ).withColumn("_month", month("Activity_Date")).groupBy("Account_ID", "_month").agg(
        F.count("Activity_ID").alias("Total_Interactions"), F.max("Activity_Date").alias("Last_Contact"),
        *[F.count_if(F.col("Activity_Type") == kind).alias(f"{kind}s") for kind in ("Call", "Email", "Meeting")])
    known = monthly.withColumn("As_Of", F.explode(F.filter(months, lambda m: m > F.col("_month")))).groupBy(
        "Account_ID", "As_Of").agg(
        F.max("Last_Contact").alias("Last_Contact"),
        *[F.sum(c).alias(c) for c in ("Total_Interactions", "Calls", "Emails", "Meetings")])

    master = build_master(accounts.select(
        "Account_ID", "Account_Name", "Territory", "Campaign_Type", "Company_Size", "Revenue_Potential",
        "Historical_Conversion_Rate", *[c for c in accounts.columns if c == EXPORT_ORDER]))
    leads = master.where(F.col("Account_ID").isNotNull()).select(
        "Account_ID", "Campaign_Type", "Company_Size", "Revenue_Potential", "Historical_Conversion_Rate",
        F.explode(months).alias("As_Of"))
    leads = leads.join(known, ["Account_ID", "As_Of"], "left").join(calls, ["Account_ID", "As_Of"], "left").fillna(
        0, ["Total_Interactions", "Calls", "Emails", "Meetings"])
    rate = F.col("Historical_Conversion_Rate")
    both = leads.withColumn("Blank_As_Zero", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "Historical_Conversion_Rate", F.when(F.col("Blank_As_Zero"), zero_filled(rate)).otherwise(rate))
    scored = with_lead_scores(both, F.col("Last_Contact"), F.col("As_Of").cast("timestamp_ntz"), settings)
    tier = assign_tier(F.col("Priority_Score"), settings).cast("bigint")
    return scored.groupBy("As_Of", "Blank_As_Zero", tier.alias("Tier")).agg(
        F.count(F.lit(1)).alias("Accounts"), F.count("_converted").alias("Called"),
        F.count_if("_converted").alias("Converted")
    ).withColumn("Conversion_Rate", F.try_divide(F.col("Converted").cast("double"), F.col("Called").cast("double")))
