"""Call sheets: whom each rep should call on a run date.

Prospects are scored (engagement, lifetime value, campaign fit), combined into
a weighted score and a tier, then capped per rep in sheet order (tier
ascending, score descending, identifier ascending).  The cap is a per-rep
top-k: with a literal limit Spark keeps at most ``capacity`` rows per rep in
each input partition before shuffling on the rep, so the busiest rep costs
no more than any other.  Scores use an explicit ``as_of`` instant; the run date
only names the output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import ts_literal
from quotaflow.functions.scoring import (
    DEFAULT_SETTINGS,
    ScoreSettings,
    tier_label,
    with_call_scores,
    with_static_call_scores,
    zero_filled,
)
from quotaflow.operators.ranking import top_n_per_group
from quotaflow.plans.master import build_master
from quotaflow.sources.loaders import load_prospects, require_columns
from quotaflow.sources.sinks import write_one_key

SCORE_COLUMNS = ["Engagement_Score", "LTV_Score", "Fit_Score", "Combined_Score", "Tier"]
SHEET_COLUMNS = [
    "Rep_Name", "Territory", "Prospect_Name", "Campaign_Type", "Tier", "Combined_Score",
    "Engagement_Score", "LTV_Score", "Fit_Score", "Last_Contact",
]
# Rows of all days together that a task of the call sheet history sorts.
SORTED_PER_TASK = 1_000_000


def _as_of(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else ts_literal(as_of)


def add_call_scores(df: DataFrame, as_of, settings: ScoreSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add the call-sheet scores to cleaned prospects (parsed date, zero-filled numbers)."""
    return with_call_scores(df, _as_of(as_of), settings)


def sheet_order(id_col: str) -> list[Column]:
    return [F.col("Tier").asc(), F.col("Combined_Score").desc(), F.col(id_col).asc_nulls_last()]


def score_prospects(prospects: DataFrame, as_of="2026-01-01 00:00:00", settings=DEFAULT_SETTINGS) -> DataFrame:
    """Scores and tier of every prospect, before any cap."""
    scored = add_call_scores(load_prospects(prospects), as_of, settings)
    return scored.select(
        "Prospect_ID", "Rep_Name", "Territory", "Prospect_Name", "Campaign_Type", "Last_Contact", *SCORE_COLUMNS
    )


def cap_per_rep(scored: DataFrame, capacity: int | None, id_col: str, extra_group: list[str] = ()) -> DataFrame:
    """Keep each rep's first ``capacity`` rows in sheet order; 0 or None keeps every row."""
    if not capacity:
        return scored
    with_rep = scored.where(F.col("Rep_Name").isNotNull())
    return top_n_per_group(with_rep, [*extra_group, "Rep_Name"], sheet_order(id_col), int(capacity))


def _sheet_select(df: DataFrame, id_col: str, source_columns: list[str]) -> DataFrame:
    optional = [c for c in ("Phone", "Email") if c in source_columns]
    return df.select(*SHEET_COLUMNS, *optional, id_col)


def call_sheet(
    prospects: DataFrame,
    as_of="2026-01-01 00:00:00",
    capacity: int | None = DEFAULT_SETTINGS.default_capacity,
    settings: ScoreSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Scored, tiered prospects capped per rep, in sheet order."""
    require_columns(prospects, ["Prospect_Name", "Rep_Name", "Territory", "Campaign_Type", "Last_Contact"], "prospects")
    scored = add_call_scores(load_prospects(prospects), as_of, settings)
    capped = cap_per_rep(scored, capacity, "Prospect_ID")
    return _sheet_select(capped, "Prospect_ID", prospects.columns).orderBy(*sheet_order("Prospect_ID"))


def write_call_sheet(sheet: DataFrame, path: str, run_date) -> None:
    """Write a sheet under its run date, replacing only that date's output, by nothing if the sheet is empty."""
    write_one_key(sheet, path, "Run_Date", run_date)


def tier_breakdown(sheet: DataFrame) -> DataFrame:
    """Rows per tier with its label, plus a total row (tier null, label Total), total last."""
    counts = sheet.rollup("Tier").agg(F.count(F.lit(1)).alias("Rows"), F.grouping("Tier").alias("_total"))
    return counts.select(
        F.when(F.col("_total") == 1, F.lit(None)).otherwise(F.col("Tier")).cast("bigint").alias("Tier"),
        F.when(F.col("_total") == 1, F.lit("Total")).otherwise(tier_label(F.col("Tier"))).alias("Label"),
        F.col("Rows").cast("bigint").alias("Rows"),
    ).orderBy(F.col("Tier").asc_nulls_last())


def rep_distribution(sheet: DataFrame) -> DataFrame:
    """Sheet rows per rep, largest first."""
    return (
        sheet.where(F.col("Rep_Name").isNotNull())
        .groupBy("Rep_Name")
        .agg(F.count(F.lit(1)).alias("Rows"))
        .orderBy(F.col("Rows").desc(), F.col("Rep_Name").asc())
    )


def master_prospects(master: DataFrame) -> DataFrame:
    """The master seen as a prospect list: the account is the prospect."""
    return master.select(
        "Account_ID",
        F.col("Account_Name").alias("Prospect_Name"),
        "Rep_Name", "Territory", "Campaign_Type", "Last_Contact",
        F.col("Total_Interactions").cast("double").alias("Total_Interactions"),
        F.col("Company_Size").cast("double").alias("Company_Size"),
        F.col("Revenue_Potential").cast("double").alias("Revenue_Potential"),
        zero_filled(F.col("Historical_Conversion_Rate")).alias("Historical_Conversion_Rate"),
        "Phone", "Email",
    )


def master_call_sheet(
    accounts: DataFrame,
    contacts: DataFrame | None,
    activities: DataFrame | None,
    as_of="2026-01-01 00:00:00",
    capacity: int | None = DEFAULT_SETTINGS.default_capacity,
    settings: ScoreSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The capped call sheet built from the account master; accounts are called by their owner."""
    prospects = master_prospects(build_master(accounts, contacts, activities))
    scored = add_call_scores(prospects, as_of, settings)
    capped = cap_per_rep(scored, capacity, "Account_ID")
    return _sheet_select(capped, "Account_ID", prospects.columns).orderBy(*sheet_order("Account_ID"))


def call_sheet_history(
    prospects: DataFrame,
    first="2025-12-01",
    last="2025-12-31",
    capacity: int | None = DEFAULT_SETTINGS.default_capacity,
    settings: ScoreSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """One call sheet per day from ``first`` to ``last``, each scored as of its own midnight."""
    if capacity:
        # A task sorts its prospects once for every day, so it gets a bounded number of them. Those of a rep stay
        # together: few tasks hold some of them, and each passes on a sheet's length a day at most.
        n_days = (dt.date.fromisoformat(str(last)) - dt.date.fromisoformat(str(first))).days + 1
        tasks = 1 + prospects.count() * max(1, n_days) // SORTED_PER_TASK
        prospects = prospects.repartitionByRange(tasks, "Rep_Name", "Prospect_ID")
    # Lifetime value and fit do not depend on the run date: score them once, before the days fan out.
    clean = with_static_call_scores(load_prospects(prospects))
    days = F.sequence(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"), F.expr("INTERVAL 1 DAY"))
    per_day = clean.withColumn("Run_Date", F.explode(days))
    scored = add_call_scores(per_day, F.col("Run_Date").cast("timestamp_ntz"), settings)
    capped = cap_per_rep(scored, capacity, "Prospect_ID", extra_group=["Run_Date"])
    return capped.select("Run_Date", "Prospect_ID", *SHEET_COLUMNS).orderBy(
        F.col("Run_Date"), *sheet_order("Prospect_ID"))


def _roster_caps(roster: DataFrame, default_capacity: int) -> DataFrame:
    return roster.select(
        F.col("Rep_Name").alias("_roster_rep"),
        F.coalesce(F.col("Capacity"), F.lit(default_capacity)).cast("bigint").alias("_cap"),
    )


def _largest_cap(caps: DataFrame, default_capacity: int) -> int:
    # A single scalar from the roster-sized table: the literal bound of the per-rep top-k.
    top = caps.agg(F.max("_cap")).first()[0]
    return max(int(top or 0), int(default_capacity))


def call_sheet_by_roster_capacity(
    prospects: DataFrame,
    roster: DataFrame,
    as_of="2026-01-01 00:00:00",
    default_capacity: int = DEFAULT_SETTINGS.default_capacity,
    settings: ScoreSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Call sheet capped by each rep's roster capacity (default when absent or null)."""
    scored = add_call_scores(load_prospects(prospects), as_of, settings).where(F.col("Rep_Name").isNotNull())
    caps = _roster_caps(roster, default_capacity)
    bound = _largest_cap(caps, default_capacity)
    with_cap = scored.join(caps, scored["Rep_Name"] == caps["_roster_rep"], "left").withColumn(
        "_cap", F.coalesce(F.col("_cap"), F.lit(default_capacity).cast("bigint"))
    )
    ranked = top_n_per_group(with_cap, ["Rep_Name"], sheet_order("Prospect_ID"), bound, position="_pos")
    capped = ranked.where(F.col("_pos") <= F.col("_cap"))
    return _sheet_select(capped, "Prospect_ID", prospects.columns).orderBy(*sheet_order("Prospect_ID"))


def rep_capacity_utilization(
    prospects: DataFrame,
    roster: DataFrame,
    as_of="2026-01-01 00:00:00",
    default_capacity: int = DEFAULT_SETTINGS.default_capacity,
) -> DataFrame:
    """Per roster rep: capacity, listings, sheet rows, utilization and waiting backlog."""
    listings = prospects.groupBy("Rep_Name").agg(F.count(F.lit(1)).alias("Listings"))
    sheet = call_sheet_by_roster_capacity(prospects, roster, as_of, default_capacity)
    sheet_rows = sheet.groupBy("Rep_Name").agg(F.count(F.lit(1)).alias("Sheet_Rows"))
    base = roster.select(
        "Rep_Name", "Territory", "Active",
        F.coalesce(F.col("Capacity"), F.lit(default_capacity)).cast("bigint").alias("Capacity"),
    )
    out = base.join(listings, "Rep_Name", "left").join(sheet_rows, "Rep_Name", "left")
    listed = F.coalesce(F.col("Listings"), F.lit(0)).cast("bigint")
    on_sheet = F.coalesce(F.col("Sheet_Rows"), F.lit(0)).cast("bigint")
    return out.select(
        "Rep_Name", "Territory", "Active", "Capacity",
        listed.alias("Listings"),
        on_sheet.alias("Sheet_Rows"),
        F.when(F.col("Capacity") != 0, on_sheet.cast("double") / F.col("Capacity").cast("double")).alias("Utilization"),
        (listed - on_sheet).alias("Backlog"),
    )


def assign_calls_by_roster(
    prospects: DataFrame,
    roster: DataFrame,
    as_of="2026-01-01 00:00:00",
    default_capacity: int = DEFAULT_SETTINGS.default_capacity,
    settings: ScoreSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Deal each territory's prospects, best first, round-robin to its active roster reps.

    Every active rep of a territory owns ``capacity`` slots.  Slots are ordered
    by round (a rep's first slot, then second, ...) and rep name, so the best
    prospect goes to the first rep, the next to the second, and reps with spare
    capacity keep receiving after the others are full.  Prospects beyond the
    territory's total capacity stay unassigned and are not returned; prospects
    whose territory has no active rep are not returned either.
    """
    reps = roster.where(F.col("Active")).select(
        F.col("Territory").alias("_territory"),
        F.col("Rep_Name").alias("Assigned_Rep"),
        F.coalesce(F.col("Capacity"), F.lit(default_capacity)).cast("int").alias("_cap"),
    ).where(F.col("_cap") > 0)
    slots = reps.withColumn("_round", F.explode(F.sequence(F.lit(1), F.col("_cap"))))
    slots = slots.withColumn(
        "Slot", F.row_number().over(Window.partitionBy("_territory").orderBy("_round", "Assigned_Rep"))
    ).select("_territory", "Assigned_Rep", "Slot")
    # Scalar bound from the roster-sized slot table, for a literal per-territory top-k.
    bound = slots.groupBy("_territory").count().agg(F.max("count")).first()[0] or 0

    scored = add_call_scores(load_prospects(prospects), as_of, settings).where(F.col("Territory").isNotNull())
    ranked = top_n_per_group(scored, ["Territory"], sheet_order("Prospect_ID"), int(bound), position="Slot")
    dealt = ranked.join(
        slots, (ranked["Territory"] == slots["_territory"]) & (ranked["Slot"] == slots["Slot"]), "inner"
    ).drop(slots["Slot"])
    return dealt.select(
        "Territory", F.col("Slot").cast("bigint").alias("Slot"), "Assigned_Rep",
        F.col("Rep_Name").alias("Exported_Rep"), "Prospect_ID", "Prospect_Name", "Campaign_Type",
        "Tier", "Combined_Score", "Engagement_Score", "LTV_Score", "Fit_Score", "Last_Contact",
    ).orderBy("Territory", "Slot")

