"""The account master and the data-quality checks of its inputs.

The master has one cleaned row per account key with its primary contact and
activity counts.  Contacts and activities are optional inputs.  The plan
reduces before it joins: contacts collapse to one primary contact per account
and activities to one summary row per account, both with map-side partial
aggregation, so an account with a huge share of the activity never lands
whole in one task.  The two joins then meet one row per account on each side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.dates import crm_timestamp, days_between, is_missing_text, ts_literal
from quotaflow.operators.dedup import duplicate_stats
from quotaflow.functions.scoring import zero_filled
from quotaflow.session import materialize
from quotaflow.sources.loaders import (
    ACCOUNT_DATES,
    ACCOUNT_REQUIRED,
    keep_first_exported,
    load_accounts,
    load_activities,
    load_contacts,
    require_columns,
)

ACTIVITY_COLUMNS = ["Total_Interactions", "Last_Contact", "First_Contact", "Calls", "Emails", "Meetings"]
CONTACT_COLUMNS = ["Full_Name", "Phone", "Email"]
# Master columns that are zero-filled and truncated to whole numbers.
FILLED_COUNTS = ["Total_Interactions", "Calls", "Emails", "Meetings", "Company_Size", "Revenue_Potential"]


def _activity_aggregate(acts: DataFrame, keys: list[str]) -> DataFrame:
    kind = F.col("Activity_Type")
    return acts.groupBy(*keys).agg(
        F.count("Activity_ID").alias("Total_Interactions"),
        F.max("Activity_Date").alias("Last_Contact"),
        F.min("Activity_Date").alias("First_Contact"),
        F.count_if(kind == "Call").alias("Calls"),
        F.count_if(kind == "Email").alias("Emails"),
        F.count_if(kind == "Meeting").alias("Meetings"),
    )


def activity_summary(activities: DataFrame) -> DataFrame:
    """Per non-null account: activity count, kinds counted exactly, first and last date."""
    acts = activities if dict(activities.dtypes).get("Activity_Date") == "timestamp_ntz" else load_activities(activities)
    return _activity_aggregate(acts.where(F.col("Account_ID").isNotNull()), ["Account_ID"])


def primary_contact(contacts: DataFrame) -> DataFrame:
    """Per account (null is one group), the deduplicated contact with the lowest id, null id last."""
    clean = load_contacts(contacts)
    rank_key = F.struct(F.col("Contact_ID").isNull().alias("no_id"), F.col("Contact_ID").alias("id"))
    packed = F.struct("Contact_ID", *CONTACT_COLUMNS)
    best = clean.groupBy("Account_ID").agg(F.min_by(packed, rank_key).alias("_c"))
    return best.select("Account_ID", "_c.Contact_ID", *[f"_c.{c}" for c in CONTACT_COLUMNS])


def _null_safe_key(df: DataFrame, key: str) -> DataFrame:
    """Add the two columns of a null-safe join key on ``key``: value (0 when null) and null flag."""
    return df.withColumn("_k", F.coalesce(F.col(key), F.lit(0).cast(df.schema[key].dataType))).withColumn(
        "_k_null", F.col(key).isNull())


def build_master(
    accounts: DataFrame,
    contacts: DataFrame | None = None,
    activities: DataFrame | None = None,
) -> DataFrame:
    """One row per account key with primary contact and activity counts.

    The three inputs are each aggregated on the same two key columns (the
    account id with nulls mapped to 0, and a null flag), which is the
    null-safe form of the account key.  Both joins then meet inputs that are
    already hash-partitioned on those columns, so neither join shuffles again.
    """
    require_columns(accounts, ACCOUNT_REQUIRED, "accounts")
    keyed = _null_safe_key(accounts, "Account_ID")
    # An account's own phone or email stays beside the contact's, under another name.
    for c in set(CONTACT_COLUMNS) & set(accounts.columns):
        keyed = keyed.withColumnRenamed(c, f"Account_{c}")
    master = keep_first_exported(keyed, ["_k", "_k_null"])
    for c in ACCOUNT_DATES:
        if c in master.columns:
            master = master.withColumn(c, crm_timestamp(c))
    keys = ["_k", "_k_null"]
    if contacts is not None:
        clean = _null_safe_key(load_contacts(contacts), "Account_ID")
        rank_key = F.struct(F.col("Contact_ID").isNull().alias("no_id"), F.col("Contact_ID").alias("id"))
        prim = clean.groupBy(*keys).agg(F.min_by(F.struct(*CONTACT_COLUMNS), rank_key).alias("_c")).select(
            *keys, *[F.col(f"_c.{c}").alias(c) for c in CONTACT_COLUMNS])
        master = master.join(prim, keys, "left")
    else:
        for c in CONTACT_COLUMNS:
            master = master.withColumn(c, F.lit(None).cast("string"))
    if activities is not None:
        acts = load_activities(activities).where(F.col("Account_ID").isNotNull())
        summary = _activity_aggregate(_null_safe_key(acts, "Account_ID"), keys)
        master = master.join(summary, keys, "left")
    else:
        master = master.select(
            "*",
            F.lit(0).cast("bigint").alias("Total_Interactions"),
            F.lit(None).cast("timestamp_ntz").alias("Last_Contact"),
            F.lit(None).cast("timestamp_ntz").alias("First_Contact"),
            F.lit(0).cast("bigint").alias("Calls"),
            F.lit(0).cast("bigint").alias("Emails"),
            F.lit(0).cast("bigint").alias("Meetings"),
        )
    for c in FILLED_COUNTS:
        if c in master.columns:
            master = master.withColumn(
                c, zero_filled(F.col(c)).try_cast("bigint")
            )
    ordered = [c for c in master.columns if c not in CONTACT_COLUMNS + ACTIVITY_COLUMNS + keys]
    return master.select(*ordered, *CONTACT_COLUMNS, *ACTIVITY_COLUMNS)


def duplicate_count(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Rows, distinct keys and removable duplicates of the account and contact exports."""
    def one(df: DataFrame, dataset: str, key: str) -> DataFrame:
        return duplicate_stats(df, key).select(
            F.lit(dataset).alias("dataset"), F.lit(key).alias("key_column"), "Rows", "Keys", "Duplicates"
        )

    return one(accounts, "accounts", "Account_ID").unionByName(one(contacts, "contacts", "Contact_ID"))


def _date_counts(column) -> list:
    raw = column.cast("string")
    present = ~is_missing_text(raw)
    return [F.count_if(present).alias("Present"), F.count_if(present & crm_timestamp(raw).isNull()).alias("Invalid")]


def _date_check(df: DataFrame, dataset: str, column: str) -> DataFrame:
    return df.agg(*_date_counts(F.col(column))).select(F.lit(dataset).alias("dataset"), F.lit(column).alias("column"), "Present", "Invalid")


def _account_date_checks(accounts: DataFrame) -> DataFrame:
    """The date checks of the deduplicated accounts, all columns in one pass over keys and dates only."""
    dates = [c for c in ACCOUNT_DATES if c in accounts.columns]
    firsts = keep_first_exported(accounts, ["Account_ID"], dates)
    checks = F.array(*[
        F.struct(F.lit("accounts").alias("dataset"), F.lit(c).alias("column"), *_date_counts(F.col(c))) for c in dates
    ]) if dates else F.array().cast("array<struct<dataset:string,column:string,Present:bigint,Invalid:bigint>>")
    return firsts.agg(F.count(F.lit(1)), checks.alias("checks")).select(F.inline("checks"))


def invalid_date_count(accounts: DataFrame, activities: DataFrame) -> DataFrame:
    """Present and unparseable date values per date column (accounts after dedup)."""
    require_columns(accounts, ACCOUNT_REQUIRED, "accounts")
    return _account_date_checks(accounts).unionByName(_date_check(activities, "activities", "Activity_Date"))


def quality_report(accounts: DataFrame, contacts: DataFrame | None, activities: DataFrame | None) -> DataFrame:
    """One finding per non-zero duplicate or invalid-date count of the master build."""
    duplicates = [duplicate_stats(accounts, "Account_ID").select(
        F.lit("accounts").alias("dataset"), F.lit("Account_ID").alias("column"), F.col("Duplicates").alias("n"))]
    if contacts is not None:
        duplicates.append(duplicate_stats(contacts, "Contact_ID").select(
            F.lit("contacts").alias("dataset"), F.lit("Contact_ID").alias("column"), F.col("Duplicates").alias("n")))
    dates = _account_date_checks(accounts)
    if activities is not None:
        dates = dates.unionByName(_date_check(activities, "activities", "Activity_Date"))
    return _findings(reduce(DataFrame.unionByName, duplicates), dates)


def _findings(duplicates: DataFrame, dates: DataFrame) -> DataFrame:
    """Non-zero counts with a message each."""
    found = duplicates.withColumn("check", F.lit("duplicate")).unionByName(
        dates.select("dataset", "column", F.col("Invalid").alias("n"), F.lit("invalid_date").alias("check")))
    message = F.when(
        F.col("check") == "duplicate", F.format_string("%s: removed %d duplicate rows by %s", "dataset", "n", "column")
    ).otherwise(F.format_string("%s: %d invalid values in %s set to null", "dataset", "n", "column"))
    return found.where(F.col("n") > 0).select(
        "dataset", "check", "column", F.col("n").cast("bigint").alias("n"), message.alias("message"))


def contact_coverage(accounts: DataFrame, contacts: DataFrame, activities: DataFrame) -> DataFrame:
    """Per territory: deduplicated accounts, and those without any contact or activity row."""
    acc = load_accounts(accounts, ["Territory"]).where(F.col("Account_ID").isNotNull())
    with_contact = contacts.where(F.col("Account_ID").isNotNull()).select(
        F.col("Account_ID").alias("_c")).distinct()
    with_activity = activities.where(F.col("Account_ID").isNotNull()).select(
        F.col("Account_ID").alias("_a")).distinct()
    flagged = (
        acc.join(with_contact, acc["Account_ID"] == with_contact["_c"], "left")
        .join(with_activity, acc["Account_ID"] == with_activity["_a"], "left")
    )
    return flagged.groupBy("Territory").agg(
        F.count(F.lit(1)).alias("Accounts"),
        F.count_if(F.col("_c").isNull()).alias("Without_Contact"),
        F.count_if(F.col("_a").isNull()).alias("Without_Activity"),
    )


def orphan_records(accounts: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Per child export: rows, rows without an account reference, rows naming no exported account.

    All children are counted in one aggregation on (dataset, account
    reference), combined map-side, so a reference shared by a large share of
    the rows reaches the single join with the exported keys as one row.
    """
    known = accounts.where(F.col("Account_ID").isNotNull()).select(F.col("Account_ID").alias("_k")).distinct()
    refs = reduce(DataFrame.unionByName, [
        child.select(F.lit(dataset).alias("dataset"), F.col("Account_ID").cast("bigint").alias("Account_ID"))
        for dataset, child in children.items()
    ])
    per_ref = refs.groupBy("dataset", "Account_ID").agg(F.count(F.lit(1)).alias("_n"))
    matched = per_ref.join(known, per_ref["Account_ID"] == known["_k"], "left")
    counted = matched.groupBy("dataset").agg(
        F.sum("_n").cast("bigint").alias("Rows"),
        F.coalesce(F.sum(F.when(F.col("Account_ID").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("Null_Account"),
        F.coalesce(F.sum(F.when(F.col("Account_ID").isNotNull() & F.col("_k").isNull(), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("Orphans"),
    )
    # Every child appears, even an empty one.
    names = accounts.sparkSession.createDataFrame([(d,) for d in children], "dataset string")
    out = names.join(counted, "dataset", "left")
    return out.select(
        "dataset",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("Rows", "Null_Account", "Orphans")],
    )


def merge_new_accounts(existing: DataFrame, later_export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of a later account export to insert into a clean account table, and merge counts.

    A key already in the table keeps its row; a new key (null is one key) is
    inserted with its earliest record.  Returns ``(rows_to_insert, stats)``
    where ``stats`` has one ``(metric, n)`` row each for rows read, rows
    inserted and keys skipped as already present.
    """
    keys = existing.select(F.col("Account_ID").alias("_k"), F.lit(True).alias("_known")).distinct()
    first = load_accounts(later_export)
    marked = materialize(first.join(keys, first["Account_ID"].eqNullSafe(keys["_k"]), "left").drop("_k"), "merge-candidates")
    inserts = marked.where(F.col("_known").isNull()).drop("_known")
    stats = later_export.agg(F.count(F.lit(1)).alias("n")).select(F.lit("rows_read").alias("metric"), "n").unionByName(
        marked.agg(F.array(
            F.struct(F.lit("rows_inserted").alias("metric"), F.count_if(F.col("_known").isNull()).alias("n")),
            F.struct(F.lit("keys_skipped").alias("metric"), F.count("_known").alias("n")),
        ).alias("s")).select(F.inline("s")))
    return inserts, stats


def merge_account_export(spark, table_path: str, later_export: DataFrame) -> DataFrame:
    """Merge a later account export into the clean account table at ``table_path`` in place.

    New keys are appended with their earliest record; keys already in the table
    are skipped, so the merge is order-safe and repeating it changes nothing.
    Returns the merge counts (rows read, inserted, keys skipped), measured
    before the table changes.
    """
    existing = spark.read.parquet(table_path)
    inserts, stats = merge_new_accounts(existing, later_export)
    counts = stats.collect()
    inserts.select(*existing.columns).write.mode("append").parquet(table_path)
    return spark.createDataFrame([(r["metric"], int(r["n"])) for r in counts], "metric string, n bigint")


def stale_accounts(
    accounts: DataFrame,
    contacts: DataFrame | None,
    activities: DataFrame | None,
    as_of="2026-01-01 00:00:00",
    idle_days: int = 90,
) -> DataFrame:
    """Master accounts whose last activity is more than ``idle_days`` before ``as_of``, or that have none.

    One row per such account with its owner, territory, last contact, whole
    days idle (null when never contacted) and activity count, so each rep can
    re-engage or hand over accounts going cold.
    """
    master = build_master(accounts, contacts, activities)
    idle = days_between(F.col("Last_Contact"), ts_literal(as_of))
    return master.select(
        "Account_ID", "Account_Name", "Rep_Name", "Territory", "Last_Contact", idle.alias("Days_Idle"),
        "Total_Interactions",
    ).where(F.col("Days_Idle").isNull() | (F.col("Days_Idle") > idle_days))


def master_build(
    accounts: DataFrame,
    contacts: DataFrame | None = None,
    activities: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The master and its quality findings from one deduplication pass over each export.

    The deduplicated accounts (raw date text still in place) and contacts are
    written once to the checkpoint folder.  The master is built from them, and
    the findings are derived from the same tables: a key's duplicates are the
    raw rows minus the deduplicated rows, and the date checks run on the
    deduplicated accounts.  This saves a second full pass over each export
    compared with running ``build_master`` and ``quality_report`` apart.
    """
    require_columns(accounts, ACCOUNT_REQUIRED, "accounts")
    first_accounts = materialize(keep_first_exported(accounts, ["Account_ID"]), "master-accounts")
    first_contacts = None
    if contacts is not None:
        first_contacts = materialize(load_contacts(contacts), "master-contacts")
    master = build_master(first_accounts, first_contacts, activities)

    def removed(raw: DataFrame, kept: DataFrame, dataset: str, key: str) -> DataFrame:
        # Raw rows count +1 and kept rows -1: the sum is the rows the dedup removed.
        signs = raw.select(F.lit(1).alias("_s")).unionByName(kept.select(F.lit(-1).alias("_s")))
        return signs.agg(F.coalesce(F.sum("_s"), F.lit(0)).alias("n")).select(
            F.lit(dataset).alias("dataset"), F.lit(key).alias("column"), "n")

    dups = [removed(accounts, first_accounts, "accounts", "Account_ID")]
    if contacts is not None:
        dups.append(removed(contacts, first_contacts, "contacts", "Contact_ID"))
    dates = _account_date_checks(first_accounts)
    if activities is not None:
        dates = dates.unionByName(_date_check(activities, "activities", "Activity_Date"))
    return master, _findings(reduce(DataFrame.unionByName, dups), dates)


def outdated_master_records(accounts: DataFrame) -> DataFrame:
    """Accounts whose latest export names another rep, territory or campaign than the record the master keeps."""
    compared = ["Rep_Name", "Territory", "Campaign_Type"]
    fields = F.struct("Account_Name", *compared)
    both = accounts.where(F.col("Account_ID").isNotNull()).groupBy("Account_ID").agg(
        F.count(F.lit(1)).alias("Records"), F.min_by(fields, "Export_Seq").alias("kept"),
        F.max_by(fields, "Export_Seq").alias("latest"))
    changed = reduce(lambda a, b: a | b, [~F.col(f"kept.{c}").eqNullSafe(F.col(f"latest.{c}")) for c in compared])
    return both.where(changed).select(
        "Account_ID", "kept.Account_Name", "Records",
        *[F.col(f"{side}.{c}").alias(f"{side.title()}_{c}") for c in compared for side in ("kept", "latest")])
