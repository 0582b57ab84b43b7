"""Validate and clean each export before the jobs use it.

Every loader checks that the required columns exist (and names all missing
ones at once), then applies the export's cleaning rules:

* accounts: one row per ``Account_ID`` (null is one key), keeping the earliest
  exported record, with the two date columns parsed;
* contacts: one row per ``Contact_ID``, earliest record, phone and email added
  as nulls when the export lacks them;
* activities: dates parsed, every row kept;
* prospects: contact date parsed, the four scoring numbers zero-filled;
* call log: calendar keys for day and month added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.dates import crm_timestamp, month_key, parse_dates_if_present
from quotaflow.functions.scoring import zero_filled
from quotaflow.operators.dedup import keep_first

ACCOUNT_REQUIRED = ["Account_ID", "Account_Name", "Territory"]
CONTACT_REQUIRED = ["Contact_ID", "Account_ID", "Full_Name"]
ACTIVITY_REQUIRED = ["Activity_ID", "Account_ID", "Activity_Type", "Activity_Date"]
PROSPECT_REQUIRED = ["Prospect_Name", "Rep_Name", "Territory", "Campaign_Type", "Last_Contact"]
CALL_LOG_REQUIRED = ["Date", "Rep_Name", "Territory", "Revenue_Type", "Revenue", "Outcome"]
REPORT_REQUIRED = ["Date", "Outcome", "Rep_Name"]

ACCOUNT_DATES = ["Created_Date", "Last_Activity_Date"]
PROSPECT_NUMBERS = ["Total_Interactions", "Company_Size", "Revenue_Potential", "Historical_Conversion_Rate"]

# Column that records export order; the earliest record of a key wins.
EXPORT_ORDER = "Export_Seq"


def require_columns(df: DataFrame, columns, label: str) -> DataFrame:
    """Fail with every missing column of ``label`` named; values are not checked."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{label} is missing required columns: {', '.join(missing)}")
    return df


def keep_first_exported(df: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """The earliest exported record of each key, reduced to ``columns`` before any shuffle if they are given.

    Without an export sequence the order is that of the files by name and of
    the rows in them; Spark may read files in another order.
    """
    payload = [c for c in df.columns if columns is None or c in columns or c in keys]
    if EXPORT_ORDER in df.columns:
        order = F.col(EXPORT_ORDER)
    else:
        order = F.struct(F.input_file_name(), F.input_file_block_start(), F.monotonically_increasing_id())
    return keep_first(df.select(*payload, order.alias("_order")), keys, "_order").drop("_order")


def load_accounts(accounts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per account key, earliest exported record, dates parsed; only ``columns`` if they are given."""
    require_columns(accounts, ACCOUNT_REQUIRED, "accounts")
    return parse_dates_if_present(keep_first_exported(accounts, ["Account_ID"], columns), ACCOUNT_DATES)


def load_contacts(contacts: DataFrame) -> DataFrame:
    """One row per contact key, earliest exported record; Phone and Email always present."""
    require_columns(contacts, CONTACT_REQUIRED, "contacts")
    for name in ("Phone", "Email"):
        if name not in contacts.columns:
            contacts = contacts.withColumn(name, F.lit(None).cast("string"))
    return keep_first_exported(contacts, ["Contact_ID"])


def load_activities(activities: DataFrame) -> DataFrame:
    """Every activity row, repeats kept, with ``Activity_Date`` parsed."""
    require_columns(activities, ACTIVITY_REQUIRED, "activities")
    return activities.withColumn("Activity_Date", crm_timestamp("Activity_Date"))


def load_prospects(prospects: DataFrame) -> DataFrame:
    """Prospects with ``Last_Contact`` parsed and the scoring numbers zero-filled."""
    require_columns(prospects, PROSPECT_REQUIRED, "prospects")
    out = prospects.withColumn("Last_Contact", crm_timestamp("Last_Contact"))
    for name in PROSPECT_NUMBERS:
        source = F.col(name) if name in out.columns else F.lit(0.0)
        out = out.withColumn(name, zero_filled(source))
    return out


def load_call_log(call_log: DataFrame, required=CALL_LOG_REQUIRED) -> DataFrame:
    """The sales log, repeats kept, plus ``Day`` (calendar date) and ``Period`` (``yyyy-MM``)."""
    require_columns(call_log, required, "call_log")
    if dict(call_log.dtypes)["Date"] == "string":
        call_log = call_log.withColumn("Date", crm_timestamp("Date"))
    date = F.col("Date").cast("timestamp_ntz")
    return call_log.withColumn("Day", F.to_date(date)).withColumn("Period", month_key(date))
