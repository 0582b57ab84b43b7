"""Headed CSV exports, read by header name into declared types.

CSV exports mark missing values with blanks and a set of tokens (``NA``,
``N/A``, ``NULL``, ``NaN``, ...).  The reader takes every field as text, turns
those tokens into nulls, binds columns by header name (not by position) and
casts them to the declared types, where text of another type gives null.
Quoted text may hold line breaks.  Where none does, files are read line by
line, so that Spark splits large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.dates import MISSING_TOKENS
from quotaflow.sources.loaders import (
    ACCOUNT_REQUIRED,
    ACTIVITY_REQUIRED,
    CALL_LOG_REQUIRED,
    CONTACT_REQUIRED,
    EXPORT_ORDER,
    PROSPECT_REQUIRED,
    require_columns,
)

# Declared types of the exports.  Dates that people enter stay text, since the loaders parse them; the dialer's are times.
ACCOUNT_CSV_TYPES = {
    "Account_ID": "bigint",
    "Account_Name": "string",
    "Territory": "string",
    "Rep_Name": "string",
    "Campaign_Type": "string",
    "Industry": "string",
    "Created_Date": "string",
    "Last_Activity_Date": "string",
    "Company_Size": "double",
    "Revenue_Potential": "double",
    "Historical_Conversion_Rate": "double",
    "Export_Seq": "bigint",
}
CONTACT_CSV_TYPES = {
    "Contact_ID": "bigint", "Account_ID": "bigint", "Full_Name": "string", "Phone": "string", "Email": "string",
    "Export_Seq": "bigint",
}
ACTIVITY_CSV_TYPES = {
    "Activity_ID": "bigint", "Account_ID": "bigint", "Activity_Type": "string", "Activity_Date": "string",
    "Subject": "string", "Owner": "string",
}
PROSPECT_CSV_TYPES = {
    "Prospect_ID": "bigint", "Prospect_Name": "string", "Rep_Name": "string", "Territory": "string",
    "Campaign_Type": "string", "Last_Contact": "string", "Total_Interactions": "double", "Company_Size": "double",
    "Revenue_Potential": "double", "Historical_Conversion_Rate": "double", "Phone": "string", "Email": "string",
    "Account_ID": "bigint",
}
CALL_LOG_CSV_TYPES = {
    "Call_ID": "bigint", "Date": "timestamp_ntz", "Logged_At": "timestamp_ntz", "Rep_Name": "string", "Territory": "string",
    "Account_ID": "bigint", "Campaign_Type": "string", "Outcome": "string", "Revenue_Type": "string",
    "Revenue": "decimal(18,2)", "Duration_Sec": "bigint", "Notes": "string",
}
PLAN_CSV_TYPES = {
    "Territory": "string", "retention_weight": "double", "acquisition_weight": "double", "retention_goal": "double",
    "acquisition_goal": "double", "base_rate": "double",
}
# Of each export: its column types and the columns that must be there.
EXPORTS = {
    "accounts": (ACCOUNT_CSV_TYPES, ACCOUNT_REQUIRED),
    "contacts": (CONTACT_CSV_TYPES, CONTACT_REQUIRED),
    "activities": (ACTIVITY_CSV_TYPES, ACTIVITY_REQUIRED),
    "prospects": (PROSPECT_CSV_TYPES, PROSPECT_REQUIRED),
    "call_log": (CALL_LOG_CSV_TYPES, CALL_LOG_REQUIRED),
    "comp_plan": (PLAN_CSV_TYPES, ["Territory"]),
    "comp_plan_history": ({"Rule_ID": "bigint", "Valid_From": "date", **PLAN_CSV_TYPES}, ["Rule_ID", "Territory", "Valid_From"]),
    "sales_reps": ({
        "Rep_Name": "string", "Territory": "string", "Capacity": "bigint", "Manager": "string", "Hire_Date": "date",
        "Active": "boolean"}, ["Rep_Name", "Territory", "Active"]),
    "opportunities": ({
        "Opportunity_ID": "bigint", "Account_ID": "bigint", "Rep_Name": "string", "Campaign_Type": "string",
        "Stage": "string", "Amount": "decimal(18,2)", "Probability": "double", "Created_Date": "timestamp_ntz",
        "Close_Date": "date", "Is_Won": "boolean"}, ["Opportunity_ID", "Stage", "Created_Date"]),
    "stage_history": ({
        "Change_ID": "bigint", "Opportunity_ID": "bigint", "Stage": "string", "Entered_At": "timestamp_ntz"},
        ["Change_ID", "Opportunity_ID", "Stage", "Entered_At"]),
}


def holds_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether quoted text of a CSV may run over several lines: one of its lines then has an odd number of quotes."""
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    return bool(spark.read.text(path).agg(F.bool_or(quotes % 2 == 1)).first()[0])


def read_csv_typed(
    spark: SparkSession, path: str, types: dict[str, str], required=(), label: str = "export"
) -> DataFrame:
    """Read a headed CSV; missing tokens become null; columns cast by header name.

    Declared columns absent from the file are added as nulls unless required;
    only the export sequence is not, since the loaders then go by file order.
    A missing file raises an error.  A first pass over the text looks for
    line breaks inside quotes; only files of an export that has some are read
    whole, one task each, so deliver a large one of that kind in parts.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", holds_line_breaks(spark, path))
        .option("mode", "FAILFAST")
        .csv(path)
    )
    require_columns(raw, list(required), label)
    cols = []
    for name, dtype in types.items():
        if name in raw.columns:
            text = F.col(f"`{name}`")
            clean = F.when(~text.isin(*MISSING_TOKENS) & (text != ""), text)
            cols.append(clean.try_cast(dtype).alias(name))
        elif name != EXPORT_ORDER:
            cols.append(F.lit(None).cast(dtype).alias(name))
    extras = [F.col(f"`{c}`") for c in raw.columns if c not in types]
    return raw.select(*cols, *extras)


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The export ``<folder>/<name>.csv``, a file or a folder of part files, with its declared types."""
    types, required = EXPORTS[name]
    return read_csv_typed(spark, csv_path(folder, name), types, required, name)


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV that ``read_csv_typed`` reads back: text kept verbatim, nulls blank."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
