"""Declared schemas of the streamed exports (file streams need them up front)."""

CALL_LOG_SCHEMA = (
    "Call_ID bigint, Date timestamp_ntz, Logged_At timestamp_ntz, Rep_Name string, Territory string, "
    "Account_ID bigint, Campaign_Type string, Outcome string, Revenue_Type string, Revenue decimal(18,2), "
    "Duration_Sec bigint, Notes string"
)

ACTIVITY_SCHEMA = (
    "Activity_ID bigint, Account_ID bigint, Activity_Type string, Activity_Date string, Subject string, "
    "Owner string"
)
