"""Column expressions: every score, rate and key is a native Spark expression."""

from quotaflow.functions.rounding import round_exact, round_scaled_even
from quotaflow.functions.dates import crm_timestamp, days_between, is_missing_text, month_key

__all__ = ["round_exact", "round_scaled_even", "crm_timestamp", "days_between", "is_missing_text", "month_key"]
