"""Exact money sums.

Revenue is summed as ``decimal`` so that totals are exact to the cent and do
not depend on partition order (a distributed double sum does), and only then
turned into a double for reporting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def exact_sum(c: Column, when: Column | None = None) -> Column:
    """Sum of non-null amounts (optionally only where ``when`` holds), 0 if none, as double."""
    value = c.cast(MONEY)
    if when is not None:
        value = F.when(when, value)
    return F.coalesce(F.sum(value), F.lit(0).cast(MONEY)).cast("double")


def exact_sum_decimal(c: Column, when: Column | None = None) -> Column:
    """As ``exact_sum`` but keeps the decimal, for further exact arithmetic."""
    value = c.cast(MONEY)
    if when is not None:
        value = F.when(when, value)
    return F.coalesce(F.sum(value), F.lit(0).cast(MONEY))
