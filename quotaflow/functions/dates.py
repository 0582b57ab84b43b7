"""Date parsing and calendar keys for CRM exports.

Exports carry dates as free text.  The accepted forms are ``yyyy-MM-dd``
(midnight) and ``yyyy-MM-dd HH:mm:ss`` after trimming white space; the text
must name a real calendar date and time.  Anything else (``03/14/2025``,
``2025-02-30``, ``TBD``, blank) becomes null.  Parsing builds the wall-clock
value from its parts, so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"

# Text values that mean "no value" in CSV exports (in addition to blanks).
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]


# White space of any kind: ASCII white space, Unicode separators (such as the
# no-break space) and the remaining C0 separators and next-line control.
_SPACE = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, f"^{_SPACE}+|{_SPACE}+$", "")


def collapse_space(c: Column) -> Column:
    """Remove outer white space and turn each inner run of it into one space."""
    return F.regexp_replace(strip_space(c), f"{_SPACE}+", " ")


def crm_timestamp(c) -> Column:
    """Parse export date text into ``timestamp_ntz``; invalid text gives null.

    One regular-expression test fixes the layout; the parts are then read by
    position and assembled with ``try_make_timestamp_ntz``, which rejects
    impossible dates such as February 30.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = strip_space(col.cast("string"))

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    has_time = F.length(text) == 19
    hour = F.when(has_time, part(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, part(15, 2)).otherwise(F.lit(0))
    second = F.when(has_time, part(18, 2)).otherwise(F.lit(0))
    valid = text.rlike(_DATE_TEXT) & (hour < 24) & (minute < 60) & (second < 60)
    built = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), hour, minute, second.cast("decimal(8,6)")
    )
    return F.when(valid, built).cast("timestamp_ntz")


def parse_dates_if_present(df, columns):
    """Replace each listed column that exists with its parsed timestamp."""
    for name in columns:
        if name in df.columns:
            df = df.withColumn(name, crm_timestamp(name))
    return df


def is_missing_text(c: Column) -> Column:
    """True when a raw text value counts as absent: null, blank or a missing-value token."""
    return c.isNull() | (strip_space(c) == "") | c.isin(*MISSING_TOKENS)


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, floored (a later ``start`` gives negatives)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86400000000.0))


def month_key(ts: Column) -> Column:
    """``yyyy-MM`` text of a timestamp or date."""
    return F.date_format(ts, "yyyy-MM")


def month_range(period: str):
    """First instant of ``period`` and of the month after, as ``timestamp_ntz`` literals.

    Filtering on this half-open range (instead of comparing ``month_key``) lets
    the predicate reach the Parquet scan.
    """
    year, month = (int(p) for p in period.split("-"))
    nyear, nmonth = (year + 1, 1) if month == 12 else (year, month + 1)
    start = F.lit(f"{year:04d}-{month:02d}-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{nyear:04d}-{nmonth:02d}-01 00:00:00").cast("timestamp_ntz")
    return start, end


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from text or a ``datetime``/``date``."""
    return F.lit(str(value)).cast("timestamp_ntz")
