"""Decimal rounding of doubles, in the two modes business reports use.

``round_scaled_even(x, n)`` scales by ``10**n`` in double arithmetic, rounds to an
integer with ties to even (``rint``) and scales back.  This is what vectorised
array rounding does, and it is the rule for weighted scores, pay and weekly
rates.

``round_exact(x, n)`` rounds the *exact binary value* of ``x`` to ``n`` places,
ties to even; it is the rule for per-row scores and daily rates.  It differs
from the first mode only when ``x * 10**n`` lands exactly on ``k + 0.5`` after
floating-point rounding; the exact product then decides the direction.  The
rounding error of the product is recovered with Dekker's split (the
product of two doubles is ``p + err`` exactly), so the expression stays a
plain arithmetic expression inside whole-stage codegen.

Spark's ``round`` (half up on the decimal form) and ``bround`` (half even on
the decimal form) match neither mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1, the splitting constant for 53-bit doubles.
_SPLITTER = 134217729.0


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def round_scaled_even(x, digits: int) -> Column:
    """``rint(x * 10**digits) / 10**digits`` in double arithmetic."""
    scale = float(10**digits)
    return F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def round_exact(x, digits: int) -> Column:
    """Round the exact binary value of ``x`` to ``digits`` places, ties to even."""
    scale = F.lit(float(10**digits))
    v = _col(x).cast("double")
    p = v * scale
    c = v * F.lit(_SPLITTER)
    hi = c - (c - v)
    err = (hi * scale - p) + (v - hi) * scale
    lo = F.floor(p).cast("double")
    tie = (p - lo) == F.lit(0.5)
    rounded = (
        F.when(tie & (err > 0), lo + F.lit(1.0))
        .when(tie & (err < 0), lo)
        .otherwise(F.rint(p))
    )
    return rounded / scale
