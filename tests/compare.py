"""Multiset comparison of two result tables, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("null",)
        return ("num", round(v, 6) + 0.0)
    if isinstance(v, Decimal):
        return ("num", round(float(v), 6) + 0.0)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat(sep=" "))
    if isinstance(v, dt.date):
        return ("ts", dt.datetime(v.year, v.month, v.day).isoformat(sep=" "))
    if hasattr(v, "to_pydatetime"):
        return ("ts", v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" "))
    return ("str", str(v))


def rows_of(records):
    return Counter(tuple(_norm(v) for v in r) for r in records)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same(left, right, label=""):
    a, b = rows_of(left), rows_of(right)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"{label}: {sum((a - b).values())} rows only in job, {sum((b - a).values())} only in "
                             f"SQL\njob: {only_a}\nsql: {only_b}")
