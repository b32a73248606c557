"""Row comparison helpers for tests: Spark rows against DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

from pyspark.sql import Row


def norm(value, places: int = 9):
    if isinstance(value, Row):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, places) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), places)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def multiset(rows, places: int = 9) -> Counter:
    return Counter(norm(r, places) for r in rows)


def diff(left, right, places: int = 9, limit: int = 5) -> str:
    a, b = multiset(left, places), multiset(right, places)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return f"only in first ({sum(only_a.values())}): {list(only_a)[:limit]}\nonly in second ({sum(only_b.values())}): {list(only_b)[:limit]}"
