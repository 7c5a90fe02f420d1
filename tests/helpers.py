"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def tuples(rows) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in rows]
