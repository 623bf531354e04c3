"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def canon(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(canon(x) for x in v.tolist())
    return v


def rows_multiset(rows) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, label=""):
    a, e = rows_multiset(actual), rows_multiset(expected)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected; "
                             f"missing {missing}; unexpected {extra}")
