"""Comparing query results as bags of rows, and the test-table folders."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter


def data_dir(scale: str) -> str:
    """The folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def as_bag(rows, digits=6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(actual, expected, digits=6):
    """Compare two collections of rows as multisets, floats rounded."""
    a, e = as_bag(actual, digits), as_bag(expected, digits)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"missing {missing}\nextra {extra}"
