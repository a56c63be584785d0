"""Comparing a Spark result with an expected result as bags of rows."""

import datetime
import math
from collections import Counter
from collections.abc import Iterable, Sequence


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def row_bag(rows: Iterable[Sequence], digits: int = 9) -> Counter:
    """Rows as a multiset of tuples, floats rounded to ``digits`` significant digits."""
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def bag_difference(left: Iterable[Sequence], right: Iterable[Sequence], digits: int = 9) -> tuple[Counter, Counter]:
    """(rows only in left, rows only in right), counting repeats."""
    a, b = row_bag(left, digits), row_bag(right, digits)
    return a - b, b - a
