"""Order-insensitive comparison of result tables with a float tolerance."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None if pd.isna(v) else v
        if math.isinf(v):
            return v
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.{digits}g}")
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if type(v).__name__ in ("date", "Timestamp") and getattr(v, "hour", 0) == 0 else str(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(pdf: pd.DataFrame, digits: int = 9) -> Counter:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return Counter(tuple(_norm(v, digits) for v in row) for row in pdf.itertuples(index=False))


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12)
    return x == y


def _pair_leftovers(missing: Counter, extra: Counter, rel: float):
    """Match rows that differ only by float noise that straddles a rounding step."""
    left = list(missing.elements())
    right = list(extra.elements())
    unmatched = []
    for row in left:
        for i, cand in enumerate(right):
            if len(cand) == len(row) and all(_close(x, y, rel) for x, y in zip(row, cand)):
                del right[i]
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual, digits), rows_of(expected, digits)
    missing, extra = e - a, a - e
    if missing and extra and sum(missing.values()) < 1000:
        missing, extra = _pair_leftovers(missing, extra, rel=10.0 ** (1 - digits))
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )
