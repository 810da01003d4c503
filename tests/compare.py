"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return canon(v.item())
        if isinstance(v, np.ndarray):
            return tuple(canon(x) for x in v.tolist())
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(canon(x) for x in r) for r in rows), key=_key)


def assert_same_rows(got, expected, context: str = "") -> None:
    g, e = normalise(got), normalise(expected)
    if g != e:
        gs, es = set(g), set(e)
        extra = [r for r in g if r not in es][:5]
        missing = [r for r in e if r not in gs][:5]
        raise AssertionError(f"{context}: {len(g)} rows vs {len(e)} expected; "
                             f"unexpected {extra}; missing {missing}")
