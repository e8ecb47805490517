"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool) or v is None:
        return ("v", v)
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("nan", None)
        return ("num", f)
    return ("v", v)


def _key(row):
    out = []
    for kind, v in row:
        if kind == "num":
            out.append((1, round(v, 6), ""))
        elif kind == "nan":
            out.append((2, 0.0, ""))
        elif v is None:
            out.append((0, 0.0, ""))
        else:
            out.append((3, 0.0, str(v)))
    return out


def _same(a, b) -> bool:
    (ka, va), (kb, vb) = a, b
    if ka == "num" and kb == "num":
        return math.isclose(va, vb, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return ka == kb and va == vb


def assert_same_rows(spark_rows, duck_rows, columns):
    """Rows must match as bags: same count, values equal up to float tolerance."""
    left = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    right = sorted(([_norm(v) for v in r] for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: width {len(a)} != {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _same(x, y), f"row {i} column {columns[j]}: {x} != {y}\n spark {a}\n duck  {b}"
