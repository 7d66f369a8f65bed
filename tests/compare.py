"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _scalar(v, digits: int):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, np.ndarray) and v.dtype == np.uint8:
        return bytes(v.tolist()).hex()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_scalar(x, 6) for x in list(v))
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if f.is_integer() and abs(f) < 2**53:
            return int(f)
        return round(f, digits)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        if v == v.normalize() and v.hour == 0:
            return v.isoformat()
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    return v


def normalise(df: pd.DataFrame, columns: list[str], digits: int = 9) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_scalar(v, digits) for v in rec))
    return sorted(rows, key=repr)


def diff(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame, digits: int = 9) -> tuple[list, list]:
    """Rows only in the Spark result and rows only in the oracle (multiset difference)."""
    cols = list(oracle_pdf.columns)
    a = normalise(spark_pdf, cols, digits)
    b = normalise(oracle_pdf, cols, digits)
    from collections import Counter

    ca, cb = Counter(map(repr, a)), Counter(map(repr, b))
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    return only_a, only_b
