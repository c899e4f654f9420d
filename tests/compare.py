"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math

import numpy as np
import pandas as pd


def norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.ndarray):
        return tuple(norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        t = pd.Timestamp(v)
        t = t.tz_localize(None) if t.tzinfo else t
        return t.date().isoformat() if t == t.normalize() else t.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows(df: pd.DataFrame) -> list:
    return sorted(
        (tuple(norm(x) for x in r) for r in df.itertuples(index=False, name=None)),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns)
    g, w = rows(got), rows(duck_df)
    assert len(g) == len(w)
    if g != w:
        only_g = [r for r in g if r not in set(w)][:3]
        only_w = [r for r in w if r not in set(g)][:3]
        raise AssertionError(f"results differ; only Spark: {only_g}; only SQL: {only_w}")
