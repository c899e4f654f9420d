"""Fiscal periods written 'YYYY-Qn'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.functions.text import col_of

PERIOD_PATTERN = r"^([0-9]{4})-Q([1-4])$"


def period_index(period: str | Column) -> Column:
    """4 x year + quarter, so the previous quarter is index - 1 and the same quarter a year ago index - 4."""
    p = col_of(period)
    year = F.regexp_extract(p, PERIOD_PATTERN, 1).try_cast("int")
    quarter = F.regexp_extract(p, PERIOD_PATTERN, 2).try_cast("int")
    return year * 4 + quarter


def period_year(period: str | Column) -> Column:
    return F.regexp_extract(col_of(period), PERIOD_PATTERN, 1).try_cast("int")


def growth(now: Column, prior: Column) -> Column:
    """now / prior - 1; null when either is null or the prior is zero."""
    return F.when(prior.isNotNull() & (prior != 0) & now.isNotNull(), now / prior - 1)
