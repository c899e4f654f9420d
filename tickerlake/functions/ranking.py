"""Competition ranks ('1 + number of strictly better rows') for top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_rank(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by ``value`` descending is at most ``k``; ties all kept; null values dropped.

    One plan computes, ranks and filters, so every value is computed once. Spark applies the limit
    on ranks within each partition first; only those rows meet in one task.
    """
    ranked = df.where(F.col(value).isNotNull())
    rank = F.rank().over(Window.orderBy(F.col(value).desc()))
    return ranked.withColumn(rank_col, rank).where(F.col(rank_col) <= k)
