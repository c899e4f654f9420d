"""Rewriting a dataset into few files laid out for data skipping.

Parquet keeps min and max statistics per file and row group. When rows are range-partitioned and
sorted on the columns that filters use, those statistics let a scan skip whole files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clustered_rewrite(df: DataFrame, path: str, cols: list[str], n_files: int) -> DataFrame:
    """Write ``df`` to ``path`` as at most ``n_files`` files, range-partitioned and sorted on ``cols`` (nulls
    first). Returns the rewritten dataset."""
    keys = [F.col(c).asc_nulls_first() for c in cols]
    df.repartitionByRange(n_files, *keys).sortWithinPartitions(*keys).write.parquet(path)
    return df.sparkSession.read.parquet(path)
