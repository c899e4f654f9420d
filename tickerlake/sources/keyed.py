"""Tables split into buckets by a key, so that an update rewrites only the buckets it touches.

Plain Parquet tables of the session catalog, partitioned by ``bucket``. An update first stores the new
content of its buckets and then puts it in place by Spark's dynamic partition overwrite. A run that fails before
that leaves the table as it was, and a run that is repeated gives the same table. One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.workspace import ensure_database, run_folder

_PROPERTY = "key_buckets"


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _bucket(key: str, n: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def _stored(df: DataFrame, name: str, *parts: str) -> DataFrame:
    path = run_folder(df.sparkSession, f"staging/{name}")
    df.write.partitionBy(*parts).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_keyed(rows: DataFrame, name: str, key: str, n_buckets: int = 64) -> DataFrame:
    """Replace table ``name`` by ``rows``, in buckets by ``key``. All rows of a key share a bucket; choose
    ``n_buckets`` so that one holds about a gigabyte."""
    spark = rows.sparkSession
    if "." in name:
        ensure_database(spark, name.split(".")[0])
    split = rows.withColumn("bucket", _bucket(key, n_buckets)).hint("rebalance", "bucket")
    split.write.mode("overwrite").format("parquet").partitionBy("bucket").saveAsTable(_quote(name))
    spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ('{_PROPERTY}' = '{n_buckets}')")
    return spark.table(_quote(name))


def replace_keys(rows: DataFrame, name: str, key: str, keys: DataFrame | None = None) -> int:
    """Put ``rows`` in place of all rows of table ``name`` with the same key; returns how many of them the
    table didn't hold before.

    ``keys`` names all keys to replace where some of them have no new rows. Keys compare null-safe.
    """
    spark = rows.sparkSession
    held = spark.table(_quote(name))
    n_buckets = int(spark.sql(f"SHOW TBLPROPERTIES {_quote(name)} ('{_PROPERTY}')").first()["value"])
    columns = held.columns
    rows = _stored(rows.withColumn("bucket", _bucket(key, n_buckets)).select(*columns), name)
    ids = (rows if keys is None else keys).select(F.col(key).alias("_id")).distinct()
    ids = _stored(ids.withColumn("_in", _bucket("_id", n_buckets)), name)
    touched = sorted(r["_in"] for r in ids.select("_in").distinct().collect())  # at most one per bucket
    if not touched:
        return 0
    held = held.where(F.col("bucket").isin(touched))
    # Rows and keys meet in their bucket, so the table is shuffled once and is stored in its buckets again.
    asked = ids.select(F.col("_id").alias(key), F.col("_in").alias("bucket"), F.lit(1).alias("_asked"))
    both = held.withColumn("_asked", F.lit(0)).unionByName(asked, allowMissingColumns=True).repartition("bucket")
    replaced = F.max("_asked").over(Window.partitionBy("bucket", key)).alias("_replaced")
    held = _stored(both.select("*", replaced).where("_asked = 0").drop("_asked"), name, "_replaced", "bucket")
    changed = rows.exceptAll(held.where("_replaced = 1").select(*columns)).count()
    merged = held.where("_replaced = 0").select(*columns).unionByName(rows.hint("rebalance", "bucket"))
    filled = {r.bucket for r in merged.select("bucket").distinct().collect()}

    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        merged.write.mode("overwrite").insertInto(_quote(name))
    finally:
        spark.conf.set(mode, before)
    for bucket in sorted(set(touched) - filled):  # an overwrite leaves partitions without new rows alone
        spark.sql(f"ALTER TABLE {_quote(name)} DROP IF EXISTS PARTITION (bucket = {bucket})")
    return changed
