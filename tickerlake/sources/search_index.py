"""A stored search index kept in line with its documents, without rebuilding it.

The index is one table in buckets by document id. A refresh embeds only new and changed documents and
rewrites only the buckets in which something changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.retrieval import doc_chunk, hashed_embedding
from tickerlake.sources.keyed import replace_keys, write_keyed
from tickerlake.workspace import run_folder

# One row per chunk, and one row without a chunk per document, which records the document's version.
_STORED = (
    "doc_id long, version decimal(38,0), doc_type string, ticker string, chunk_index int, text string, "
    "embedding array<double>"
)


def read_index(spark: SparkSession, name: str) -> DataFrame:
    """All chunks of the index ``name`` with their text and vector."""
    return spark.table(name).where("chunk_index is not null").select(
        "doc_id", "chunk_index", "doc_type", "ticker", "text", "embedding"
    )


def refresh_index(spark: SparkSession, docs: DataFrame, name: str, n_buckets: int = 64) -> tuple[DataFrame, int]:
    """Bring index ``name`` in line with ``docs`` (doc_id, doc_type, ticker, text).

    Chunks of withdrawn documents and of outdated texts are removed. Rows that share an id are one
    document. Returns the index and the number of documents added, changed or withdrawn; if there are
    none, nothing is written. ``n_buckets`` counts when the index is first built.
    """
    if not spark.catalog.tableExists(name):
        write_keyed(spark.createDataFrame([], _STORED), name, "doc_id", n_buckets)
    # A sum of row hashes doesn't depend on the order of rows and is combined before the shuffle.
    row_hash = F.xxhash64("doc_type", "ticker", "text").cast("decimal(38,0)")
    now = docs.groupBy("doc_id").agg(F.sum(row_hash).cast("decimal(38,0)").alias("version"))
    held = spark.table(name).where("chunk_index is null")
    held = held.select(F.col("doc_id").alias("held_id"), F.col("version").alias("held_version"))
    changed = now.join(held, F.col("doc_id").eqNullSafe(F.col("held_id")), "full_outer")
    changed = changed.where("not (version <=> held_version)").select(
        F.when(F.col("version").isNull(), F.col("held_id")).otherwise(F.col("doc_id")).alias("changed_id"), "version"
    )
    folder = run_folder(spark, f"staging/{name}")
    changed.write.parquet(folder)
    changed = spark.read.parquet(folder)
    n_changed = changed.count()
    if n_changed:
        marks = changed.where("version is not null").withColumnRenamed("changed_id", "doc_id")
        fresh = docs.join(changed.where("version is not null"), F.col("doc_id").eqNullSafe(F.col("changed_id")))
        chunks = doc_chunk(fresh, keep=("version",)).withColumn("embedding", hashed_embedding("text")).drop("start_token", "n_tokens")
        rows = chunks.unionByName(marks, allowMissingColumns=True)
        replace_keys(rows, name, "doc_id", changed.withColumnRenamed("changed_id", "doc_id"))
    return read_index(spark, name), n_changed
