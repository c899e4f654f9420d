"""Incremental extraction: only new or changed documents are extracted, then upserted.

A log keeps the hash of each document as it was last extracted. A document is extracted when its
hash differs from that one, so an edited or reverted document is re-extracted and an unchanged one
is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.filings import field_extract
from tickerlake.sources.keyed import replace_keys, write_keyed
from tickerlake.workspace import run_folder


def refresh_filings(spark: SparkSession, docs: DataFrame, name: str) -> tuple[int, int]:
    """Extract new and changed documents of ``docs`` into table ``name`` and log them in
    ``name + '_processed'``. Returns how many documents were extracted and how many rows that changed.

    Both tables are bucketed by doc_id and only buckets with such a document are rewritten; without any,
    nothing is written. The log is written last, so a run that fails extracts the same documents again.
    """
    log_name = f"{name}_processed"
    todo = docs.withColumn("content_hash", F.sha2(F.to_json(F.struct("text", "ticker", "doc_type", "period")), 256))
    exists = spark.catalog.tableExists(log_name)
    if exists:
        todo = todo.join(spark.table(log_name), ["doc_id", "content_hash"], "left_anti")
    staged_path = run_folder(spark, f"staging/{name}")
    todo.select("doc_id", "ticker", "doc_type", "period", "text", "content_hash").write.parquet(staged_path)
    todo = spark.read.parquet(staged_path)
    n = todo.count()
    fresh, processed = field_extract(todo), todo.select("doc_id", "content_hash")
    if not exists:
        write_keyed(fresh, name, "doc_id")
        write_keyed(processed, log_name, "doc_id")
        return n, n
    if not n:
        return 0, 0
    changed = replace_keys(fresh, name, "doc_id")
    replace_keys(processed, log_name, "doc_id")
    return n, changed


def refresh_extracted(spark: SparkSession, docs: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``refresh_filings``, returning the extracted table and the number of documents extracted."""
    n, _ = refresh_filings(spark, docs, name)
    return spark.table(name).drop("bucket"), n
