"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.workspace import run_folder

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Words made of anything but ASCII punctuation, symbols, blanks and control characters.
WORD_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A table of hashes this large (8 bytes a row) may be copied to every executor.
BROADCAST_HASHES = 4_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared workspace and read it back.

    This cuts the lineage at a table that survives lost executors. It also gives Spark the table's
    true size, so that a join broadcasts it if, and only if, it is small.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_limit(at_most: int, total: int) -> int:
    """The 64-bit hash up to which about ``at_most`` of ``total`` rows lie, however small that share is."""
    return min(at_most * 2**64 // max(total, at_most, 1) - 2**63, 2**63 - 1)


def hashed_sample(rows: DataFrame, at_most: int, *cols: str) -> DataFrame:
    """About ``at_most`` rows, or all if there are no more, picked by a hash of ``cols``.

    The same rows are picked in every run, and equal rows together.
    """
    return rows.where(F.xxhash64(*cols) <= hash_limit(at_most, rows.count()))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def letter_words(text: Column) -> Column:
    """Lower-cased words of ``text`` split at ``WORD_GAPS``; null text has none."""
    lowered = F.coalesce(ascii_lower(text), F.lit(""))
    return F.array_remove(F.split(lowered, WORD_GAPS), "")


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
