"""Prepare a document collection for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps. ``run`` writes each
stage's result as Parquet in the shared workspace and reads it back for the next one, so a failed
stage never repeats the work before it.

Null texts have no language and go in the first stage, so later stages see texts only. Empty tables
pass through all stages. Extra columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import decontaminate, language, mixture, personal_data, simhash
from tickerlake.llm.common import stored
from tickerlake.workspace import read_table

# Below this probability no language is likelier than all others together.
MIN_LANGUAGE_SCORE = 0.5


def _set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """Rename columns that an operator would replace; ``toDF(*docs.columns)`` gives them back their names."""
    return docs.toDF(*[f"own_{n}_{c}" if c.lower() in names else c for n, c in enumerate(docs.columns)])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts whose language can't be told, such as tables of digits or symbols."""
    rows = _set_aside(docs, "lang_pred", "score")
    found = language.detect_languages(rows, language.fit_languages(docs)).where(F.col("lang_pred") != language.UNKNOWN)
    return found.where(F.col("score") >= MIN_LANGUAGE_SCORE).select(*rows.columns).toDF(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, simhash.near_duplicates(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    found = decontaminate.benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"))
    leaks = stored(found.where("contaminated").select(F.col("doc_id").alias("leak_id")).distinct(), "benchmark_leaks")
    rows = _set_aside(docs, "leak_id")
    return rows.join(leaks, F.col("doc_id").eqNullSafe(F.col("leak_id")), "left_anti").toDF(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace emails, IP addresses, card and phone numbers by their kind."""
    clean = personal_data.redact(_set_aside(docs, "exact", "spans"), personal_data.fit_span_model(docs)).toDF(*docs.columns)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that large sources weigh less and small ones more, in random order."""
    return mixture.mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_near_duplicate),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
