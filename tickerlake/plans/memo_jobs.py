"""Earnings memo jobs: per-call memos from figures and commentary, their checks, and model
inference over transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import evidence, facts, inference, memos, transcripts
from tickerlake.workspace import read_table, run_folder


def _memos(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = read_table(spark, data_dir, "call_transcripts")
    rf = read_table(spark, data_dir, "reported_facts")
    est = read_table(spark, data_dir, "estimates")
    turns = transcripts.transcript_segment(calls)
    return memos.memo_assemble(
        calls,
        facts.earnings_scorecard(rf, est),
        facts.segment_trends(rf),
        transcripts.commentary_themes(turns),
        facts.guidance_math(est, rf),
        facts.signal_flags(rf, est),
        evidence.figure_evidence(calls, rf),
    )


def memo_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    return _memos(spark, data_dir)


def memo_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return memos.memo_check(_memos(spark, data_dir))


def earnings_memo_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole memo job: memos written once, checked from the stored copy, and returned with the
    number of guidelines each passes."""
    run = run_folder(spark, "earnings_memos")
    _memos(spark, data_dir).write.parquet(f"{run}/memos")
    stored = spark.read.parquet(f"{run}/memos")
    checks = memos.memo_check(stored)
    checks.write.parquet(f"{run}/checks")
    passed = spark.read.parquet(f"{run}/checks").groupBy("doc_id").agg(
        F.count_if("passed").alias("guidelines_passed"), F.count(F.lit(1)).alias("guidelines")
    )
    return stored.join(passed, "doc_id", "left")


MEMO_PROMPT = "Summarise the management tone of this %s earnings call for %s:\n%s"
REPLY_SCHEMA = "themes map<string,int>, tone string"


def _lexicon_model():
    return inference.LexiconModel(transcripts.THEME_LEXICON, "growth_driver", "headwind")


def batch_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt per call transcript through the deterministic lexicon model, parsed per row."""
    calls = read_table(spark, data_dir, "call_transcripts")
    return inference.batch_infer(calls, MEMO_PROMPT, ["period", "ticker", "text"], _lexicon_model, REPLY_SCHEMA, "doc_id")
