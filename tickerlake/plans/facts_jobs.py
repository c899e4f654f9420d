"""Jobs over reported figures, estimates and guidance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import evidence, facts
from tickerlake.workspace import read_table


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reported_facts")


def current_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.current_facts(_facts(spark, data_dir))


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.period_growth(_facts(spark, data_dir))


def restatement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.restatement_log(_facts(spark, data_dir))


def earnings_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.earnings_scorecard(_facts(spark, data_dir), read_table(spark, data_dir, "estimates"))


def segment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.segment_trends(_facts(spark, data_dir))


def guidance_math(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.guidance_math(read_table(spark, data_dir, "estimates"), _facts(spark, data_dir))


def signal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.signal_flags(_facts(spark, data_dir), read_table(spark, data_dir, "estimates"))


def growth_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.growth_vs_price(_facts(spark, data_dir), read_table(spark, data_dir, "daily_prices"))


def guidance_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.guidance_outcome(read_table(spark, data_dir, "estimates"), _facts(spark, data_dir))


def annual_guidance_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-year guidance beside the results of each quarter."""
    return facts.annual_guidance_track(read_table(spark, data_dir, "annual_guidance"), read_table(spark, data_dir, "reported_facts"))


def figure_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where management stated each reported figure on the results call."""
    return evidence.figure_evidence(read_table(spark, data_dir, "results_calls"), read_table(spark, data_dir, "reported_facts"))
