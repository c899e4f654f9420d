"""Jobs over filing texts and call transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import annual_filings, filings, transcripts
from tickerlake.workspace import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filing_docs")


def field_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.field_extract(_docs(spark, data_dir))


def doc_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.doc_stats(_docs(spark, data_dir))


def dedup_content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.dedup_content_hash(_docs(spark, data_dir))


def latest_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.latest_filing(_docs(spark, data_dir))


def filing_metric_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.filing_metric_compare(_docs(spark, data_dir))


def avg_net_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.avg_net_income(_docs(spark, data_dir))


def debt_vs_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.debt_vs_cash(_docs(spark, data_dir))


def ticker_filings_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.ticker_filings_join(read_table(spark, data_dir, "daily_prices"), _docs(spark, data_dir))


def max_close_with_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.max_close_with_filing(
        read_table(spark, data_dir, "daily_prices"), _docs(spark, data_dir), read_table(spark, data_dir, "coverage")
    )


def schema_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.schema_discover(_docs(spark, data_dir))


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings (typed by form) and call transcripts (typed 'earnings_call') as one corpus."""
    return filings.corpus_union({
        "filing": _docs(spark, data_dir),
        "earnings_call": read_table(spark, data_dir, "call_transcripts"),
    })


def corpus_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus(spark, data_dir)


def transcript_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcripts.transcript_segment(read_table(spark, data_dir, "call_transcripts"))


def commentary_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcripts.commentary_themes(transcript_segment(spark, data_dir))


def risk_factor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk factors that each company added, dropped or kept from one annual filing to the next."""
    return annual_filings.risk_factor_changes(read_table(spark, data_dir, "annual_filings"))
