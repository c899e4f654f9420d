"""Market jobs over the stored price table and the fundamentals snapshot."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import market
from tickerlake.sources import layout
from tickerlake.sources.catalog import table_overwrite
from tickerlake.sources.files import csv_export
from tickerlake.workspace import read_table, run_folder


class ConflictingPricesError(ValueError):
    """The price table holds ticker-days with conflicting values and the job was not told to proceed."""


def coverage_tickers(spark: SparkSession, data_dir: str) -> list[str]:
    """Tickers of the covered companies, sorted. The coverage list is a short fixed roster."""
    return sorted(r[0] for r in read_table(spark, data_dir, "coverage").select("ticker").collect())


def guard_conflicts(conflicts: DataFrame, proceed: bool, report_path: str | None = None) -> None:
    """Write the conflicting ticker-days to ``report_path`` and refuse them unless ``proceed``."""
    if report_path is not None:
        conflicts.write.parquet(report_path)
        conflicts = conflicts.sparkSession.read.parquet(report_path)
    if not proceed and conflicts.limit(1).count() > 0:
        raise ConflictingPricesError(
            "ticker-days with conflicting values; see the conflict report or pass proceed=True"
        )


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.ticker_summary(read_table(spark, data_dir, "daily_prices"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.table_profile(read_table(spark, data_dir, "daily_prices"))


def _pivot_job(spark: SparkSession, data_dir: str, value: str, proceed: bool) -> DataFrame:
    prices = read_table(spark, data_dir, "daily_prices")
    tickers = coverage_tickers(spark, data_dir)
    conflicts = market.ticker_day_conflicts(prices, tickers)
    guard_conflicts(conflicts, proceed, run_folder(spark, f"{value}_pivot_conflicts"))
    return market.price_pivot(prices, tickers, value)


def close_pivot(spark: SparkSession, data_dir: str, proceed: bool = False) -> DataFrame:
    """Date-by-ticker closes for the covered companies; conflicting ticker-days are
    reported, and refused unless told to ``proceed``."""
    return _pivot_job(spark, data_dir, "price_close", proceed)


def volume_pivot(spark: SparkSession, data_dir: str, proceed: bool = False) -> DataFrame:
    """Date-by-ticker volumes for the covered companies; conflicting ticker-days are
    reported, and refused unless told to ``proceed``."""
    return _pivot_job(spark, data_dir, "volume", proceed)


def price_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_quality_check(read_table(spark, data_dir, "daily_prices"))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.latest_snapshot(read_table(spark, data_dir, "daily_prices"))


DASHBOARD_TICKERS = ["ORCH", "VLTG"]


def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    tickers: list[str] | None = None,
    start: str = "2024-01-01",
    end: str = "2024-12-31",
    by: str = "price_close",
    ascending: bool = False,
    out_path: str | None = None,
    proceed: bool = False,
) -> DataFrame:
    """Filter, sort with nulls last, and export the view as one CSV file with a header.

    The view is the dashboard's download, bounded by the chosen tickers and dates, so it is
    written as a single ordered file.
    """
    prices = read_table(spark, data_dir, "daily_prices")
    view = market.ticker_filter(prices, tickers or DASHBOARD_TICKERS, start, end)
    out_path = out_path or run_folder(spark, "dashboard_export")
    guard_conflicts(market.ticker_day_conflicts(view), proceed)
    ordered = market.sorted_view(view, by, ascending)
    csv_export(ordered, out_path, single_file=True)
    return ordered


def ticker_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ORCH, QSRA, MTRV and the first three tickers in ascending order, Mar to Jun 2023."""
    prices = read_table(spark, data_dir, "daily_prices")
    first_three = [
        r[0]
        for r in prices.select("company_name").distinct().orderBy("company_name").limit(3).collect()
    ]
    return market.ticker_filter(prices, ["ORCH", "QSRA", "MTRV", *first_three], "2023-03-01", "2023-06-30")


def sorted_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.sorted_view(read_table(spark, data_dir, "daily_prices"), "market_cap", ascending=False)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.preview(
        read_table(spark, data_dir, "daily_prices"),
        10,
        ["date", "company_name", "price_open", "price_close", "volume"],
    )


def recent_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.recent_closes(read_table(spark, data_dir, "daily_prices"), "ORCH", 5)


def peak_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.peak_close(read_table(spark, data_dir, "daily_prices"))


def top_volume_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_volume_month(read_table(spark, data_dir, "daily_prices"))


def top_avg_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_avg_close(read_table(spark, data_dir, "daily_prices"), 2024, 1)


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_trend(read_table(spark, data_dir, "daily_prices"))


def best_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.best_month(read_table(spark, data_dir, "daily_prices"))


def growth_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.growth_consistency(read_table(spark, data_dir, "daily_prices"))


def fundamentals_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.fundamentals_attach(
        read_table(spark, data_dir, "daily_prices"), read_table(spark, data_dir, "fundamentals")
    )


def ticker_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.ticker_normalize(read_table(spark, data_dir, "price_history"))


def price_table_load(spark: SparkSession, data_dir: str, table: str = "market.daily_prices") -> DataFrame:
    """Landed history plus fundamentals to the stored price table, replaced whole.

    Rows and schema of ``table`` are replaced; the per-ticker summary, with the row count read back
    from storage, replaces ``<table>_summary``. A null ticker fails the load before anything is
    replaced. Returns the stored table.
    """
    history = read_table(spark, data_dir, "price_history")
    fundamentals = read_table(spark, data_dir, "fundamentals")
    loaded = market.fundamentals_attach(market.ticker_normalize(history), fundamentals)
    # Rows of a ticker lie together, so that filters on tickers and dates skip row groups.
    ordered = loaded.repartitionByRange("company_name", "date").sortWithinPartitions("company_name", "date")
    stored = table_overwrite(ordered.select(*market.PRICE_COLUMNS), table, "Daily prices with current fundamentals")
    summary = market.ticker_summary(stored).withColumn("table_rows", F.lit(stored.count()))
    table_overwrite(summary, f"{table}_summary", "Price summary per ticker")
    return stored


def clustered_rewrite(
    spark: SparkSession, data_dir: str, n_files: int = 16, out_path: str | None = None
) -> DataFrame:
    """Rewrite the price table into at most ``n_files`` files with disjoint (ticker, date) ranges,
    sorted within each file, so Parquet min/max statistics let filters skip whole files."""
    prices = read_table(spark, data_dir, "daily_prices")
    out_path = out_path or run_folder(spark, "clustered_prices")
    return layout.clustered_rewrite(prices, out_path, ["company_name", "date"], n_files)


def price_date_rewrite(spark: SparkSession, data_dir: str, n_files: int = 16, out_path: str | None = None) -> DataFrame:
    """Rewrite the price table by date, then ticker, for reports on all tickers over some days."""
    prices = read_table(spark, data_dir, "daily_prices")
    return layout.clustered_rewrite(prices, out_path or run_folder(spark, "prices_by_date"), ["date", "company_name"], n_files)


def call_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.call_price_reaction(
        read_table(spark, data_dir, "call_transcripts"), read_table(spark, data_dir, "daily_prices")
    )
