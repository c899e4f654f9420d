"""Ledger jobs over the raw ledger export (``pnl_raw``) and its change feed (``pnl_changes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import ledger
from tickerlake.sources.catalog import point_table, table_overwrite, write_version
from tickerlake.sources.incremental import refresh_filings
from tickerlake.sources.keyed import replace_keys, write_keyed
from tickerlake.workspace import read_table, run_folder


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pnl_raw")


def revenue_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.revenue_parse(_raw(spark, data_dir)).select("Row_Id", "Revenue", "revenue_amount")


def money_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.money_parse(_raw(spark, data_dir)).select("Row_Id", "Revenue", "currency", "amount")


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.coerce_types(_raw(spark, data_dir))


def segment_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.segment_standardize(_raw(spark, data_dir))


def expect_or_drop(spark: SparkSession, data_dir: str, silver_path: str | None = None) -> DataFrame:
    """Rule counts for the silver rules; the passing rows are written as the silver table."""
    silver, counts = ledger.pnl_silver(_raw(spark, data_dir))
    silver.write.parquet(silver_path or run_folder(spark, "pnl_silver"))
    return counts


def pnl_bronze_silver_gold(spark: SparkSession, data_dir: str, database: str = "finance") -> DataFrame:
    """Raw ledger to bronze, silver (parsed, rule-filtered) and gold (revenue by segment and period).

    Each layer is written as a table and the next layer reads the stored one, so a failure in a
    later layer never recomputes the earlier ones. Rule counts are stored beside silver.
    """
    bronze = table_overwrite(_raw(spark, data_dir), f"{database}.pnl_bronze", "Raw ledger lines as landed")
    silver, counts = ledger.pnl_silver(bronze)
    table_overwrite(counts, f"{database}.pnl_silver_rule_counts", "Rows failing each silver rule")
    silver = table_overwrite(silver, f"{database}.pnl_silver", "Ledger lines with parsed revenue_amount")
    return table_overwrite(ledger.pnl_gold(silver), f"{database}.pnl_gold", "Revenue by segment and period")


def pnl_clean_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.pnl_clean_gold(_raw(spark, data_dir))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.dedup_latest(read_table(spark, data_dir, "pnl_changes"))


def upsert_ledger_table(spark: SparkSession, table: str, changes: DataFrame) -> tuple[DataFrame, int | None]:
    """Apply the change feed to the bucketed ledger table; returns the ledger and how many of its lines it
    didn't hold before, or None if there was nothing to do.

    When every changed line is in the table once, as its newest change, nothing is written. Otherwise
    only buckets with an outdated line are rewritten.
    """
    pending = ledger.outdated_lines(spark.table(table), changes)
    path = run_folder(spark, f"staging/{table}")
    pending.write.parquet(path)
    pending = spark.read.parquet(path)
    changed = replace_keys(pending, table, "Row_Id") if pending.limit(1).count() else None
    return spark.table(table).select(*ledger.LEDGER_COLUMNS), changed


def ledger_upsert(spark: SparkSession, data_dir: str, table: str = "finance.ledger") -> DataFrame:
    """Load the landed export into the ledger table, apply the change feed, then apply it again to
    show the second run is a no-op. Returns the ledger table."""
    write_keyed(_raw(spark, data_dir), table, "Row_Id")
    changes = read_table(spark, data_dir, "pnl_changes")
    upsert_ledger_table(spark, table, changes)
    result, changed_again = upsert_ledger_table(spark, table, changes)
    if changed_again is not None:
        raise RuntimeError("applying the same changes twice changed the ledger")
    return result


REPORT_SCHEMA = "run int, table_name string, rows long, changed long"


def refresh_finance_data(
    spark: SparkSession, export: DataFrame, changes: DataFrame, docs: DataFrame, run: int, database: str = "finance_data"
) -> DataFrame:
    """Nightly refresh of three tables of ``database``: ``ledger``, its ``gold`` totals and the extracted ``filings``.

    ``export`` starts the ledger; after that ``changes`` and ``docs`` bring what has come since, and may repeat
    what was seen before. Each step reads the stored result of the one before and starts only once that
    succeeded; a failed run can be repeated. Returns the stored ``refresh_report``: per run and
    table its rows and how many of them are new, repeats counted.
    """
    names = {t: f"{database}.{t}" for t in ("ledger", "gold", "filings", "refresh_report")}
    report = []

    def done(table: str, changed: int) -> None:
        report.append((run, table, spark.table(names[table]).count(), changed))

    if spark.catalog.tableExists(names["ledger"]):
        done("ledger", upsert_ledger_table(spark, names["ledger"], changes)[1] or 0)
    else:
        done("ledger", write_keyed(ledger.ledger_upsert(export, changes), names["ledger"], "Row_Id").count())

    before = spark.table(names["gold"]) if spark.catalog.tableExists(names["gold"]) else None
    path = run_folder(spark, f"tables/{names['gold']}")
    ledger.pnl_clean_gold(spark.table(names["ledger"])).write.parquet(path)
    gold = spark.read.parquet(path)
    changed = gold.exceptAll(before).count() if before else gold.count()
    point_table(spark, names["gold"], path)
    done("gold", changed)

    done("filings", refresh_filings(spark, docs, names["filings"])[1])

    rows = spark.createDataFrame(report, REPORT_SCHEMA)
    if spark.catalog.tableExists(names["refresh_report"]):  # a repeated run replaces its report
        rows = spark.table(names["refresh_report"]).where(F.col("run") != run).unionByName(rows)
    return write_version(rows, names["refresh_report"])


def ledger_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_snapshot_changes(_raw(spark, data_dir), read_table(spark, data_dir, "pnl_changes"))


BUDGET_SOURCE = "drive://finance/budget/"
BUDGET_FLOW = "finance_budget_sync"


def budget_lineage_stamp(spark: SparkSession, data_dir: str, table: str = "finance.budget_raw") -> DataFrame:
    """Stamp landed ledger rows with source, load time and flow name and store them as a table."""
    stamped = ledger.lineage_stamp(_raw(spark, data_dir), BUDGET_SOURCE, BUDGET_FLOW)
    return table_overwrite(stamped, table, "Budget ledger rows with lineage columns")
