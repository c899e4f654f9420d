"""The change log and the gold totals that follow it, wave by wave, against the batch jobs."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tests.conftest import FOLDERS, duck
from tickerlake.operators import ledger
from tickerlake.streaming import change_log


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", FOLDERS, ids=lambda f: os.path.basename(f))
def test_log_and_gold_follow_the_feed(spark, folder, tmp_path):
    """After every wave and restart the totals equal those over the merged ledger; the log equals its SQL."""
    base = spark.read.parquet(f"{folder}/pnl_raw.parquet")
    changes = spark.read.parquet(f"{folder}/pnl_changes.parquet")
    landing, state, name = str(tmp_path / "in"), str(tmp_path / "state"), f"gold_{os.path.basename(folder).replace('.', '_')}"
    last = changes.agg({"batch_id": "max"}).first()[0]
    for low, high in ((-1, last // 3), (last // 3, last // 2), (last // 2, last)):
        changes.where(f"batch_id > {low} and batch_id <= {high}").coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(changes.schema).parquet(landing)
        change_log.stream_clean_gold(stream, base, name, state).awaitTermination()
        merged = ledger.ledger_upsert(base, changes.where(f"batch_id <= {high}"))
        assert _rows(spark.table(name)) == _rows(ledger.pnl_clean_gold(merged))
    log = change_log.read_change_log(spark, f"{state}/log")
    assert_same(log.select(*change_log.LOG_COLUMNS), duck(folder).execute(change_log.LEDGER_CHANGE_LOG_SQL).fetchdf())


def test_lines_without_a_change_are_dropped_before_the_join(spark):
    base = spark.range(50_000).selectExpr("string(id) Row_Id", "id n")
    ids = spark.range(0, 50_000, 500).selectExpr("string(id) Row_Id")
    near = {r.n for r in change_log._perhaps_named(base, ids).collect()}
    assert set(range(0, 50_000, 500)) <= near and len(near) < 150


def test_replaying_the_log_gives_the_ledger(spark):
    """Made-up lines: repeated base rows, ties in time, late and redelivered changes, and a repeated micro-batch."""
    line = lambda n, revenue: (n, "E", "CP", "EU", "2024-Q1", revenue, "2024-01-01 00:00:00", None)
    base = spark.createDataFrame(
        [line("1", "5"), line("1", "7"), line("2", None)], ", ".join(f"{c} string" for c in ledger.LEDGER_COLUMNS)
    )
    rows = [("1", "9", 5, 1), ("1", "9", 5, 1), ("1", "3", 4, 2), ("1", "2", 5, 3), ("3", "x", 1, 2), ("3", "8", 1, 3)]
    changes = spark.createDataFrame(
        [(n, "E", "CP", "EU", "2024-Q2", revenue, f"2024-02-0{day} 00:00:00", batch) for n, revenue, day, batch in rows],
        "Row_Id string, Entity string, Business_Segment string, Region string, Period string, Revenue string, changed_at string, batch_id long",
    ).withColumn("changed_at", ledger.F.col("changed_at").cast("timestamp"))
    nothing = change_log.effective_changes(changes.limit(0), changes.limit(0), base)
    whole = change_log.effective_changes(changes, nothing, base)
    first = change_log.effective_changes(changes.where("batch_id < 3"), nothing, base)
    parts = first.union(change_log.effective_changes(changes, first, base))  # batches 1 and 2 arrive again
    wanted = [
        (1, "1", "update", "9", "7"), (2, "3", "insert", "x", None), (3, "1", "update", "2", "9"), (3, "3", "update", "8", "x"),
    ]
    for log in (whole, parts):
        found = log.select("batch_id", "Row_Id", "change_type", "Revenue", "old_revenue").collect()
        assert sorted(map(tuple, found), key=lambda r: r[:2]) == wanted
    assert _rows(ledger.ledger_upsert(base, whole)) == _rows(ledger.ledger_upsert(base, changes))
