"""Stored layouts, refusal of conflicting prices, and memo guideline checks."""

from __future__ import annotations

import glob
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import ODD, SMALL
from tickerlake.operators import memos
from tickerlake.plans import market_jobs, memo_jobs


def test_clustered_rewrite_layout(spark, tmp_path):
    out = str(tmp_path / "clustered")
    market_jobs.clustered_rewrite(spark, ODD if os.path.isdir(ODD) else SMALL, n_files=16, out_path=out)
    parts = sorted(glob.glob(os.path.join(out, "part-*.parquet")))
    assert 1 <= len(parts) <= 16
    ranges = []
    for p in parts:
        t = pq.read_table(p, columns=["company_name", "date"]).to_pylist()
        if not t:
            continue
        keys = [((r["company_name"] is not None, r["company_name"] or ""), (r["date"] is not None, r["date"] or 0)) for r in t]
        assert keys == sorted(keys), "rows within a file are sorted by (company_name, date), nulls first"
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2, "key ranges of files do not overlap"


@pytest.mark.skipif(not os.path.isdir(ODD), reason="odd tables not present")
def test_pivot_refuses_conflicting_days(spark):
    with pytest.raises(market_jobs.ConflictingPricesError):
        market_jobs.close_pivot(spark, ODD, proceed=False)
    assert market_jobs.close_pivot(spark, ODD, proceed=True).count() > 0


def test_memos_pass_and_broken_memos_fail(spark):
    good = memo_jobs.memo_assemble(spark, SMALL)
    checks = memos.memo_check(good).collect()
    assert checks and all(r.passed for r in checks)
    # Memos broken on purpose for the test: a header removed, a bad citation, a long summary.
    broken = good.limit(1).selectExpr(
        "doc_id",
        "concat(replace(memo, '## Flags', '## Other'), '\\n- [CEO 00:01:02]') AS memo",
    ).unionByName(good.limit(1).selectExpr(
        "doc_id + 1 AS doc_id",
        "replace(memo, '## Summary\\n\\n', concat('## Summary\\n\\n', repeat('word ', 130))) AS memo",
    ))
    failed = {(r.doc_id, r.guideline) for r in memos.memo_check(broken).collect() if not r.passed}
    first = broken.first().doc_id
    assert (first, "six_headers") in failed and (first, "citation_format") in failed
    assert (first + 1, "summary_words") in failed


def test_pivots_refuse_a_conflict_in_any_column(spark, tmp_path):
    prices = spark.read.parquet(os.path.join(SMALL, "daily_prices.parquet")).where("company_name = 'ORCH'").limit(1)
    other = prices.withColumn("volume", F.coalesce("volume", F.lit(0)) + 1)
    prices.union(other).write.parquet(str(tmp_path / "daily_prices.parquet"))
    spark.read.parquet(os.path.join(SMALL, "coverage.parquet")).write.parquet(str(tmp_path / "coverage.parquet"))
    for job in (market_jobs.close_pivot, market_jobs.volume_pivot):
        with pytest.raises(market_jobs.ConflictingPricesError):
            job(spark, str(tmp_path))
    year = str(prices.first().date.year)
    with pytest.raises(market_jobs.ConflictingPricesError):
        market_jobs.dashboard_export(spark, str(tmp_path), start=f"{year}-01-01", end=f"{year}-12-31")


def test_memo_prints_every_citation_and_na(spark):
    cites = [f"[CEO, 00:0{i}:00]" for i in range(5)]
    key = "1L AS doc_id, 'ORCH' AS ticker, '2024-Q1' AS period"
    calls = spark.sql(f"SELECT {key}")
    score = spark.sql(
        "SELECT 'ORCH' AS ticker, '2024-Q1' AS period, 'revenue' AS metric, 1.0D AS reported, "
        "CAST(NULL AS DOUBLE) AS consensus, 'NA' AS beat_miss, 1.0D AS yoy_pct, 1.0D AS qoq_pct"
    )
    trends = spark.sql(
        "SELECT 'ORCH' AS ticker, '2024-Q1' AS period, 'Cloud' AS segment, 1.0D AS revenue, 1.0D AS share, 1.0D AS yoy"
    )
    themes = spark.createDataFrame([(1, "demand", 5, cites)], "doc_id long, theme string, turns int, citations array<string>")
    guidance = spark.sql(
        "SELECT 1L AS estimate_id, 'ORCH' AS ticker, '2024-Q2' AS period, 'revenue' AS metric, 2.0D AS midpoint, "
        "0.5D AS vs_consensus, 0.25D AS implied_yoy, 0.125D AS implied_qoq"
    )
    flags = spark.sql(
        "SELECT 'ORCH' AS ticker, '2024-Q1' AS period, 'rising_dso' AS rule, 'red' AS flag, 1.0D AS value_now, 2.0D AS value_prior"
    )
    said = spark.createDataFrame(
        [(1, "revenue", "supported", 1.0, "[CFO, 00:09:00]"), (1, "dso", "differs", 3.0, "[COO, 00:08:00]")],
        "doc_id long, metric string, status string, stated double, citation string",
    )
    made = memos.memo_assemble(calls, score, trends, themes, guidance, flags, said)
    memo = made.first().memo
    assert all(c in memo for c in cites)
    assert "| revenue | 1.00 [CFO, 00:09:00] | NA | NA |" in memo
    assert "| guidance revenue | 2.00 | 1.50 | Above | 25.0 | 12.5 |" in memo
    assert "- RED rising_dso: 1.00 vs 2.00 (call: 3.00 [COO, 00:08:00])" in memo
    assert "implied YoY 25.0%, implied QoQ 12.5%" in memo
    assert all(r.passed for r in memos.memo_check(made).collect())
    worse = made.selectExpr("doc_id", "replace(replace(memo, '| NA |', '| n/a |'), 'implied YoY', 'growth') AS memo")
    failed = {r.guideline for r in memos.memo_check(worse).collect() if not r.passed}
    assert {"missing_as_na", "guidance_growth"} <= failed


def test_price_table_load_replaces_and_summarises(spark):
    market_jobs.price_table_load(spark, SMALL, table="load_test.prices")
    stored = market_jobs.price_table_load(spark, SMALL, table="load_test.prices")
    assert stored.columns == [
        "date", "company_name", "price_open", "price_close", "volume",
        "pe_trailing", "pe_forward", "ev_ebitda", "market_cap", "beta",
    ]
    assert stored.where("company_name IS NULL").count() == 0
    assert stored.count() == spark.read.parquet(os.path.join(SMALL, "price_history.parquet")).count()
    assert spark.table("load_test.prices_summary").first().table_rows == stored.count()


def test_rewrites_keep_every_row_in_separate_ranges(spark, tmp_path):
    from tickerlake.sources import layout

    prices = spark.read.parquet(os.path.join(SMALL, "daily_prices.parquet"))
    out = layout.clustered_rewrite(prices, str(tmp_path / "z"), ["date", "company_name"], 8)
    assert out.exceptAll(prices).count() == 0 and prices.exceptAll(out).count() == 0
    dates = [pq.read_table(f, columns=["date"])["date"].drop_null() for f in glob.glob(str(tmp_path / "z" / "part-*.parquet"))]
    ranges = sorted((pc.min(d).as_py(), pc.max(d).as_py()) for d in dates if len(d))
    assert 1 < len(ranges) <= 8
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:], strict=False))


def test_no_prices_give_no_top_month(spark):
    from tickerlake.operators import market

    prices = spark.read.parquet(os.path.join(SMALL, "daily_prices.parquet")).limit(0)
    assert market.top_volume_month(prices).collect() == []
