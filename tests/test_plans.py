"""Physical plans: filters reach the scan, small sides are broadcast, aggregates combine on the
map side, and Python runs only where a job needs it, always in Arrow batches."""

from __future__ import annotations

import re
from functools import partial

import pytest

from tests.conftest import SMALL
from tickerlake.operators import ledger
from tickerlake.plans import facts_jobs, filing_jobs, ledger_jobs, market_jobs, research_jobs
from tickerlake.streaming import change_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(market_jobs.ticker_filter(spark, SMALL))
    assert "In(company_name" in plan
    assert "GreaterThanOrEqual(date" in plan and "LessThanOrEqual(date" in plan
    plan = _plan(market_jobs.peak_close(spark, SMALL))
    assert "ReadSchema: struct<date:date,company_name:string,price_close:double>" in plan


def test_fundamentals_are_broadcast(spark):
    assert "BroadcastHashJoin" in _plan(market_jobs.fundamentals_attach(spark, SMALL))
    assert "BroadcastHashJoin" in _plan(filing_jobs.ticker_filings_join(spark, SMALL))


def test_latest_per_key_combines_before_the_shuffle(spark):
    plan = _plan(ledger_jobs.dedup_latest(spark, SMALL))
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning(Row_Id")


def _shuffled(df) -> set[str]:
    """Names of all columns that the plan shuffles."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text)
    return {c.split("#")[0].strip() for columns in inputs for c in columns.split(",")}


def test_comments_of_ledger_lines_are_not_shuffled(spark):
    raw, changes = (spark.read.parquet(f"{SMALL}/{t}.parquet") for t in ("pnl_raw", "pnl_changes"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        assert "Row_Id" in _shuffled(ledger.outdated_lines(raw, changes))
        assert "Comment" not in _shuffled(ledger.outdated_lines(raw, changes))
        log = change_log.effective_changes(changes, changes.limit(0), raw)
        assert "Updated_At" in _shuffled(log) and "Comment" not in _shuffled(log)
        assert "Comment" not in _plan(ledger.pnl_clean_gold(raw))
    finally:
        spark.conf.set(threshold, before)


JOBS = [
    market_jobs.ticker_summary, market_jobs.table_profile, partial(market_jobs.close_pivot, proceed=True), market_jobs.latest_snapshot,
    market_jobs.peak_close, market_jobs.top_volume_month, market_jobs.top_avg_close, market_jobs.price_trend,
    market_jobs.best_month, market_jobs.growth_consistency, market_jobs.price_quality_check,
    ledger_jobs.revenue_parse, ledger_jobs.money_parse, ledger_jobs.dedup_latest, ledger_jobs.ledger_snapshot_changes,
    ledger_jobs.pnl_clean_gold, ledger_jobs.segment_standardize,
    facts_jobs.current_facts, facts_jobs.period_growth, facts_jobs.earnings_scorecard, facts_jobs.segment_trends,
    facts_jobs.guidance_math, facts_jobs.signal_flags, facts_jobs.growth_vs_price, facts_jobs.restatement_log,
    filing_jobs.field_extract, filing_jobs.filing_metric_compare, filing_jobs.schema_discover,
    filing_jobs.transcript_segment, filing_jobs.commentary_themes, filing_jobs.max_close_with_filing,
    research_jobs.doc_chunk, research_jobs.chunk_embed, research_jobs.retrieve_topk, research_jobs.scope_guard,
    research_jobs.question_route, research_jobs.answer_eval, research_jobs.feedback_rollup,
]
# Jobs that run Python, and why: Unicode NFKC, md5 feature hashing, blocked matrix products.
PYTHON_ALLOWED = {"segment_standardize", "pnl_clean_gold", "chunk_embed", "retrieve_topk"}


@pytest.mark.parametrize("job", JOBS, ids=[getattr(j, "func", j).__name__ for j in JOBS])
def test_no_pair_joins_and_no_row_udfs(spark, job):
    plan = _plan(job(spark, SMALL))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    if getattr(job, "func", job).__name__ not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "InPandas" not in plan
