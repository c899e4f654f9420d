"""Retrieval against brute force, chunk coverage, and idempotence of upserts and dedup."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np

from tests.conftest import SMALL
from tickerlake.operators import ledger
from tickerlake.plans import research_jobs
from tickerlake.workspace import read_table


def _python_vector(text: str | None, dim: int = 256) -> np.ndarray:
    terms = [t for t in re.split(r"[^\w]|_", (text or "").lower()) if t]
    v = np.zeros(dim)
    for t in terms:
        v[int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % dim] += 1
    n = np.sqrt((v * v).sum())
    return v / n if n > 0 else v


def _brute_force(questions, chunks, k):
    out = {}
    for qid, qtext in questions:
        qv = _python_vector(qtext)
        scored = []
        for doc_id, idx, vec in chunks:
            s = round(float(np.dot(qv, vec)), 12)
            if s > 0:
                scored.append((-s, doc_id, idx))
        out[qid] = [(d, i) for _, d, i in sorted(scored)[:k]]
    return out


def test_upsert_and_dedup_are_idempotent(spark):
    raw = read_table(spark, SMALL, "pnl_raw")
    changes = read_table(spark, SMALL, "pnl_changes")
    once = ledger.ledger_upsert(raw, changes)
    twice = ledger.ledger_upsert(once, changes)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    d1 = ledger.dedup_latest(changes)
    d2 = ledger.dedup_latest(d1)
    assert d1.exceptAll(d2).count() == 0 and d1.count() == d2.count()


class _FlakyModel:
    """A made-up model for the test: fails on prompts mentioning 'boom', replies non-JSON to 'junk'."""

    def predict(self, prompts):
        if any("boom" in p for p in prompts):
            raise RuntimeError("model unavailable")
        return ['not json' if "junk" in p else '{"tone": "neutral"}' for p in prompts]


def test_batch_infer_records_errors_per_row(spark):
    from tickerlake.operators import inference

    df = spark.createDataFrame([(1, "fine"), (2, "junk"), (3, "boom")], "id long, text string")
    out = inference.batch_infer(df, "Call: %s", ["text"], _FlakyModel, "tone string", "id", batch_size=1)
    got = {r.id: (r.result.tone if r.result else None, r.error) for r in out.collect()}
    assert got[1] == ("neutral", None)
    assert got[2][0] is None and got[2][1] == "reply is not valid JSON"
    assert got[3][0] is None and "model unavailable" in got[3][1]


def test_answers_cite_only_documents_of_the_companies_asked_about(spark):
    answers = research_jobs.research_answer_batch(spark, SMALL).collect()
    owner = {r.doc_id: r.ticker for r in research_jobs.corpus(spark, SMALL).select("doc_id", "ticker").collect()}
    covered = {r.ticker for r in read_table(spark, SMALL, "coverage").collect()}
    cited = [r for r in answers if r.passages]
    assert len(answers) == read_table(spark, SMALL, "questions").count() and cited
    for r in cited:
        assert len(r.passages) <= 5
        assert {owner[int(p.split(":")[0])] for p in r.passages} <= (set(r.companies) or covered)
    assert not any(r.passages for r in answers if not r.in_scope)


def _broadcasts_vectors(df) -> bool:
    """Whether the plan broadcasts a table of questions that were turned into vectors before."""
    lines = df._jdf.queryExecution().sparkPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    for n, line in enumerate(lines):
        if "BroadcastHashJoin" in line:
            below = [x for x in range(n + 1, len(lines)) if depth(lines[x]) > depth(line)]
            sides = [x for x in below if depth(lines[x]) == depth(line) + 3][:2]
            build = range(sides[0], sides[1]) if "BuildLeft" in line else [x for x in below if x >= sides[1]]
            counted = any("Aggregate" in lines[x] for x in build)  # the sizes of blocks, a row per group
            if not counted and any("ArrowEvalPython" in lines[x] for x in build):
                return True
    return False


def test_vectors_of_questions_are_not_broadcast(spark, tmp_path):
    assert not _broadcasts_vectors(research_jobs.section_citations(spark, SMALL))
    research_jobs.knowledge_index_build(spark, SMALL, out_path=str(tmp_path / "index"))
    assert not _broadcasts_vectors(research_jobs.retrieve_topk_probed(spark, SMALL, str(tmp_path / "index")))
