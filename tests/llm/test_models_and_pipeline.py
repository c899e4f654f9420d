"""Language accuracy on held-out texts, source shares, empty tables and the whole pipeline."""

from __future__ import annotations

import corpus_pipeline
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import FOLDERS, SMALL
from tickerlake.llm import (
    common,
    decontaminate,
    jobs,
    language,
    licences,
    mixture,
    personal_data,
    quality,
    repeated_windows,
    simhash,
    suffixes,
    url_filter,
)

DOCS = "doc_id long, text string, lang string, source string"


def test_language_accuracy_on_held_out_documents(spark):
    found = jobs.document_languages(spark, SMALL).where("held_out")
    truth = spark.read.parquet(f"{SMALL}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").where("lang is not null")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en", None), (2, "der hund und die katze", "de", None)]
    model = language.fit_languages(spark.createDataFrame(rows, DOCS))
    texts = [None, "", "123 ½ _", "THE DOGS", "hunde"]
    frame = spark.createDataFrame([(t, "clash") for t in texts], "text string, score string")
    found = {r.text: r for r in language.detect_languages(frame, model).collect()}
    assert [found[t].lang_pred for t in texts] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_mix_reaches_target_shares(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "repeat('x', 10) AS text", "IF(id % 10 < 8, 'big', 'small') AS source")
    rows = rows.unionByName(spark.sql("SELECT CAST(NULL AS LONG) AS doc_id, CAST(NULL AS STRING) AS text, CAST(NULL AS STRING) AS source"))
    mixed = mixture.mix_sources(rows, {"big": 1, "small": 3})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"}
    assert counts["small"] / sum(counts.values()) == pytest.approx(0.75, abs=0.01)
    assert sum(counts.values()) == pytest.approx(20_000, rel=0.02)
    assert mixture.mix_sources(rows, {"big": 1, "small": 3}).exceptAll(mixed).isEmpty()


def test_small_source_reaches_a_large_share(spark):
    """One document among ten thousand takes a tenth of the mix: its mean repetition is about a thousand."""
    rows = spark.range(10_000).selectExpr("id AS doc_id", "'same size' AS text", "IF(id = 7, 'rare', 'big') AS source")
    mixed = mixture.mix_sources(rows, {"big": 0.9, "rare": 0.1})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["rare"] == pytest.approx(1000, rel=0.12)
    assert mixed.where("source = 'rare'").select("copy").distinct().count() == counts["rare"]


def test_copies_follow_the_inverted_distribution(spark):
    """Each document's copies, also those of repeated and very long ones, against plain Python."""
    texts = ["a" * (1 + n % 50) for n in range(300)] + ["b" * 200_000]
    rows = [(n, t, "long" if n == 300 else "ab"[n % 2]) for n, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, source string")
    found = {(r.doc_id, r.copy): r["count"] for r in mixture.mix_sources(docs, {"a": 1, "b": 2, "long": 3}).groupBy("doc_id", "copy").count().collect()}
    chars = {s: sum(len(t) for _, t, x in [*rows, rows[4]] if x == s) for s in ("a", "b", "long")}
    hashes = {r.doc_id: r.h for r in docs.select("doc_id", F.xxhash64(F.lit(42), "doc_id").alias("h")).collect()}
    for doc_id, _, source in rows:
        rate = sum(chars.values()) * {"a": 1, "b": 2, "long": 3}[source] / 6 / chars[source]
        u, copies, parts = ((hashes[doc_id] % 2**64 >> 11) + 0.5) / 2**53, 0, max(1, math.ceil(rate / 500))
        if parts > 1:
            continue
        p = total = math.exp(-rate)
        while total < u:
            copies += 1
            p *= rate / copies
            total += p
        times = 2 if doc_id == 4 else 1
        assert [found.get((doc_id, c)) for c in range(1, copies + 2)] == [times] * copies + [None]


def test_samples_of_any_share():
    """A bounded sample stays as large when the corpus grows to billions of texts."""
    assert common.hash_limit(10, 5) == common.hash_limit(0, 0) + 2**64 - 1 == 2**63 - 1
    for total in (40_000, 5 * 10**10, 10**15):
        assert (common.hash_limit(20_000, total) + 2**63) / 2**64 * total == pytest.approx(20_000, rel=0.001)


def test_rare_languages_are_learned(spark):
    rows = [(n, f"the word{n} and", "en", None) for n in range(3000)] + [(-n, f"der wort{n} und", "de", None) for n in range(1, 9)]
    model = language.fit_languages(spark.createDataFrame(rows, DOCS), max_docs=100)
    assert [model.predict(t)[0] for t in ("der und", "the and")] == ["de", "en"]


def test_numbers_that_are_no_phone_numbers(spark):
    """Made-up numbers: phone numbers without a country code are found, look-alikes are left alone."""
    docs = spark.read.parquet(f"{SMALL}/documents.parquet")
    phones = ["Call (212) 555-0199 today", "phone 020 7946 0958", "My mobile is 555-867-5309.", "tel. 0171 234567", "call 01 23 45 67 89"]
    others = [
        "on 2023-01-15 we", "ISBN 978-3-16-148410-0", "978-0-306-40615-7", "population 1,234,567,890", "(1914-1918)", "12.5 20.1 33.7 41.2",
        "born 12/03/1987 in", "a total of 12,345,678.90", "between 1990-2005 and", "version 10.4.1.2023", "the years 1999, 2003, 2007",
    ]
    frame = spark.createDataFrame([(t,) for t in phones + others], "text string")
    found = personal_data.find_personal_data(frame, personal_data.fit_span_model(docs)).collect()
    hit = {r.text for r in found if r.spans}
    assert hit == set(phones)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id long, url string")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        suffixes.shared_passages(docs),
        simhash.near_duplicates(docs),
        language.detect_languages(docs, language.fit_languages(docs)),
        personal_data.find_personal_data(docs, personal_data.fit_span_model(docs)),
        quality.judge_quality(docs, quality.fit_references(docs)),
        licences.scan_licences(docs),
        url_filter.judge_urls(pages),
        repeated_windows.remove_repeated_windows(docs),
        mixture.mix_sources(docs),
        decontaminate.benchmark_overlap(docs, items),
    ]
    assert all(r.isEmpty() for r in results)


def test_empty_benchmark_hits_nothing(spark):
    docs = spark.createDataFrame([(1, "some words", "en", "a"), (None, "more", None, None)], DOCS)
    found = decontaminate.benchmark_overlap(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert len(found) == 2 and not any(r.contaminated for r in found)


def test_pipeline_keeps_columns_named_like_its_own(spark):
    """Made-up documents with columns that the stages also use; an empty table passes through too."""
    names = ["score", "lang_pred", "spans", "exact", "leak_id", "fingerprint", "component_id", "copies", "key"]
    docs = spark.read.parquet(f"{SMALL}/documents.parquet").withColumns({c: F.concat(F.lit(c), "doc_id") for c in names})
    for rows in (docs, docs.limit(0)):
        columns = rows.columns
        for name, stage in corpus_pipeline.STAGES:
            rows = corpus_pipeline.stored(stage(spark, rows, SMALL), f"test_{name}")
            assert [c for c in rows.columns if c != "copy"] == columns
        assert all(rows.where(F.col(c) != F.concat(F.lit(c), "doc_id")).isEmpty() for c in names)


@pytest.mark.parametrize("folder", FOLDERS, ids=lambda f: f.rstrip("/").split("/")[-1])
def test_pipeline_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, folder), f"test_{name}")
        if name == "source_mix":
            assert set(docs.columns) == {*columns, "copy"}
            continue
        assert docs.columns == columns
        assert docs.join(before, "doc_id", "left_anti").isEmpty()
        assert docs.count() > 0.8 * before.count()


def test_every_text_teaches_what_personal_data_looks_like(spark, monkeypatch):
    # Texts made up for the test: each has a number of its own, and every text stands there twice.
    n = 30_000
    texts = spark.range(2 * n).selectExpr(f"concat('call +1 555 ', 1000000 + id % {n}, ' today') AS text")
    taught = []

    def keep(rows, name):
        taught.append(rows.count())
        return rows.limit(0)  # what follows isn't the subject here

    monkeypatch.setattr(personal_data, "stored", keep)
    personal_data.fit_span_model(texts)
    made_up = taught[0] - n
    personal_data.fit_span_model(texts.limit(0))
    assert made_up == taught[1] > 0
