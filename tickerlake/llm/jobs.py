"""Corpus jobs: each reads the stored tables in ``data_dir`` and applies one operator to all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (
    decontaminate,
    language,
    licences,
    main_text,
    mixture,
    quality,
    resample,
    simhash,
    suffixes,
    token_alignment,
    url_filter,
)
from tickerlake.llm import personal_data as pii
from tickerlake.llm import repeated_windows as substrings
from tickerlake.workspace import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, fixed by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out for measuring."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    found = language.detect_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontaminate.benchmark_overlap(docs, items)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that large sources weigh less and small ones more."""
    return mixture.mix_sources(read_table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict for every page."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of exact formats, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = pii.find_personal_data(docs.select("doc_id", "text"), pii.fit_span_model(docs))

    def count(n: int):
        return F.size(F.filter("exact", lambda s: s["kind_no"] == n)).cast("long")

    return found.select(
        "doc_id",
        *[count(n).alias(f"n_{kind}") for n, kind in enumerate(pii.KINDS)],
        F.sha2(pii.listed("exact"), 256).alias("base_sha256"),
        pii.listed("spans").alias("spans"),
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 35-word windows that occur more than once."""
    return substrings.remove_repeated_windows(read_table(spark, data_dir, "documents"), with_text=False)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more in every document that stand elsewhere too."""
    return suffixes.shared_passages(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for every document, against references from all of them."""
    docs = read_table(spark, data_dir, "documents")
    return quality.judge_quality(docs, quality.fit_references(docs))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for a corpus like the benchmark texts, and the five percent drawn."""
    docs, target = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return resample.resample_to_target(docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def aligned_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token groups that two tokenizers share in every document, and how usual their links are."""
    files = token_alignment.tokenizer_files(tokenizer_dir)
    aligned = token_alignment.align_tokens(read_table(spark, data_dir, "documents"), *files)
    names = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return token_alignment.rate_links(aligned).select(*names)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, by a model learned from the pages that mark their article."""
    pages = read_table(spark, data_dir, "pages")
    model = main_text.fit_text_model(pages)
    return main_text.extract_main_text(pages.select("page_id", "url", "html"), model)
