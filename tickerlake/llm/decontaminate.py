"""Benchmark passages inside documents, found by a prefix-filtered containment join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import BROADCAST_HASHES, letter_words, stored


def _windows(benchmark: DataFrame, size: int, item_col: str, text_col: str) -> DataFrame:
    """Every run of ``size`` consecutive item words; a shorter item is one window."""
    words = benchmark.select(
        F.col(item_col).cast("string").alias("item_id"), letter_words(F.col(text_col)).alias("words")
    ).where("size(words) > 0")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1))))
    return words.withColumn("at", starts).select("item_id", F.slice("words", F.col("at"), size).alias("window"))


def _small(keys: DataFrame) -> DataFrame:
    """Mark a table of 8-byte keys for broadcast if its row count proves it small."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_HASHES else keys


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    size: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Words of each document that lie inside a passage of a benchmark item.

    A passage is a window of ``size`` consecutive item words. A document contains it only if it
    contains the window's rarest word, so only that word is joined; rarity is counted over all
    documents. The place of the match bounds where the window must start and end, and its words
    are then compared one by one.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the item ids,
    sorted as strings and joined by commas) and ``contaminated`` for each row of ``docs``. Null and
    empty texts have no words and no hits; an empty benchmark hits nothing. Repeated rows stay
    repeated. Rows that share an id, or have none, count as one text and share their hits. Items
    without an id contaminate documents but aren't counted in ``n_items``. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), letter_words(F.col(text_col)).alias("words"))
    items = stored(_windows(benchmark, size, item_col, item_text_col), "benchmark_windows")
    windows = items.select("window").distinct()

    # How often each benchmark word occurs in the documents. The outer form of explode keeps Spark
    # from splitting the texts a second time just to look for empty ones.
    vocabulary = windows.select(F.explode("window").alias("word")).select(F.xxhash64("word").alias("key")).distinct()
    tokens = texts.select(F.posexplode_outer("words").alias("at", "word"), "doc_id", "words")
    counts = (
        tokens.select(F.xxhash64("word").alias("key"))
        .join(_small(stored(vocabulary, "benchmark_words")), "key")
        .groupBy("key")
        .agg(F.count("*").alias("n"))
    )
    ranked = (
        windows.select("window", F.posexplode("window").alias("offset", "word"))
        .withColumn("key", F.xxhash64("word"))
        .join(stored(counts, "word_counts"), "key")  # a window with a word that no document has can't occur
        .groupBy("window")
        .agg(F.min(F.struct("n", "key", "offset")).alias("rarest"), F.count("*").alias("known"))
        .where("known = size(window)")
    )
    prefixes = stored(ranked.select("window", "rarest.key", "rarest.offset"), "window_prefixes")

    # Only the words around a match leave the scan, never a document's whole word list.
    first = F.greatest(F.col("at") - size + 1, F.lit(0))
    near = F.slice("words", first + 1, 2 * size - 1).alias("near")
    matches = tokens.select("doc_id", F.xxhash64("word").alias("key"), "at", first.alias("first"), near).join(
        _small(prefixes.select("key").distinct()), "key"
    )
    start = F.col("at") - F.col("offset")
    hits = (
        matches.join(prefixes, "key")
        .where((start >= 0) & (start - F.col("first") + F.size("window") <= F.size("near")))
        .where(F.slice("near", start - F.col("first") + 1, F.size("window")) == F.col("window"))
        .select("doc_id", start.alias("start"), "window")
    )
    hits = stored(hits, "benchmark_hits")

    last = F.col("start") + F.size("window") - 1
    covered = (
        hits.select("doc_id", F.explode(F.sequence("start", last)).alias("at"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_hit"))
    )
    found = (
        hits.select("doc_id", "window")
        .distinct()
        .join(items, "window")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    found = covered.join(found, covered.doc_id.eqNullSafe(found.doc_id)).select(
        covered.doc_id.alias("hit_id"), "n_hit", "items"
    )
    sizes = texts.select("doc_id", F.size("words").cast("long").alias("n_words"))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return sizes.join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
