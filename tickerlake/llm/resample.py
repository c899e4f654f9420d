"""Draw the documents that look most like a target text collection, by hashed n-gram importance weights."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.llm.common import stored

BUCKETS = 10_000
# Upper case becomes lower case and every other ASCII character outside a-z and 0-9 a blank.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _buckets(words: list[bytes], buckets: int) -> np.ndarray:
    """Buckets of all runs of one to three words, joined by a blank; a run's CRC goes on from its start's."""
    spaced = [b" " + w for w in words]
    ones = list(map(crc32, words))
    twos = list(map(crc32, spaced[1:], ones))
    threes = list(map(crc32, spaced[2:], twos))
    return np.array(ones + twos + threes, np.int64) % buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket. Each partition adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for text in b.column(0).to_pylist():
                total += np.bincount(_buckets(_words(text), buckets), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = texts.select(F.col(text_col).cast("string")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of smoothed target and corpus frequency of every bucket, in whole thousandths."""
    n = len(corpus)
    s_all, t_all = float(corpus.sum() + n), float(target.sum() + n)
    ratios = ((t + 1.0) * s_all / ((s + 1.0) * t_all) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def importance_scores(
    docs: DataFrame, gains: np.ndarray, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` for every row.

    The weight is the sum of the gains of the text's n-grams; the score adds Gumbel noise made from
    ``seed`` and the id, so that the highest scores are a random draw in proportion to the weights.
    A null or empty text weighs 0. A null id counts as an empty one for the noise. Repeated rows get
    equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for b in batches:
            out = []
            for text in b.column(1).to_pylist():
                words = _words(text)
                found = _buckets(words, len(gains))
                out.append((len(words), len(found), int(gains[found].sum())))
            columns = np.array(out, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *[pa.array(c) for c in columns]], ["doc_id", "n_words", "n_features", "weight"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    weighed = rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))
    return weighed.withColumn("score", F.col("weight") + noise)


def nth_largest(rows: DataFrame, value: Column, n: int) -> int:
    """The exact ``n``-th largest ``value`` (a non-null long) of ``rows``, from 1, without sorting them.

    Each partition names the median of its remaining values. The median of those, weighted by how
    many values remain in each partition, has at least a quarter of all remaining values on either
    side, so each round discards that share until the value itself is met.
    """

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.concatenate([np.zeros(0, np.int64), *[b.column(0).to_numpy(zero_copy_only=False) for b in batches]])
        if size := len(values):
            middle = np.partition(values, size // 2)[size // 2]
            yield pa.RecordBatch.from_arrays([pa.array([middle]), pa.array([size])], ["middle", "size"])

    left = values = rows.select(value.alias("value"))
    low = high = None
    while True:
        found = sorted(left.mapInArrow(medians, "middle long, size long").collect())  # one row per partition
        below, half = 0, sum(r.size for r in found) / 2
        for pivot, size in found:
            below += size
            if below >= half:
                break
        above, equal = left.agg(F.count_if(F.col("value") > pivot), F.count_if(F.col("value") == pivot)).first()
        if above < n <= above + equal:
            return pivot
        if n <= above:
            low = pivot
        else:
            n, high = n - above - equal, pivot
        left = values
        if low is not None:
            left = left.where(F.col("value") > low)
        if high is not None:
            left = left.where(F.col("value") < high)


def draw_highest(scores: DataFrame, percent: int = 5, min_words: int = 20) -> DataFrame:
    """Add ``rank`` to ``importance_scores``: 1, 2, 3... for the drawn rows, null for all others.

    Drawn are the highest scores, ``percent`` of the rows with at least ``min_words`` words, rounded
    down; ties go to the smaller id, null ids last. Only the drawn rows are sorted.
    """
    scores = stored(scores, "importance_scores")
    fit = F.col("n_words") >= min_words
    n = scores.where(fit).count() * percent // 100
    if not n:
        return scores.withColumn("rank", F.lit(None).cast("long"))
    tie = F.coalesce(F.bitwise_not("doc_id"), F.lit(-(2**63)))  # larger for smaller ids
    cut = nth_largest(scores.where(fit), F.col("score"), n)
    above = scores.where(fit & (F.col("score") > cut)).count()
    last = nth_largest(scores.where(fit & (F.col("score") == cut)), tie, n - above)
    drawn = fit & ((F.col("score") > cut) | ((F.col("score") == cut) & (tie >= last)))

    # The number of a sorted row holds its partition in the upper bits and its place there below.
    best = scores.where(drawn).orderBy(F.desc("score"), F.desc(tie)).withColumn("at", F.monotonically_increasing_id())
    best = stored(best, "drawn_documents").withColumn("part", F.shiftright("at", 33))
    sizes = best.groupBy("part").count()  # one row per partition
    before = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    place = F.col("at").bitwiseAND(2**33 - 1) + F.col("before") + 1
    ranked = best.join(sizes.select("part", before.alias("before")), "part")
    rank = F.when(place <= n, place).alias("rank")  # copies of the last drawn row may exceed n
    return ranked.select(*scores.columns, rank).union(scores.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = 5, text_col: str = "text") -> DataFrame:
    """Scores and ranks of all ``docs`` for a draw that resembles the texts of ``target``.

    Empty inputs are fine: without target texts all buckets are equally rare there.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    return draw_highest(importance_scores(docs, gains, text_col=text_col), percent)
