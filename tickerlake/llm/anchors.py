"""Content-selected anchors: a cheap way to tell which long word windows may repeat in a corpus.

An anchor is the smallest hash among all 8-word runs in a window. Equal windows have equal anchors,
wherever they stand, and neighbouring windows mostly share theirs. So a window whose anchor occurs
once in the corpus can't repeat, and about one row per fifteen words is enough to find that out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import BROADCAST_HASHES, stored

RUN = 8  # words in an anchor
_BASE = 0x9E3779B97F4A7C15


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8; null text has none."""
    return (text or "").encode("utf-8", "replace").split()


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of all windows of ``size`` words: polynomials in a fixed base, modulo 2**64.

    Hashes of 1, 2, 4, ... words are joined to those of longer windows, a few passes over the text.
    """
    if len(codes) < size:
        return codes[:0]
    total, width, part, step = None, 0, codes, 1
    while True:
        if size & step:
            if total is None:
                total = part
            else:  # the shorter window goes on where this part ends
                n = len(codes) - width - step + 1
                total = part[:n] * _power(width) + total[step : step + n]
            width += step
        if width == size:
            return total
        part = part[:-step] * _power(step) + part[step:]
        step *= 2


def window_anchors(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For all windows of ``size`` words their anchors; and the hashes of all 8-word runs."""
    runs = window_hashes(codes, RUN)
    runs = (runs ^ (runs >> np.uint64(29))) * _power(1)  # common words must not always give the minimum
    span = size - RUN + 1
    low, width = runs, 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    n = len(codes) - size + 1
    return np.minimum(low[:n], low[span - width : span - width + n]), runs


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``key`` and ``text``; the key is the id, or a hash of the text where it is null."""
    text = F.col(text_col).cast("string").alias("text")
    doc_id = F.col(id_col).cast("long")
    return docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.xxhash64(text_col)).alias("key"), text)


def summarise(texts: DataFrame, size: int) -> DataFrame:
    """Per row of ``keyed`` texts: word count, hash of its words, anchors, and how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text in b.column("text").to_pylist():
                words = split_words(text)
                anchors = counts = np.zeros(0, np.int64)
                if len(words) >= size:
                    lows, runs = window_anchors(word_codes(words), size)
                    anchors = np.unique(lows)
                    values, n = np.unique(runs, return_counts=True)
                    counts = n[np.searchsorted(values, anchors)]
                out.append((len(words), sha256(b" ".join(words)).hexdigest(), anchors.view(np.int64), counts))
            n_words, digests, anchors, counts = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    b.column("doc_id"),
                    b.column("key"),
                    pa.array(n_words, pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.array(anchors, pa.list_(pa.int64())),
                    pa.array(counts, pa.list_(pa.int64())),
                ],
                ["doc_id", "key", "n_words", "words_sha256", "anchors", "counts"],
            )

    schema = "doc_id long, key long, n_words long, words_sha256 string, anchors array<long>, counts array<long>"
    return texts.mapInArrow(run, schema)


def repeated_anchors(summaries: DataFrame, crowd: int | None = None) -> DataFrame:
    """``key`` and those of its ``anchors`` that occur more than once in the corpus.

    With ``crowd``, a column ``crowded`` has those that occur more than that many times.
    """
    each = summaries.select("key", F.explode(F.arrays_zip("anchors", "counts")).alias("a"))
    each = each.select("key", F.col("a.anchors").alias("anchor"), F.col("a.counts").alias("n"))
    often = each.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    lists = [F.collect_set("anchor").alias("anchors")]
    if crowd is None:
        often = often.select("anchor")
    else:
        often = often.select("anchor", (F.col("n") > crowd).alias("many"))
        lists.append(F.collect_set(F.when(F.col("many"), F.col("anchor"))).alias("crowded"))
    found = each.join(often, "anchor").groupBy("key").agg(*lists)
    return stored(found, "repeated_anchors")


def attach_texts(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Join ``found`` to the texts with the same ``key``, moving only those texts if keys are few."""
    keys = found.select("key")
    if keys.count() <= BROADCAST_HASHES:
        texts = texts.join(F.broadcast(keys), "key", "left_semi")
    return texts.join(found, "key")
