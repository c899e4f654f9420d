"""Removal of word windows that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm import anchors as an
from tickerlake.llm.common import stored


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which words lie in a window that begins at one of ``starts``; overlapping windows merge."""
    steps = np.zeros(n_words + size + 1, np.int64)
    starts = np.unique(starts[starts < n_words])
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return np.cumsum(steps)[:n_words] > 0


def candidate_windows(texts: DataFrame, size: int) -> DataFrame:
    """Hash and place of every window whose anchor repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = zip(*[b.column(c).to_pylist() for c in ("key", "text", "anchors")], strict=True)
            for key, text, found in rows:
                codes = an.word_codes(an.split_words(text))
                if len(codes) < size:
                    continue
                at = np.flatnonzero(np.isin(an.window_anchors(codes, size)[0].view(np.int64), found))
                hashes = an.window_hashes(codes, size)[at].view(np.int64)
                keys = np.full(len(at), key, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), pa.array(keys), pa.array(at.astype(np.int32))], ["hash", "key", "start"]
                )

    return texts.select("key", "text", "anchors").mapInArrow(run, "hash long, key long, start int")


def _cut(texts: DataFrame, size: int) -> DataFrame:
    """Words removed from each text, and the hash of what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text, starts in zip(b.column("text").to_pylist(), b.column("starts").to_pylist(), strict=True):
                words = an.split_words(text)
                gone = covered(np.array(starts), size, len(words))
                kept = b" ".join([words[k] for k in np.flatnonzero(~gone)])
                out.append((int(gone.sum()), sha256(kept).hexdigest(), kept.decode()))
            columns = zip(*out, strict=True) if out else ((), (), ())
            kinds = (pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [b.column("key"), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                ["key", "n_removed", "kept_sha256", "kept_text"],
            )

    rows = texts.select("key", "text", "starts")
    return rows.mapInArrow(run, "key long, n_removed long, kept_sha256 string, kept_text string")


def remove_repeated_windows(
    docs: DataFrame, size: int = 35, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True
) -> DataFrame:
    """Remove every word that lies in a window of ``size`` words found more than once in ``docs``.

    Windows are compared by 64-bit Rabin-Karp hashes, counted in Spark over the whole input, the
    same document included. Windows whose anchor occurs once are settled without being counted.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` for each row, and, if
    ``with_text``, ``kept_text``: the remaining words joined by single blanks (null where nothing
    was removed, as the text stays as it is). Null and empty texts have no words. Repeated rows are
    repeats of each other. Rows that share an id but not a text lose the places found in any of
    them. Other columns are ignored.
    """
    texts = an.keyed(docs, id_col, text_col)
    summaries = stored(an.summarise(texts, size), "text_summaries")
    windows = candidate_windows(an.attach_texts(texts, an.repeated_anchors(summaries)), size)
    windows = stored(windows, "candidate_windows")
    # Stored, so that the join deals out both sides anew and Spark can split a very common window.
    often = stored(windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "common_windows")
    starts = windows.join(often, "hash").groupBy("key").agg(F.collect_set("start").alias("starts"))
    cut = _cut(an.attach_texts(texts, stored(starts, "repeated_windows")), size)
    cut = stored((cut if with_text else cut.drop("kept_text")).dropDuplicates(["key"]), "cut_texts")
    return summaries.join(cut, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept_sha256", "words_sha256").alias("kept_sha256"),
        *(["kept_text"] if with_text else []),
    )
