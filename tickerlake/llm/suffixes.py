"""Long passages that documents share, found with a sparse suffix array over the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm import anchors as an
from tickerlake.llm.common import stored
from tickerlake.llm.repeated_windows import candidate_windows

# Neighbours in suffix order with which each suffix is compared, on either side.
REACH = 8

_SUFFIX = "anchor long, ahead binary, behind binary, key long, at int"


def _suffixes(texts: DataFrame, size: int) -> DataFrame:
    """The suffixes that begin at repeated anchors, with ``size`` words ahead and behind.

    Words are 4-byte codes, those behind in reverse order, so that byte order sorts by the nearest
    word first. Anchors lie less than ``size`` words apart within a repeated passage, so these
    stretches cover all of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = zip(*[b.column(c).to_pylist() for c in ("key", "text", "anchors")], strict=True)
            for key, text, found in rows:
                codes = an.word_codes(an.split_words(text))
                if len(codes) < size:
                    continue
                runs = an.window_anchors(codes, size)[1].view(np.int64)
                at = np.flatnonzero(np.isin(runs, found))
                short = codes.astype(np.uint32)
                back = short[::-1]
                ahead = [short[i : i + size].tobytes() for i in at]
                behind = [back[len(codes) - i : len(codes) - i + size].tobytes() for i in at]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(runs[at]),
                        pa.array(ahead, pa.binary()),
                        pa.array(behind, pa.binary()),
                        pa.array(np.full(len(at), key, np.int64)),
                        pa.array(at.astype(np.int32)),
                    ],
                    ["anchor", "ahead", "behind", "key", "at"],
                )

    return texts.select("key", "text", "anchors").mapInArrow(run, _SUFFIX)


def _codes(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word codes as a matrix, and how many each row has."""
    values = column.to_pylist()
    lengths = np.array([len(v) // 4 for v in values])
    full = b"".join(v.ljust(4 * size, b"\0") for v in values)
    return np.frombuffer(full, np.uint32).reshape(len(values), size), lengths


def _common(words: np.ndarray, lengths: np.ndarray, step: int) -> np.ndarray:
    """Leading words that each row shares with the row ``step`` places on."""
    same = words[:-step] == words[step:]
    first = np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))
    return np.minimum(first, np.minimum(lengths[:-step], lengths[step:]))


def _compare(ordered: DataFrame, size: int, reach: int) -> DataFrame:
    """Compare neighbours in each partition; return shared stretches, and the partition's ends.

    A row with ``ahead`` is one of the suffixes at an end, to be compared across partitions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            for k in range(0, batch.num_rows, 4096):  # bounded memory for the matrices of words
                part = pa.Table.from_batches([batch.slice(k, 4096)])
                if tail is None:
                    yield from ends(part.slice(0, reach))
                table = pa.concat_tables([tail, part]).combine_chunks() if tail is not None else part
                yield from shared(table)
                tail = table.slice(max(0, table.num_rows - reach))
        if tail is not None:
            yield from ends(tail)

    def ends(table: pa.Table) -> list[pa.RecordBatch]:
        nothing = pa.nulls(table.num_rows, pa.int32())
        return table.append_column("first", nothing).append_column("last", nothing).combine_chunks().to_batches()

    def shared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor, key, at = (table[c].to_numpy() for c in ("anchor", "key", "at"))
        ahead, behind = (_codes(table[c], size) for c in ("ahead", "behind"))
        for step in range(1, min(reach + 1, table.num_rows)):
            right, left = _common(*ahead, step), _common(*behind, step)
            apart = (key[:-step] != key[step:]) | (at[:-step] != at[step:])
            hit = np.flatnonzero(apart & (anchor[:-step] == anchor[step:]) & (left + right >= size))
            for rows in (hit, hit + step):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor[rows]),
                        pa.nulls(len(rows), pa.binary()),
                        pa.nulls(len(rows), pa.binary()),
                        pa.array(key[rows]),
                        pa.array(at[rows]),
                        pa.array((at[rows] - left[hit]).astype(np.int32)),
                        pa.array((at[rows] + right[hit]).astype(np.int32)),
                    ],
                    [*table.column_names, "first", "last"],
                )

    return ordered.mapInArrow(run, f"{_SUFFIX}, first int, last int")


def _merge(spans: DataFrame) -> DataFrame:
    """Unite overlapping or touching spans of each text; ``last`` is exclusive."""
    ordered = F.array_sort(F.collect_set(F.struct("first", "last")))
    start = F.array().cast("array<struct<first:int,last:int>>")

    def step(done, s):
        top = F.element_at(done, -1)
        joined = F.struct(top["first"].alias("first"), F.greatest(top["last"], s["last"]).alias("last"))
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["last"] < s["first"])
        return F.when(apart, F.array_append(done, s)).otherwise(
            F.array_append(F.slice(done, 1, F.size(done) - 1), joined)
        )

    return spans.groupBy("key").agg(F.reduce(ordered, start, step).alias("passages"))


def _crowded_spans(texts: DataFrame, found: DataFrame, size: int) -> DataFrame:
    """Spans of all windows that repeat and whose anchor is among the ``crowded`` ones of ``found``."""
    crowded = found.where(F.size("crowded") > 0).select("key", F.col("crowded").alias("anchors"))
    windows = stored(candidate_windows(an.attach_texts(texts, crowded), size), "crowded_windows")
    place = F.xxhash64("key", "start")  # repeated rows with equal ids are one place
    places = windows.groupBy("hash").agg(F.min(place).alias("low"), F.max(place).alias("high"))
    often = stored(places.where("low != high").select("hash"), "common_windows")
    spans = windows.join(often, "hash").select("key", F.col("start").alias("first"), (F.col("start") + size).alias("last"))
    return _merge(spans).select("key", F.inline("passages"))


def shared_passages(
    docs: DataFrame, size: int = 50, reach: int = REACH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Passages of at least ``size`` words that stand in two or more places.

    Only suffixes that begin at content-selected anchors are kept. They are sorted over the whole
    corpus; each is compared with its ``reach`` next neighbours, word by word to the right and then
    to the left. The sort deals out ranges of suffixes, so a passage that very many documents share
    spreads over many tasks; the suffixes at the ends of the ranges are compared once more.

    This compares all suffixes of an anchor with each other if there are at most ``reach + 1``. With
    more, texts that agree on the words before the anchor can sort far apart, so all windows of
    ``size`` words with such an anchor are hashed and counted as well.

    Returns ``doc_id``, ``n_words``, ``n_shared`` (words in shared passages) and ``passages`` (an
    array of ``first`` and ``last``, words from 0, the last exclusive) for each row. Null, empty and
    short texts share nothing. Repeated rows share nothing by that alone if they have equal ids: an
    id stands for one text. Other columns are ignored.
    """
    texts = an.keyed(docs, id_col, text_col)
    summaries = stored(an.summarise(texts, size), "text_summaries")
    found = an.repeated_anchors(summaries, reach + 1)
    suffixes = _suffixes(an.attach_texts(texts, found.select("key", "anchors")), size)
    order = ["anchor", "ahead", "behind", "key", "at"]
    compared = stored(
        _compare(suffixes.repartitionByRange(*order).sortWithinPartitions(*order), size, reach), "suffix_neighbours"
    )
    # At most ``2 * reach`` suffixes of each partition: a table that one task sorts at once.
    # Those of a short partition are at both of its ends, but must not take up two places here.
    ends = compared.where("first is null").drop("first", "last").dropDuplicates(["key", "at"])
    ends = ends.coalesce(1).sortWithinPartitions(*order)
    across = _compare(ends, size, reach)
    spans = compared.union(across).where("first is not null").select("key", "first", "last").distinct()
    passages = _merge(spans.union(_crowded_spans(texts, found, size)))
    lengths = F.transform("passages", lambda p: p["last"] - p["first"])
    return summaries.join(passages, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.reduce(lengths, F.lit(0), lambda a, n: a + n), F.lit(0)).cast("long").alias("n_shared"),
        F.coalesce("passages", F.array().cast("array<struct<first:int,last:int>>")).alias("passages"),
    )
