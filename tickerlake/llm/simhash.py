"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import stored
from tickerlake.llm.components import connected_components

# An index node with more fingerprints than this is split by further shared bits.
NODE_SIZE = 4096
# Fingerprints in a leaf, and children of an upper node, of the tree that a task builds.
FANOUT = 32


def simhash(text: str | None, shingle: int) -> int:
    """64-bit fingerprint of a text: the majority of each bit over the hashes of its shingles.

    Words are split at ASCII white space after lower-casing A to Z. A text with fewer words than a
    shingle is one shingle; one without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in spans), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65536):  # bounded memory for very long texts
        part = hashes[k : k + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``doc_id, fp`` (signed 64-bit) for each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([simhash(t, shingle) for t in b.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, fp long")


def _thirds(mask: int) -> list[int]:
    """``mask`` extended by each third of the bits that it leaves free."""
    free = [b for b in range(63, -1, -1) if not mask >> b & 1]
    n = -(-len(free) // 3)
    return [mask | sum(1 << b for b in free[k : k + n]) for k in range(0, len(free), n)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _gray_rank(fp):
    """Place of a bit pattern in the Gray sequence, in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        fp = fp.bitwiseXOR(F.shiftrightunsigned(fp, shift))
    return fp


def index_nodes(fps: DataFrame, node_size: int = NODE_SIZE) -> DataFrame:
    """Upper nodes of the index: groups of fingerprints that share the bits under a mask.

    Two fingerprints that differ in two bits at most agree on at least one third of any set of
    bits. So every such pair meets in a node whose mask is a third of the 64 bits. A node that is
    too large is split in the same way by thirds of its free bits. After three splits 19 free bits
    are left, so no node can hold more than 2**19 fingerprints, whatever the data.
    """
    leaves, masks = None, [0]
    level = fps.select("fp", F.lit(0).cast("long").alias("mask"))
    for depth in range(3):
        children = {m: _thirds(m) for m in masks}
        masks = sorted({c for cs in children.values() for c in cs})
        branch = F.create_map(
            *[F.lit(x) for m, cs in children.items() for x in (_signed(m), [_signed(c) for c in cs])]
        )
        level = level.select("fp", F.explode(branch[F.col("mask")]).alias("mask"))
        level = level.withColumn("bits", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = level.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1")
        level = level.join(sizes, ["mask", "bits"])
        if depth == 2:
            return leaves.union(level.drop("n"))
        level = stored(level, "simhash_nodes")
        small = level.where(F.col("n") <= node_size).drop("n")
        leaves = small if leaves is None else leaves.union(small)
        level = level.where(F.col("n") > node_size).select("fp", "mask")
        if level.isEmpty():
            return leaves
    return leaves


def close_pairs(fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in Gray-ordered ``fps`` that differ in ``distance`` bits at most.

    Runs of ``FANOUT`` neighbours are folded into upper nodes that keep the bits all members share.
    The search starts at the top and drops a pair of nodes once their shared bits differ too much.
    """
    levels = [(fps, np.full(len(fps), np.uint64(0xFFFFFFFFFFFFFFFF)))]
    while len(levels[-1][0]) > FANOUT:
        bits, mask = levels[-1]
        at = np.arange(0, len(bits), FANOUT)
        ones = np.bitwise_and.reduceat(bits & mask, at)
        zeros = np.bitwise_and.reduceat(~bits & mask, at)
        levels.append((ones, ones | zeros))
    top = len(levels[-1][0])
    a, b = np.triu_indices(top)
    found = []
    stack = [(len(levels) - 1, a, b)]
    while stack:
        level, a, b = stack.pop()
        bits, mask = levels[level]
        near = np.bitwise_count((bits[a] ^ bits[b]) & mask[a] & mask[b]) <= distance
        a, b = a[near], b[near]
        if level == 0:
            keep = a < b
            found.append((a[keep], b[keep]))
            continue
        size = len(levels[level - 1][0])
        step = np.arange(FANOUT)
        for k in range(0, len(a), 2048):  # bounded memory: 2048 pairs of nodes have 2 M pairs of children
            x = (a[k : k + 2048, None, None] * FANOUT + step[None, :, None]).repeat(FANOUT, 2).ravel()
            y = (b[k : k + 2048, None, None] * FANOUT + step[None, None, :]).repeat(FANOUT, 1).ravel()
            keep = (x <= y) & (y < size)
            stack.append((level - 1, x[keep], y[keep]))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def _stars(fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each fingerprint to the smallest position it is connected with in its node."""
    a, b = close_pairs(fps, distance)
    label = np.arange(len(fps))
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            linked = np.flatnonzero(label != np.arange(len(fps)))
            return fps[linked], fps[label[linked]]


def fingerprint_links(fps: DataFrame, distance: int = 2, node_size: int = NODE_SIZE) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` (2 at most) of each other.

    ``fps`` has distinct values in ``fp``. Each index node returns one link per fingerprint at
    most, not all its pairs; what is connected stays connected.
    """
    if not 0 <= distance <= 2:
        raise ValueError("the index finds differences of 0 to 2 bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            edges = [np.concatenate(x) for x in zip(
                *[_stars(node[:, 2].view(np.uint64), distance) for node in np.split(rows, cuts)], strict=True
            )]
            return pa.RecordBatch.from_arrays([pa.array(e.view(np.int64)) for e in edges], ["a", "b"])

        for batch in batches:
            rows = np.ascontiguousarray(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1))
            if not len(rows):
                continue
            open_from = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            cut = open_from[-1] + 1 if len(open_from) else 0  # the last node may go on in the next batch
            if held and (cut or (held[-1][-1, :2] != rows[0, :2]).any()):
                head = (held[-1][-1, :2] == rows[:cut, :2]).all(axis=1) if cut else np.zeros(0, bool)
                n = int(head.sum())
                yield links(np.concatenate([*held, rows[:n]]))
                held = []
                if cut > n:
                    yield links(rows[n:cut])
            elif cut:
                yield links(rows[:cut])
            held.append(rows[cut:])
        if held:
            yield links(np.concatenate(held))

    nodes = index_nodes(fps, node_size).select("mask", "bits", "fp")
    ordered = nodes.repartition("mask", "bits").sortWithinPartitions("mask", "bits", _gray_rank(F.col("fp")))
    return ordered.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``distance`` bits at most.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    id in the group, for each row of ``docs``. Null and empty texts have the fingerprint zero and
    so form a group. Repeated rows stay repeated. A row without an id belongs to its group but
    can't name it; a group without any id has a null ``component_id``. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    firsts = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = connected_components(fingerprint_links(firsts.select("fp"), distance))
    rooted = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(groups, "root").select("fp", "component_id"), "fingerprint_groups")
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id names their near-duplicate group; a repeated id is kept once.

    Rows without an id can't be named as copies, so they all stay.
    """
    firsts = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))
