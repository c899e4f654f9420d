"""Align the tokens of two tokenizers over the same texts, and rate each link by how usual it is in the corpus."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, compress, count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickerlake.llm.common import stored

# Characters of text tokenized at a time; a longer text is taken alone.
_SLICE = 250_000
# Tokens of the words that a task remembers, both sides together, before it drops those used least.
_TOKENS_KEPT = 2_000_000
# A word with the blanks before it. Other white space stays with its neighbours, as do blanks after it or at the end.
_WORD = re.compile(r" ++(?:[^ ]++(?:(?<=\s) ++| ++$)?)*+")
# At most this many token pairs can hold more than 1 / HOT_PAIRS of all links each.
HOT_PAIRS = 100_000


def _byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of every token. Byte-level vocabularies write visible Latin-1 bytes as themselves and the
    others, in order, as the characters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    tokens = (tokenizer.id_to_token(n) or "" for n in range(tokenizer.get_vocab_size()))
    return [bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in tokens]


def _piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """Bytes of every piece: its text with U+2581 as a blank, or the byte that it stands for."""
    return [
        bytes([int(pieces.id_to_piece(n)[1:-1], 16)])
        if pieces.is_byte(n)
        else pieces.id_to_piece(n).replace("▁", " ").encode()
        for n in range(pieces.vocab_size())
    ]


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """A label for each token of A, then of B: tokens that overlap, directly or through others, share it.

    Both sequences give the byte offset where each token ends, and end together. Every token
    points to the token of the other side that covers its last byte, the farthest right that overlaps it; where both end
    there, B's token is the terminal. Doubling the steps of all pointers at once leads each token to its
    terminal in as many rounds as the longest chain has binary digits.
    """
    n = len(a_ends)
    back = np.searchsorted(a_ends, b_ends)
    met = a_ends[back] == b_ends
    to = np.concatenate([n + np.searchsorted(b_ends, a_ends), np.where(met, n + np.arange(len(b_ends)), back)])
    while True:
        further = to[to]
        if np.array_equal(further, to):
            return to
        to = further


def _number_texts(n: int) -> np.ndarray:
    """Decimal text of every id below ``n``, followed by the mark between tokens, sides or groups."""
    return np.array([[b"%d%c" % (k, mark) for k in range(n)] for mark in b",|;"])


class _Aligner:
    """Aligned words of one task. A word is tokenized and aligned once, wherever it stands."""

    def __init__(self, byte_level: bytes, pieces: bytes, tables: tuple[list[bytes], list[bytes]]):
        self.byte_level, self.pieces = Tokenizer.from_buffer(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.byte_level.encode_special_tokens = True
        self.tables, self.sizes = tables, [np.array([len(t) for t in table], np.int64) for table in tables]
        self.names = _number_texts(max(map(len, tables)))
        self.name_sizes = np.char.str_len(self.names)
        self.places: dict[str, int] = defaultdict(count().__next__)  # a new word gets the next number
        self.texts: list[bytes] = []  # groups of each word, as text
        self.uses = np.zeros(0, np.int64)
        self.counts = np.zeros((0, 4), np.int64)  # restored exactly, tokens of A, of B, groups
        self.pairs = np.zeros(0, np.int64)  # linked pairs of all words, one for each group

    def forget(self) -> None:
        """Keep the words used most, up to half the tokens that may be remembered."""
        order = np.argsort(-self.uses, kind="stable")
        kept = np.zeros(len(order), bool)
        kept[order[np.cumsum(self.counts[order, 1:3].sum(axis=1) + 1) <= _TOKENS_KEPT // 2]] = True
        self.pairs = self.pairs[np.repeat(kept, self.counts[:, 3])]
        self.counts, self.uses = self.counts[kept], self.uses[kept] // 2  # older uses count less
        self.texts = list(compress(self.texts, kept))
        self.places = defaultdict(count(len(self.texts)).__next__, zip(compress(self.places, kept), count()))

    def tokenize(self, words: list[str]) -> tuple[list[int], list[int]] | None:
        """Ids of both sides for the joined words, or nothing if a side doesn't restore them exactly."""
        # White space at the end of a word also ended its text, and is tokenized so.
        stops = [n for n, w in enumerate(words, 1) if w[-1].isspace()]
        texts = ["".join(words[x:y]) for x, y in pairwise([0, *stops, len(words)]) if x < y]
        # One text at a time: a batch is dealt to threads, which use twice the CPU time.
        a = [n for t in texts for n in self.byte_level.encode_batch_fast([t], add_special_tokens=False)[0].ids]
        b = [n for t in texts for n in self.pieces.encode(t[1:])]  # this side adds the blank itself
        whole = "".join(texts).encode()
        same = all(b"".join(map(t.__getitem__, ids)) == whole for t, ids in zip(self.tables, (a, b), strict=True))
        return (a, b) if same else None

    def learn(self, words: list[str]) -> None:
        """Tokenize and align new words, all in one pass over their joined tokens."""
        restored = np.ones(len(words), np.int64)
        ids = self.tokenize(words)
        if ids is None:
            restored = np.array([self.tokenize([w]) is not None for w in words], np.int64)
            ids = self.tokenize(list(compress(words, restored)))
        a_ids, b_ids = (np.array(x, np.int64) for x in ids)
        a_ends, b_ends = np.cumsum(self.sizes[0][a_ids]), np.cumsum(self.sizes[1][b_ids])
        label = token_groups(a_ends, b_ends)
        # Sorted by label, each group has its tokens of A, then those of B, both in text order.
        order = np.argsort(label, kind="stable")
        group, side = label[order], order >= len(a_ids)
        marks = np.full(len(order), 2)
        marks[:-1] = np.where(group[1:] == group[:-1], side[1:] != side[:-1], 2)
        names = marks, np.concatenate([a_ids, b_ids])[order]
        text = self.names[names].tobytes().translate(None, b"\0")  # shorter ids are padded with zero bytes
        last = np.flatnonzero(label[len(a_ids) :] == len(a_ids) + np.arange(len(b_ids)))  # tokens of B ending groups
        pairs = a_ids[np.searchsorted(a_ends, b_ends[last])] << 32 | b_ids[last]

        word_ends = np.cumsum(np.fromiter(map(len, map(str.encode, words)), np.int64, len(words)) * restored)
        a_stops, b_stops = (np.searchsorted(ends, word_ends, "right") for ends in (a_ends, b_ends))
        stops = np.stack([np.cumsum(restored), a_stops, b_stops, np.searchsorted(last, b_stops)], axis=1)
        text_stops = np.concatenate([[0], np.cumsum(self.name_sizes[names])])[a_stops + b_stops].tolist()
        self.texts += [text[x:y] for x, y in pairwise([0, *text_stops])]
        self.counts = np.concatenate([self.counts, np.diff(stops, axis=0, prepend=0)])
        self.pairs = np.concatenate([self.pairs, pairs])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])

    def describe(self, texts: list[str | None]) -> list[pa.Array]:
        """For each text: numbers of tokens and groups, hash of the groups, linked pairs and their counts."""
        if self.counts[:, 1:3].sum() + len(self.texts) > _TOKENS_KEPT:
            self.forget()
        split = [_WORD.findall(f" {t}") if t else [] for t in texts]
        n_words = np.fromiter(map(len, split), np.int64, len(split))
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64, n_words.sum())
        if len(self.places) > len(self.texts):
            self.learn(list(islice(self.places, len(self.texts), None)))
        self.uses += np.bincount(places, minlength=len(self.uses))

        # Texts with a word that isn't restored have no tokens.
        row = np.repeat(np.arange(len(texts)), n_words)
        whole = np.bincount(row, self.counts[places, 0], len(texts)) == n_words
        places, row, n_words = places[whole[row]], row[whole[row]], n_words * whole
        stops = np.concatenate([[0], np.cumsum(n_words)])
        sums = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.counts[places], axis=0)])[stops], axis=0)
        groups = map(self.texts.__getitem__, places.tolist())
        hashes = [sha256(b"".join(islice(groups, n))[:-1]).hexdigest() if n else "" for n in n_words.tolist()]

        # Places of each word's pairs: counted back from the end of its run.
        sizes = self.counts[places, 3]
        at = np.arange(sizes.sum()) + np.repeat(np.cumsum(self.counts[:, 3])[places] - np.cumsum(sizes), sizes)
        kinds, kind = np.unique(self.pairs[at], return_inverse=True)
        found, times = np.unique(np.repeat(row, sizes) * len(kinds) + kind, return_counts=True)
        starts = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * len(kinds)), pa.int32())
        lists = [pa.ListArray.from_arrays(starts, pa.array(x, pa.int64())) for x in (kinds[found % max(len(kinds), 1)], times)]
        return [*(pa.array(sums[:, n]) for n in (1, 2, 3)), pa.array(hashes, pa.string()), *lists]


def _slices(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text or "") > _SLICE:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text or "")
    if part:
        yield part


def align_tokens(
    docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align a byte-level BPE (A) with a sentence-piece BPE (B) on every text, with a blank before it.

    Per row: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256``, and ``pairs`` with ``times``, the
    different linked id pairs (A's id in the upper 32 bits) and how often each occurs. Groups are cut
    where tokens of both sides end; the two tokens ending there are linked. Texts that are null, empty or
    not restored exactly by both tokenizers have no tokens: zeros and an empty hash. Repeated rows stay.

    No token of either side starts in a word and goes on past the next blank, so words are
    aligned one by one and remembered. The driver reads both files and ships them; executors need no copy.
    """
    with open(byte_level_file, "rb") as f, open(piece_file, "rb") as g:
        files = f.read(), g.read()
    pieces = _piece_tokens(SentencePieceProcessor(model_proto=files[1]))
    if any(b" " in p.lstrip(b" ") for p in pieces):
        raise ValueError("pieces that span several words can't be aligned word by word")
    shared = docs.sparkSession.sparkContext.broadcast((*files, (_byte_level_tokens(Tokenizer.from_buffer(files[0])), pieces)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(*shared.value)
        for batch in batches:
            at = 0
            for texts in _slices(text.as_py() for text in batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *aligner.describe(texts)],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"],
                )
                at += len(texts)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>"
    return rows.mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``count`` (its links in the corpus) and ``best``: whether B's id has no more frequent pair."""
    each = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("x"))
    counts = each.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("count"))
    counts = stored(counts.withColumn("b", F.col("pair").bitwiseAND(2**32 - 1)), "token_pairs")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))  # at most one row per token of B
    return counts.join(F.broadcast(most), "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to rows of ``align_tokens``: links, those with the
    most usual partner of B's token, and the sum of their corpus counts.

    Pairs that hold a large share of all links are few, so they are copied to every task; the
    others are joined by a shuffle, in which none of them can be a hot key.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned_texts")
    counts = stored(pair_counts(aligned), "token_pair_counts")
    total = aligned.agg(F.sum("n_groups")).first()[0] or 0
    is_hot = F.col("count") * HOT_PAIRS > total
    hot, cold = F.broadcast(counts.where(is_hot)), counts.where(~is_hot)
    each = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x"))
    each = each.select("row", F.col("x.pairs").alias("pair"), F.col("x.times").alias("n"))

    def sums(found: DataFrame) -> DataFrame:
        best = F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best")
        return found.groupBy("row").agg(F.sum("n").alias("n_links"), best, F.sum(F.col("n") * F.col("count")).alias("count_sum"))

    rare = each.join(hot, "pair", "left_anti").join(cold, "pair")
    names = ["n_links", "n_best", "count_sum"]
    both = sums(each.join(hot, "pair")).union(sums(rare)).groupBy("row").agg(*[F.sum(c).alias(c) for c in names])
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names]
    return aligned.join(both, "row", "left").select(*[c for c in aligned.columns if c != "row"], *filled)


def tokenizer_files(folder: str | None = None) -> tuple[str, str]:
    """The two vocabulary files in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
