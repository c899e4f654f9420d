"""Quality verdict for texts: how far their characters and common words are from normal prose."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm import anchors as an
from tickerlake.llm.common import letter_words, stored
from tickerlake.llm.repeated_windows import covered

# Kinds of characters, told from the first UTF-8 byte; later bytes of a character don't count.
_CLASSES = ("lower", "upper", "digit", "blank", "stop", "symbol", "beyond_ascii")
_STOPS = b".,;:!?'\"()-"
_BYTE_CLASS = np.array(
    [
        0 if 97 <= b <= 122
        else 1 if 65 <= b <= 90
        else 2 if 48 <= b <= 57
        else 3 if b <= 32
        else 4 if b in _STOPS
        else 5 if b < 128
        else 6 if b >= 192
        else 7
        for b in range(256)
    ]
)
# Lower-cases A to Z and turns everything between letters, digits and non-ASCII characters to blanks.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_SYMBOLS = b"#*$%&|<>"
_REPEAT = 8  # words in a window that counts as a repeat within a text


@dataclass
class References:
    """What normal text looks like: one row per language.

    ``chars`` has the shares of the character classes, ``words`` those of the common words in
    ``vocabulary``, with all other words in a last column. The first ``n_large`` languages are the
    large ones, with which every text is compared; the others only serve texts of their own.
    """

    languages: list[str]
    n_large: int
    chars: np.ndarray
    vocabulary: dict[bytes, int]
    words: np.ndarray

    def rows(self, lang: str | None) -> slice | list[int] | None:
        """References for a text in ``lang``: all if that is null, none if the language has none."""
        if lang is None:
            return slice(None) if self.languages else None
        if lang not in self.languages:
            return None
        own = self.languages.index(lang)
        return slice(self.n_large) if own < self.n_large else [*range(self.n_large), own]


def fit_references(
    docs: DataFrame,
    common: float = 0.002,
    smallest: float = 0.001,
    enough: int = 30_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> References:
    """Character and common-word shares of every language, over all rows of ``docs``.

    A word is common if at least ``common`` of a language's words are that word, so a language has
    at most ``1 / common`` of them. Large languages have at least ``smallest`` of all characters.
    Others have a reference from ``enough`` characters on, about 5,000 words: its noise is then far
    below that of a single text. Rows with a null language or text don't count.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sums: dict[str, np.ndarray] = {}
            for lang, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                sums[lang] = sums.get(lang, 0) + char_counts(text.encode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.string()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.int64()))],
                ["lang", "counts"],
            )

    counts = rows.mapInArrow(count_classes, "lang string, counts array<long>")
    totals = counts.groupBy("lang").agg(*[F.sum(F.col("counts")[k]).alias(c) for k, c in enumerate(_CLASSES)])
    totals = stored(totals, "character_totals")
    every = sum(F.col(c) for c in _CLASSES)
    most = totals.agg(F.sum(every)).first()[0] or 0
    large = max(smallest * most, 1)
    kept = totals.where(every >= min(large, enough)).select("*", (every >= large).alias("large")).collect()
    kept.sort(key=lambda r: (not r.large, r.lang))
    languages = [r.lang for r in kept]
    chars = np.array([[r[c] for c in _CLASSES] for r in kept], np.float64)

    words = rows.select("lang", F.explode_outer(letter_words(F.col("text"))).alias("word")).where("word is not null")
    n = words.groupBy("lang", "word").count()
    sizes = n.groupBy("lang").agg(F.sum("count").alias("all_words"))
    top = n.join(F.broadcast(sizes.where(F.col("lang").isin(languages))), "lang")
    found = top.where(F.col("count") >= common * F.col("all_words")).collect()
    vocabulary = {w: k for k, w in enumerate(sorted({r.word.encode() for r in found}))}
    shares = np.zeros((len(languages), len(vocabulary) + 1))
    for r in found:
        shares[languages.index(r.lang), vocabulary[r.word.encode()]] = r["count"] / r.all_words
    shares[:, -1] = 1 - shares.sum(axis=1)
    chars = chars / chars.sum(axis=1, keepdims=True) if len(chars) else chars
    return References(languages, sum(r.large for r in kept), chars, vocabulary, shares)


def char_counts(text: bytes) -> np.ndarray:
    return np.bincount(_BYTE_CLASS[np.frombuffer(text, np.uint8)], minlength=8)[:7]


def js_distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of a histogram to each row of ``references``."""
    p = counts / counts.sum()
    middle = (p + references) / 2

    def divergence(q: np.ndarray) -> np.ndarray:
        return np.where(q > 0, q * np.log2(np.where(q > 0, q, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    return np.sqrt(np.maximum((divergence(np.broadcast_to(p, middle.shape)) + divergence(references)) / 2, 0))


def chance_distance(reference: np.ndarray, n: int) -> float:
    """About how far ``n`` random draws from ``reference`` are from it: each share adds its sampling
    error, or half of itself if it is too small to be drawn."""
    return float(np.sqrt(np.minimum(1 / (8 * np.log(2) * n), reference / 2).sum()))


def measure(text: str | None, lang: str | None, refs: References, min_chars: int, min_words: int) -> tuple:
    """Counts and distances of one text; a distance is 0 where there is too little text to tell."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    windows = an.window_hashes(an.word_codes(words), _REPEAT)
    _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeats = np.flatnonzero(times[place] > 1)
    n_repeat = int(covered(repeats, _REPEAT, len(words)).sum()) if len(repeats) else 0
    lines = Counter(line for line in raw.split(b"\n") if line.split())
    chars = char_counts(raw)
    char_distance = word_distance = word_noise = 0.0
    rows = refs.rows(lang)
    if rows is not None and chars.sum() >= min_chars:
        char_distance = float(js_distance(chars, refs.chars[rows]).min())
    found = raw.translate(_TO_WORDS).split()
    if rows is not None and len(found) >= min_words:
        histogram = np.zeros(len(refs.vocabulary) + 1)
        for word, n in Counter(found).items():
            histogram[refs.vocabulary.get(word, -1)] += n
        distances = js_distance(histogram, refs.words[rows])
        nearest = int(distances.argmin())
        word_distance = float(distances[nearest])
        word_noise = chance_distance(refs.words[rows][nearest], len(found))
    joined = b"".join(words)
    return (
        len(words),
        len(joined.decode("utf-8")),
        len(raw) - len(raw.translate(None, _SYMBOLS)),
        sum(lines.values()) - len(lines),
        n_repeat,
        char_distance,
        word_distance,
        word_noise,
    )


def judge_quality(
    docs: DataFrame,
    refs: References,
    max_char_distance: float = 0.16,
    max_word_distance: float = 0.3,
    min_chars: int = 300,
    min_words: int = 30,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Keep texts that are long enough, don't repeat themselves and look like a known language.

    A text fails at once with under 20 words, or if over 30 % of its words lie in 8-word windows
    that it repeats. Otherwise its character classes and common words are compared with the nearest
    reference among the large languages and its own; a distance over its limit rejects the text.
    Histograms of short texts are noisy, so the limits widen as texts get shorter, and a text under
    ``min_chars`` or ``min_words`` skips that comparison. A text whose language has no reference
    skips both, as clean text of one language is far from that of others. A text without a language
    is compared with all references.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to
    an earlier one), ``n_repeat_words``, ``base_failed``, ``kept``, ``char_distance``,
    ``word_distance`` and ``word_noise`` (the word distance that chance alone gives) for each row.
    Null and empty texts have no words and fail. Repeated rows stay repeated. Other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (refs.languages, refs.n_large, refs.chars, refs.vocabulary, refs.words)
    )
    kinds = [*["long"] * 5, *["double"] * 3]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "char_distance", "word_distance"]
    names.append("word_noise")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = References(*shared.value)
        for b in batches:
            texts = zip(b.column(1).to_pylist(), b.column(2).to_pylist(), strict=True)
            rows = [measure(text, lang, known, min_chars, min_words) for text, lang in texts]
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            types = [pa.int64() if k == "long" else pa.float64() for k in kinds]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]], ["doc_id", *names]
            )

    source = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
        F.col(lang_col).cast("string").alias("lang"),
    )
    found = source.mapInArrow(run, ", ".join(["doc_id long", *[f"{n} {k}" for n, k in zip(names, kinds, strict=True)]]))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # Clean text is a little farther from its language than chance alone would put it.
    char_limit = F.greatest(F.lit(max_char_distance), 0.125 + 2 / F.sqrt(F.greatest("word_chars", F.lit(1))))
    word_limit = F.greatest(F.lit(max_word_distance), 0.06 + 1.1 * F.col("word_noise"))
    near = (F.col("char_distance") <= char_limit) & (F.col("word_distance") <= word_limit)
    return found.select("doc_id", *names[:5], failed.alias("base_failed"), (~failed & near).alias("kept"), *names[5:])
