"""Language of a text from word frequencies, with character n-grams for words never seen."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import hash_limit, stored

UNKNOWN = "und"
LONGEST = 5  # characters of the longest n-gram
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Log frequencies by language: one row of ``weights`` for each entry of ``words`` and ``grams``.

    An n-gram is kept as ``<abc`` at the start of a word and as ``abc>`` at its end.
    """

    languages: list[str]
    prior: np.ndarray
    words: dict[str, int]
    grams: dict[str, int]
    weights: np.ndarray

    def _rows(self, word: str) -> tuple[int, ...]:
        """Rows for a word: its own if known, else those of its longest known start or end."""
        if (row := self.words.get(word)) is not None:
            return (row,)
        for n in range(min(LONGEST, len(word)), 0, -1):
            rows = self.grams.get(f"<{word[:n]}"), self.grams.get(f"{word[-n:]}>")
            if rows != (None, None):
                return tuple(r for r in rows if r is not None)
        return ()

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        words = _WORD.findall((text or "").lower())
        if not self.languages or not (any(map(str.isalpha, words)) or any(map(str.isalpha, text or ""))):
            return UNKNOWN, 0.0
        rows, counts = [], []
        known = self.words.get
        for word, n in Counter(words).items():
            row = known(word)
            if row is not None:
                rows.append(row)
                counts.append(n)
            else:
                found = self._rows(word)
                rows.extend(found)
                counts.extend([n / len(found)] * len(found) if found else ())
        total = self.prior + np.array(counts, np.float64) @ self.weights[np.array(rows, np.int64)]
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def _log_frequencies(counts: dict[str, dict[str, int]], languages: list[str], totals: Counter) -> np.ndarray:
    """Smoothed log frequency of every entry in every language."""
    n = np.array([[c.get(lang, 0) for lang in languages] for c in counts.values()], np.float64)
    return np.log((n.reshape(-1, len(languages)) + 0.5) / (np.array([totals[x] for x in languages]) + 0.5 * len(n)))


def fit_languages(
    labelled: DataFrame,
    max_docs: int = 20_000,
    max_words: int = 40_000,
    max_grams: int = 40_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Learn word and n-gram frequencies from texts whose language is known.

    At most about ``max_docs`` different texts are used, picked by their hash, with an equal part for each
    language, so that rare ones are learned too. A text counts once, however many copies it has, so a large
    group of copies can't outgrow that bound. Each language's share of all rows is its prior. Spark counts the
    words; the ``max_words`` most frequent words and ``max_grams`` most frequent n-grams come to the
    driver, so the model's size doesn't depend on the corpus. Rows with a null language or text teach nothing.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    shares = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not shares:
        return LanguageModel([], np.zeros(0), {}, {}, np.zeros((0, 0)))
    limits = [F.lit(x) for lang, n in shares.items() for x in (lang, hash_limit(max(max_docs // len(shares), 1), n))]
    picked = rows.where(F.xxhash64("text") <= F.create_map(*limits)[F.col("lang")]).distinct()
    languages = sorted(shares)
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}]+"))
    counts = picked.select("lang", words.alias("entry")).where("entry <> ''").groupBy("lang", "entry").count()
    counts = stored(counts, "language_words")
    ends = F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.char_length("entry"))))
    grams = counts.withColumn("n", ends).select(
        "lang",
        "count",
        F.explode(
            F.array(
                F.concat(F.lit("<"), F.expr("left(entry, n)")),
                F.concat(F.expr("right(entry, n)"), F.lit(">")),
            )
        ).alias("entry"),
    )
    grams = grams.groupBy("lang", "entry").agg(F.sum("count").alias("count"))

    def most_frequent(table: DataFrame, n: int) -> tuple[dict[str, int], np.ndarray]:
        totals = Counter({r.lang: r.n for r in table.groupBy("lang").agg(F.sum("count").alias("n")).collect()})
        by_lang = F.map_from_entries(F.collect_list(F.struct("lang", "count"))).alias("by_lang")
        top = table.groupBy("entry").agg(F.sum("count").alias("n"), by_lang).orderBy(F.desc("n"), "entry").limit(n)
        entries = {r.entry: r.by_lang for r in top.collect()}
        return {e: k for k, e in enumerate(entries)}, _log_frequencies(entries, languages, totals)

    word_rows, word_weights = most_frequent(counts, max_words)
    gram_rows, gram_weights = most_frequent(grams, max_grams)
    prior = np.log(np.array([shares[x] for x in languages]) / sum(shares.values()))
    return LanguageModel(
        languages,
        prior,
        word_rows,
        {g: k + len(word_rows) for g, k in gram_rows.items()},
        np.concatenate([word_weights, gram_weights]),
    )


def detect_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole text alone.

    A null text, or one without letters, is ``und`` with score 0, as is every text under a model
    that has learned no language. Columns of these names are replaced; all others are kept.
    """
    # Plain values travel in the broadcast: executors need no installed copy of this package.
    shared = docs.sparkSession.sparkContext.broadcast([getattr(model, f.name) for f in fields(model)])
    docs = docs.drop("lang_pred", "score")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        for b in batches:
            found = [model.predict(t) for t in b.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                [*b.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(run, schema)
