"""Mix sources to target weights by repeating each document a Poisson-distributed number of times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import stored

# exp(-rate), where the inversion starts, must stay above zero; higher rates are drawn in equal parts.
PART_RATE = 500.0


def source_rates(
    docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.5, size: float = 1.0
) -> DataFrame:
    """Mean repetitions ``rate`` per ``source`` that give each source its share of all characters.

    ``docs`` has ``source`` and ``chars``. ``weights`` names the target shares; they are scaled to a
    sum of one, and unnamed sources get none. Without weights, a source's share follows its own
    characters to the power ``smoothing``: 1 keeps the corpus as it is, 0 makes all sources equal.
    The mix has ``size`` times the characters of ``docs`` on average.
    """
    totals = docs.groupBy("source").agg(F.sum("chars").cast("double").alias("chars"))
    if weights is None:
        totals = totals.withColumn("weight", F.pow("chars", F.lit(float(smoothing))))
    else:
        pairs = [F.lit(x) for k, v in weights.items() for x in (k, float(v))]
        named = F.create_map(*pairs)[F.col("source")] if pairs else F.lit(0.0)
        totals = totals.withColumn("weight", F.coalesce(named, F.lit(0.0)))
    totals = stored(totals, "source_totals")
    every = totals.where("chars > 0").agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weights"))
    every = every.first()
    rate = F.lit(size * (every.all_chars or 0.0)) * F.col("weight") / F.lit(every.all_weights or 1.0) / F.col("chars")
    rate = F.when(F.col("chars") > 0, rate).otherwise(0.0)
    return totals.select("source", rate.alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... repetitions, up to 12 deviations past the mean."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))

    def add(acc: Column, k: Column) -> Column:
        p = acc["p"] * rate / k
        return F.struct(p.alias("p"), F.array_append(acc["sums"], F.element_at(acc["sums"], -1) + p).alias("sums"))

    return F.reduce(F.sequence(F.lit(1), last), start, add, lambda acc: acc["sums"])


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    smoothing: float = 0.5,
    size: float = 1.0,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares, in a random order.

    A document's id and ``seed`` give a fixed uniform number; the number of copies is the value at
    which the Poisson distribution of its source's mean repetition reaches it. A high mean is a sum of
    Poisson numbers, each with its own uniform number. So a rerun gives the same copies, and each document is decided alone, however many rows its source has.

    Returns the rows of ``docs`` with a ``copy`` number from 1 (replacing a column of that name),
    in an order shuffled over all partitions. A null source is a source of its own. Empty and null
    texts count as one character. Repeated rows get equal counts, and rows without an id are told
    apart by their text.
    """
    chars = F.greatest(F.coalesce(F.char_length(F.col(text_col)), F.lit(1)), F.lit(1))
    rates = source_rates(docs.select(F.col(source_col).alias("source"), chars.alias("chars")), weights, smoothing, size)
    parts = F.greatest(F.ceil(F.col("rate") / PART_RATE), F.lit(1)).cast("int")
    steps = rates.select(F.col("source").alias("_source"), parts.alias("_parts"), (F.col("rate") / parts).alias("_rate"))
    steps = stored(steps.select("_source", "_parts", poisson_steps(F.col("_rate")).alias("_steps")), "rates")
    missing = F.col(id_col).isNull()
    number = F.when(missing, F.xxhash64(F.lit(seed), text_col)).otherwise(F.xxhash64(F.lit(seed), F.col(id_col)))
    kept = [c for c in docs.columns if c != "copy"]

    def drawn(number: Column) -> Column:
        uniform = (F.shiftrightunsigned(number, 11).cast("double") + 0.5) / float(1 << 53)
        return F.size(F.filter("_steps", lambda p: p < uniform))

    more = F.reduce(F.sequence(F.lit(2), F.col("_parts")), F.lit(0), lambda n, part: n + drawn(F.xxhash64(number, part)))
    copies = drawn(number) + F.when(F.col("_parts") > 1, more).otherwise(0)
    return (
        docs.select(*kept)
        .join(steps, F.col(source_col).eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .select(*kept, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
        .withColumn("_place", F.xxhash64(F.lit(seed + 1), number, F.col("copy")))
        .repartition("_place")
        .sortWithinPartitions("_place")
        .drop("_place")
    )
