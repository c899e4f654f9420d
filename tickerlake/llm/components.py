"""Connected components of a link table, as alternating star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has the long columns ``a`` and ``b``; the result has ``node`` and ``root``. Each round
    points the larger neighbours of a node to its smallest one, then does the same among the smaller
    neighbours, until the links are stars around the roots. Minimums are combined before the
    shuffle, so a node with very many links costs no more than its links.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(links.distinct(), "links")
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (
            links.join(lowest, "a")
            .select(F.explode(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))).alias("x"))
            .select(F.col("x.b").alias("a"), F.col("x.low").alias("b"))
            .where("a <> b")
        )
        links = stored(links.distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
