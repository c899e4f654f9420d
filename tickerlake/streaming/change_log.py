"""A replayable log of ledger changes, and gold totals that follow it.

The log has one row per change that took effect, with the line's state before it. Whatever is summed over
the ledger can follow the log: the old state leaves its group, the new one enters its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tickerlake.operators import ledger
from tickerlake.sources.catalog import write_version
from tickerlake.streaming.changes import CHANGE_COLUMNS

LOG_COLUMNS = [
    "batch_id", "Row_Id", "change_type", "changed_at", "Entity", "Business_Segment", "Region", "Period", "Revenue", "old_revenue",
]
_GROUP = ["segment", "Period", "currency"]
_WORDS = 1 << 19  # of 64 bits each: selective up to several million lines, and some 10 MB in every executor


def _perhaps_named(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose Row_Id isn't in ``ids``, found without a shuffle.

    Every task gets a bitmap of the hashes of ``ids``. Rows whose hash meets another's stay, so an exact join follows."""
    hashed = F.xxhash64("Row_Id")
    word, bit = F.pmod(F.shiftright(hashed, 6), F.lit(_WORDS)), hashed.bitwiseAND(F.lit(63)).cast("int")
    named = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = ids.select(word.alias("_word"), named.alias("_bits")).groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    # A semi join, as Spark would move the exact join in front of another kind.
    return rows.join(F.broadcast(bitmap), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), "left_semi")


def effective_changes(changes: DataFrame, log: DataFrame, base: DataFrame) -> DataFrame:
    """The changes that take effect over ``base`` and the earlier ``log``: ``LOG_COLUMNS``, ``old_segment``
    and ``old_period``.

    A change takes effect unless the line has a later change already, in the log or in an earlier batch of
    ``changes``. Redelivered copies don't. Only lines that ``changes`` names are read from log and base.
    """
    new = changes.select(*CHANGE_COLUMNS).dropDuplicates(["Row_Id", "batch_id"])
    ids = new.select("Row_Id").distinct()
    state = F.struct(
        "changed_at", "batch_id", F.col("Business_Segment").alias("segment"), F.col("Period").alias("period"), "Revenue"
    )
    logged = log.join(ids, "Row_Id", "left_semi").select("Row_Id", state.alias("held"))
    lines = ledger.ledger_amounts(_perhaps_named(base, ids).join(ids, "Row_Id", "left_semi"))
    # Base lines have no time, which is lower than any.
    lines = lines.withColumns({c: F.lit(None).cast(new.schema[c].dataType) for c in ("changed_at", "batch_id")})
    held = logged.unionByName(lines.select("Row_Id", state.alias("held"))).groupBy("Row_Id").agg(F.max("held").alias("held"))

    earlier = Window.partitionBy("Row_Id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = new.join(held, "Row_Id", "left").withColumn("old", F.greatest("held", F.max(state).over(earlier)))
    later = (F.col("changed_at") > F.col("old.changed_at")) | (
        (F.col("changed_at") == F.col("old.changed_at")) & (F.col("batch_id") > F.col("old.batch_id"))
    )
    kind = F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change_type")
    return rows.where(F.col("old.changed_at").isNull() | later).select(
        "*", kind, F.col("old.Revenue").alias("old_revenue"),
        F.col("old.segment").alias("old_segment"), F.col("old.period").alias("old_period"),
    ).select(*LOG_COLUMNS, "old_segment", "old_period")


def read_change_log(spark: SparkSession, path: str, run: int | None = None) -> DataFrame:
    """The log at ``path`` with ``run``, the micro-batch of each row, or only the rows of one. Rows written
    twice, because a micro-batch failed and ran again, count once."""
    log = spark.read.parquet(path)
    return (log if run is None else log.where(F.col("run") == run)).dropDuplicates(["Row_Id", "batch_id"])


def stream_change_log(
    stream: DataFrame, base: DataFrame, path: str, checkpoint: str, follow: Callable[[DataFrame, int], None] | None = None
) -> StreamingQuery:
    """Append every change of the feed that takes effect to the log at ``path``, one micro-batch after another.

    The log only grows, so other streams can read its folder. ``base`` is the ledger before the feed.
    ``follow(rows, run)`` is called with each micro-batch's rows of the log once they are stored; like
    the log, what it stores must bear being written again.
    """
    spark = stream.sparkSession
    own = {"change_type", "old_revenue", "old_segment", "old_period"}
    text = T.StringType()
    fields = [T.StructField(c, text if c in own else stream.schema[c].dataType) for c in (*LOG_COLUMNS, "old_segment", "old_period")]
    empty = spark.createDataFrame([], T.StructType([*fields, T.StructField("run", T.LongType())]))
    empty.write.mode("append").parquet(path)  # so that the first micro-batch finds a log

    def land(batch: DataFrame, run: int) -> None:
        # Rows written twice do no harm here, as each line's newest state counts.
        rows = effective_changes(batch, spark.read.parquet(path).where(F.col("run") < run), base)
        rows.withColumn("run", F.lit(run).cast("long")).write.mode("append").parquet(path)
        if follow:
            follow(read_change_log(spark, path, run), run)

    return (
        stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def gold_changes(log: DataFrame) -> DataFrame:
    """What logged changes add to the gold totals and take from them, per group."""
    state = lambda times, segment, period, revenue: F.struct(
        F.lit(times).alias("times"), F.col(segment).alias("Business_Segment"), F.col(period).alias("Period"),
        F.col(revenue).alias("Revenue"),
    )
    states = F.array(state(1, "Business_Segment", "Period", "Revenue"), state(-1, "old_segment", "old_period", "old_revenue"))
    # An insert has no old state; its amount is null, as is any that can't be read, and doesn't count.
    return ledger.gold_totals(log.select(F.inline(states)), times="times")


def stream_clean_gold(stream: DataFrame, base: DataFrame, table: str, folder: str) -> StreamingQuery:
    """Keep the cleaned gold totals in ``table`` equal to ``ledger.pnl_clean_gold`` over the changed ledger.

    ``folder`` keeps the stream's checkpoint, its change log and what each micro-batch changed in the totals. The gold
    table is the sum of the latter, a few rows per micro-batch, so neither ledger nor log is summed again. It is
    written as a new version each time; a micro-batch that runs again replaces nothing and counts once.
    """
    spark = stream.sparkSession
    steps = f"{folder}/gold_changes"

    def follow(rows: DataFrame, run: int) -> None:
        gold_changes(rows).withColumn("run", F.lit(run).cast("long")).write.mode("append").parquet(steps)
        total = spark.read.parquet(steps).distinct().groupBy(*_GROUP).agg(
            F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"), F.sum("lines").alias("lines")
        )
        write_version(total.where("lines > 0"), table)

    if not spark.catalog.tableExists(table):
        first = ledger.pnl_clean_gold(base).withColumn("run", F.lit(-1).cast("long"))
        first.write.mode("append").parquet(steps)
        write_version(spark.read.parquet(steps).where("run = -1").distinct().drop("run"), table)
    return stream_change_log(stream, base, f"{folder}/log", f"{folder}/checkpoint", follow)


_ORDER = "PARTITION BY c.Row_Id ORDER BY c.batch_id"

LEDGER_CHANGE_LOG_SQL = f"""
WITH l AS ({ledger.LEDGER_LINES_SQL.format(source="pnl_raw")}),
c AS (SELECT DISTINCT Row_Id, Entity, Business_Segment, Region, Period, Revenue, changed_at, batch_id FROM pnl_changes),
e AS (SELECT c.*, max(changed_at) OVER ({_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
             row_number() OVER ({_ORDER}) AS n FROM c)
SELECT c.batch_id, c.Row_Id, CASE WHEN l.Row_Id IS NULL AND c.n = 1 THEN 'insert' ELSE 'update' END AS change_type,
       c.changed_at, c.Entity, c.Business_Segment, c.Region, c.Period, c.Revenue,
       CASE WHEN row_number() OVER ({_ORDER}) = 1 THEN l.Revenue ELSE lag(c.Revenue) OVER ({_ORDER}) END AS old_revenue
FROM e c LEFT JOIN l ON l.Row_Id = c.Row_Id WHERE c.before IS NULL OR c.changed_at >= c.before
"""
