"""Change feeds applied to the ledger table, and message-bus records landed as typed rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerlake.operators import ledger
from tickerlake.workspace import run_folder

CHANGE_COLUMNS = ["Row_Id", "Entity", "Business_Segment", "Region", "Period", "Revenue", "changed_at", "batch_id"]
_ORDERED = ["changed_at", "batch_id", "Entity", "Business_Segment", "Region", "Period", "Revenue"]

_BRIEF_NOTES = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.fileSource.log.cleanupDelay": "1s",
}
# A micro-batch that fails midway may leave rows behind, which do no harm in the change log.
_BRIEF_COMMIT = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2", "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@contextmanager
def brief_notes(spark: SparkSession) -> Iterator[None]:
    """For feeds of many small batches, where what Spark notes down for each micro-batch decides the time.

    Streams that start and end inside write their notes by plain renames, which start no shell commands on local
    disks, and drop old ones soon: Spark lists all that are left for every micro-batch. Settings that the session
    has already stay as they are."""
    added = [key for key in _BRIEF_NOTES if key not in spark.conf.getAll]
    for key in added:
        spark.conf.set(key, _BRIEF_NOTES[key])
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ledger_view_sql(base: str, log_path: str) -> str:
    """The current ledger: base lines without a change, plus the newest logged change of each
    changed line (greatest changed_at, then batch_id)."""
    cols = ", ".join(f"b.`{c}`" for c in ledger.LEDGER_COLUMNS)
    newest = (
        f"SELECT Row_Id, max(struct({', '.join(_ORDERED)})) AS c FROM parquet.`{log_path}` GROUP BY Row_Id"
    )
    return (
        f"WITH n AS ({newest}) "
        f"SELECT {cols} FROM {_quote(base)} b LEFT ANTI JOIN n ON b.Row_Id = n.Row_Id "
        f"UNION ALL SELECT Row_Id, c.Entity, c.Business_Segment, c.Region, c.Period, c.Revenue, "
        f"date_format(c.changed_at, 'yyyy-MM-dd HH:mm:ss') AS Updated_At, CAST(NULL AS STRING) AS Comment FROM n"
    )


def stream_change_feed(stream: DataFrame, base: str, view: str, log_path: str, checkpoint: str) -> StreamingQuery:
    """Apply a change-feed stream to the ledger per micro-batch, on demand (merge on read).

    Each micro-batch is appended to the change log under ``log_path``. The ledger ``view`` takes, per
    line, the greatest (changed_at, batch_id) over the whole log. So a late older change never wins
    whatever the arrival order, a batch that runs again after a failure changes nothing, and a
    micro-batch costs work in proportion to its own size. ``compact_log`` keeps the log short."""
    spark = stream.sparkSession
    spark.createDataFrame([], stream.select(*CHANGE_COLUMNS).schema).write.mode("append").parquet(log_path)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(view)} AS {ledger_view_sql(base, log_path)}")

    def land(batch: DataFrame, _epoch: int) -> None:
        # No shuffle here: redelivered copies are harmless because the view keeps the max per line.
        batch.select(*CHANGE_COLUMNS).write.mode("append").options(**_BRIEF_COMMIT).parquet(log_path)

    return (
        stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def compact_log(spark: SparkSession, base: str, view: str, log_path: str) -> str:
    """Start a new change log with only the newest change of each line, and point ``view`` at it.

    Run it between two runs of the stream and give the next run the returned folder, so that reads
    cost one row per changed line, however many changes came before. The old log stays as it is."""
    compacted = run_folder(spark, "change_log")
    ledger.dedup_latest(spark.read.parquet(log_path).select(*CHANGE_COLUMNS)).write.parquet(compacted)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(view)} AS {ledger_view_sql(base, compacted)}")
    return compacted


def _decoded(messages: DataFrame, value_schema: T.StructType) -> DataFrame:
    """Every message as one row: 'good' with typed fields, or 'bad' with its raw bytes."""
    text = F.col("value").cast("string")
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT"), F.lit(False))
    good, bad = F.col("status") == "good", F.col("status") == "bad"
    return messages.withColumn("status", F.when(is_object, "good").otherwise("bad")).select(
        F.when(good, F.col("key").cast("string")).alias("Row_Id"),
        F.from_json(F.when(good, text), value_schema).alias("v"),
        F.col("timestamp").alias("msg_timestamp"),
        "status",
        F.when(bad, F.col("key")).alias("key"),
        F.when(bad, F.col("value")).alias("value"),
    ).select("Row_Id", "v.*", "msg_timestamp", "status", "key", "value")


def decode_messages(messages: DataFrame, value_schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Message records (key, value, timestamp as bytes and time) to (decoded rows, undecodable).

    The key becomes ``Row_Id``; the value is UTF-8 JSON decoded with ``value_schema``. A null value
    or text that is not a JSON object goes to the undecodable side with its raw bytes.
    """
    rows = _decoded(messages, value_schema)
    bad = rows.where("status = 'bad'").select("key", "value", F.col("msg_timestamp").alias("timestamp"))
    return rows.where("status = 'good'").drop("status", "key", "value"), bad


def stream_message_land(stream: DataFrame, value_schema: T.StructType, path: str, checkpoint: str) -> StreamingQuery:
    """Land decoded messages and keep undecodable ones aside, once each across restarts.

    Both go through one file sink, whose log makes each micro-batch count once: decoded rows to the
    partition ``status=good`` of ``path``, the others with their raw bytes to ``status=bad``."""
    return (
        _decoded(stream, value_schema).writeStream.format("parquet").partitionBy("status").option("path", path)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
