"""Landing folders of CSV files kept in step with tables."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerlake.operators import ledger
from tickerlake.sources.catalog import point_table
from tickerlake.workspace import run_folder

# Header CSV with quoted newlines and doubled quotes. A quoted empty field reads as an empty
# string and only an unquoted empty field as null (the null marker below never occurs in text).
CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "escape": '"', "pathGlobFilter": "*.csv", "nullValue": "\u0000",
}


def infer_csv_schema(spark: SparkSession, folder: str, schema_file: str | None = None) -> T.StructType:
    """Column types inferred once from the files present now, and kept in ``schema_file`` so that
    every later run of the stream reads with the same schema."""
    if schema_file is not None:
        try:
            text = "".join(r[0] for r in spark.read.text(schema_file).collect())
            return T.StructType.fromJson(json.loads(text))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
    inferred = (
        spark.read.options(**CSV_OPTIONS).option("inferSchema", "true")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(folder).schema
    )
    if schema_file is not None:
        spark.createDataFrame([(inferred.json(),)], "v string").coalesce(1).write.text(schema_file)
    return inferred


def stream_csv_scan(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """New ``*.csv`` files of ``folder`` as a stream; other files are ignored."""
    schema = schema or infer_csv_schema(spark, folder)
    return spark.readStream.options(**CSV_OPTIONS).schema(schema).csv(folder)


def stream_folder_sync(stream: DataFrame, table_path: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Append each new file's records to the Parquet table at ``table_path``.

    With ``every`` unset the run processes what has landed and stops (on demand); otherwise it
    triggers on that interval. The file sink's log and the checkpoint make each file land once.
    """
    writer = stream.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


def stream_pnl_gold(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep the gold revenue table current as ledger files arrive.

    Silver parsing and the rule are stateless; the per (segment, period) sum is the stream's state,
    so each micro-batch emits the complete, small gold table. It is written as a new version to which
    ``table`` is then pointed, so readers always find a whole table.
    """
    spark = stream.sparkSession
    silver, _ = ledger.pnl_silver(stream)
    gold = ledger.pnl_gold(silver)

    def replace(batch: DataFrame, _epoch: int) -> None:
        path = run_folder(spark, f"tables/{table}")
        batch.write.parquet(path)
        point_table(spark, table, path)

    return (
        gold.writeStream.outputMode("complete").foreachBatch(replace)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
