"""Landed files: listings, binary documents, text documents, CSV exports and per-ticker datasets.

Every reader is a Spark file source, so file bytes are read by the executors that hold the splits;
nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions import text as textf
from tickerlake.workspace import run_folder


def file_manifest(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Name and size of every landed file, from the file listing only (contents are not read:
    the binary source skips the content column when it is not selected)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(path)
    return files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.round(F.col("length") / 1024.0, 1).alias("size_kb"),
    )


def binary_scan(spark: SparkSession, path: str, glob: str = "*.pdf") -> DataFrame:
    """Matching files at any depth as bytes with path, modification time, length and base name."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(path)
    )
    return files.select(
        "path", F.col("modificationTime").alias("modification_time"), F.col("length").cast("bigint").alias("length"),
        "content", F.col("_metadata.file_name").alias("file_name"),
    )


def text_ingest(spark: SparkSession, path: str, max_bytes: int = 1_000_000, glob: str | None = None) -> DataFrame:
    """One row per text file: base name, content cut at ``max_bytes`` bytes and decoded as UTF-8
    (a sequence split by the cut or invalid becomes U+FFFD), word and character counts, load time."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    content = F.make_valid_utf8(F.substring("content", 1, max_bytes).cast("string"))
    docs = files.select(F.col("_metadata.file_name").alias("filename"), content.alias("content"))
    return docs.select(
        "filename", "content", textf.word_count("content").alias("word_count"),
        textf.char_count("content").alias("char_count"), F.current_timestamp().alias("ingested_at"),
    )


PAGE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])


def document_parse(
    files: DataFrame, decoder: Callable[[bytes], list[str]] | None = None
) -> DataFrame:
    """Document bytes (path, content) to page texts (path, page, text, error).

    The default decoder is strict UTF-8 with the form feed as page break, done with Spark
    expressions. Another format plugs in a ``decoder(bytes) -> pages`` run per Arrow batch; a file
    it cannot decode gives one row with the error instead of failing the job.
    """
    if decoder is None:
        raw = F.col("content").cast("string")
        valid = F.is_valid_utf8(raw)
        good = files.where(valid).select(
            "path", F.posexplode(F.split(raw, "\f", -1)).alias("_pos", "text")
        ).select("path", (F.col("_pos") + 1).cast("int").alias("page"), "text", F.lit(None).cast("string").alias("error"))
        bad = files.where(~valid).select(
            "path", F.lit(None).cast("int").alias("page"), F.lit(None).cast("string").alias("text"),
            F.lit("invalid UTF-8 byte sequence").alias("error"),
        )
        return good.unionByName(bad)

    def parse(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    pages = decoder(bytes(content))
                    out.extend((path, i + 1, p, None) for i, p in enumerate(pages))
                except Exception as e:  # one bad file is an error row, not a failed job
                    out.append((path, None, None, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(out, columns=["path", "page", "text", "error"]).astype({"page": "Int32"})

    return files.select("path", "content").mapInPandas(parse, PAGE_SCHEMA)


def strict_utf8_pages(data: bytes) -> list[str]:
    """Decoder for ``document_parse``: strict UTF-8, pages separated by form feeds."""
    return data.decode("utf-8", errors="strict").split("\f")


# Marker for null in CSV reads: only an unquoted empty field becomes null, a quoted empty field
# stays an empty string. The marker itself never occurs in ledger text.
NULL_MARKER = "\u0000"


def csv_raw_scan(spark: SparkSession, path: str, multiline: bool = True, schema: T.StructType | None = None) -> DataFrame:
    """Header CSV with every column a string (no inference), quoted newlines, '""' as the escaped
    quote. ``multiline=False`` lets Spark split large files across tasks."""
    reader = (
        spark.read.option("header", "true").option("multiLine", str(multiline).lower())
        .option("escape", '"').option("recursiveFileLookup", "true").option("mode", "PERMISSIVE")
        .option("nullValue", NULL_MARKER)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


# A longer CSV file is read by several tasks.
LONG_FILE = 128 * 2**20
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Text of every CSV record (``record``) but the header lines, read in splits though quoted fields may span lines.

    A line is inside a quoted field if an odd number of quotes stands before it in its file. These are counted per
    split first, so that each split knows how it begins. Only records that span lines are put together by a shuffle.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value",
        ((F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2).alias("odd"),
    )
    splits = lines.groupBy("file", "block").agg(F.sum("odd").alias("n"), F.min("line").alias("first"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.when(F.row_number().over(Window.partitionBy("file").orderBy("block")) == 1, F.col("first")).alias("header"),
    )
    so_far = F.sum("odd").over(Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.withColumn("quotes", so_far).join(F.broadcast(splits), ["file", "block"])
    lines = lines.withColumn("quotes", F.col("quotes") + F.col("before")).where(~F.col("line").eqNullSafe(F.col("header")))
    is_whole = (F.col("odd") == 0) & (F.col("quotes") % 2 == 0)
    # The first line of a record that spans lines makes the count odd, its last line makes it even again.
    spanning = lines.where(~is_whole).groupBy("file", F.col("quotes") - (F.col("quotes") + 1) % 2)
    parts = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    joined = spanning.agg(F.array_join(F.transform(parts, lambda x: x["value"]), "\n").alias("record"))
    return lines.where(is_whole & (F.col("value") != "")).select(F.col("value").alias("record")).union(joined.select("record"))


def csv_long_scan(spark: SparkSession, path: str) -> DataFrame:
    """Rows of ``csv_raw_scan``, read by several tasks where a file is long.

    Stray quotes or other line ends leave open where a record starts; such files are read by one task each.
    """
    whole = csv_raw_scan(spark, path)
    longest = file_manifest(spark, path).agg(F.max("size_bytes")).first()[0] or 0
    if longest <= LONG_FILE:
        return whole
    staging = run_folder(spark, "csv_records")
    csv_records(spark, path).write.parquet(staging)
    records = spark.read.parquet(staging)
    if not records.where(~F.col("record").rlike(_RECORD)).isEmpty():
        return whole
    options = {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "nullValue": NULL_MARKER}
    return records.select(F.from_csv("record", whole.schema.toDDL(), options).alias("r")).select("r.*")


def csv_quarantine(spark: SparkSession, path: str, columns: list[str], multiline: bool = True) -> DataFrame:
    """Every CSV record with ``status`` 'good' (exactly ``len(columns)`` fields) or 'bad'; good
    records carry their fields, bad ones only ``raw_record``, the record as written in the file."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns] + [T.StructField("_corrupt_record", T.StringType())])
    raw = (
        spark.read.option("header", "true").option("multiLine", str(multiline).lower()).option("escape", '"')
        .option("recursiveFileLookup", "true").option("mode", "PERMISSIVE").option("nullValue", NULL_MARKER)
        .option("columnNameOfCorruptRecord", "_corrupt_record").schema(schema).csv(path)
    )
    bad = F.col("_corrupt_record").isNotNull()
    record = F.regexp_replace(F.col("_corrupt_record"), r"\r?\n\z", "")
    return raw.select(
        F.when(bad, F.lit("bad")).otherwise(F.lit("good")).alias("status"),
        *[F.when(~bad, F.col(c)).alias(c) for c in columns],
        F.when(bad, record).alias("raw_record"),
    )


def _rows_per_file(rows: DataFrame, *values: Column) -> dict[str, int]:
    counted = rows.select(F.input_file_name().alias("file"), *values).groupBy("file")
    counted = counted.agg(F.count("*").alias("n"), *[F.max(v) for v in ("read",) if values])
    return {r.file: r.n for r in counted.collect()}


def history_union(
    spark: SparkSession, sources: dict[str, str], schema: T.StructType, key: str = "ticker"
) -> tuple[DataFrame, DataFrame]:
    """Stack per-ticker datasets in one multi-path scan, keeping duplicates.

    Missing paths and corrupt files don't fail the job. Returns (rows, skipped): ``skipped`` has a
    row with the reason for every input that is missing or empty and for every file that can't be
    read in full, also where other files of the same input are good. The file list and one count
    per file come to the driver, never rows.
    """
    scans, skipped = {}, []
    for name, path in sources.items():
        try:
            scans[name] = spark.read.schema(schema).parquet(path).inputFiles()
        except AnalysisException as e:
            skipped.append((name, path, f"missing: {e.getCondition()}"))
    paths = [sources[name] for name in scans]
    rows = (
        spark.read.schema(schema).option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
        .parquet(*paths)
        if paths else spark.createDataFrame([], schema)
    )
    if paths:
        stated = _rows_per_file(rows)  # from the files' footers
        read = _rows_per_file(rows, F.xxhash64(*rows.columns).alias("read"))  # from their contents
        for name, files in scans.items():
            for file in files:
                if read.get(file, 0) < stated.get(file, 0):
                    skipped.append((name, file, f"unreadable: {read.get(file, 0)} of {stated[file]} rows read"))
                elif file not in stated:
                    try:
                        spark.read.schema(schema).parquet(file).count()
                    except Exception as e:  # reported, not fatal
                        skipped.append((name, file, f"unreadable: {type(e).__name__}: {str(e).splitlines()[0]}"))
            if not any(read.get(file) for file in files) and not any(s[0] == name for s in skipped):
                skipped.append((name, sources[name], "empty"))
    report = spark.createDataFrame(skipped, f"{key} string, path string, reason string")
    return rows, report


def csv_batch_ingest(spark: SparkSession, sources: dict[str, str], database: str) -> DataFrame:
    """Land each CSV export into its own all-string table in ``database``, replacing rows and
    schema, and report (table_name, rows) counted from the stored tables."""
    from tickerlake.sources.catalog import table_overwrite

    out = []
    for table, path in sources.items():
        stored = table_overwrite(csv_long_scan(spark, path), f"{database}.{table}", f"CSV export landed from {path}")
        out.append((table, stored.count()))
    return spark.createDataFrame(out, "table_name string, rows bigint")


def csv_export(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a view as CSV with a header and no index column, quoting where needed with doubled
    quotes. ``single_file`` keeps the view's row order in one file (for bounded, user-facing views);
    otherwise each ordered partition becomes one file."""
    out = df.coalesce(1) if single_file else df
    out.write.option("header", "true").option("escape", '"').csv(path)


def land_with_quarantine(
    spark: SparkSession, path: str, columns: list[str], database: str, table: str, staging: str
) -> DataFrame:
    """Land a CSV folder: good records to ``database.table``, malformed ones with their raw text
    to ``database.table_quarantine``, and the count of each status to ``database.table_counts``.

    The file is parsed once into ``staging`` (split by status), and the three tables are written
    from that stored split. Returns the split (status, fields, raw_record).
    """
    from tickerlake.sources.catalog import table_overwrite

    csv_quarantine(spark, path, columns).write.partitionBy("status").parquet(staging)
    split = spark.read.parquet(staging).select("status", *columns, "raw_record")
    good = split.where(F.col("status") == "good").select(*columns)
    bad = split.where(F.col("status") == "bad").select("raw_record")
    table_overwrite(good, f"{database}.{table}", "Well-formed records of the landed CSV files")
    table_overwrite(bad, f"{database}.{table}_quarantine", "Malformed CSV records kept for review")
    table_overwrite(split.groupBy("status").count(), f"{database}.{table}_counts", "Records per status")
    return split


def land_binary(spark: SparkSession, path: str, table: str, glob: str = "*.pdf",
                description: str = "Landed document files as bytes with file metadata") -> DataFrame:
    """Store matching files at any depth as a binary table with a description; returns the table."""
    from tickerlake.sources.catalog import table_overwrite

    return table_overwrite(binary_scan(spark, path, glob), table, description)


def ingest_texts(spark: SparkSession, path: str, table: str, max_bytes: int = 1_000_000) -> DataFrame:
    """Store landed text files as a document table (name, capped content, counts, load time)."""
    from tickerlake.sources.catalog import table_overwrite

    return table_overwrite(text_ingest(spark, path, max_bytes), table, "Landed text documents with counts")
