"""File readers and streams on small files written here (all contents made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import SMALL
from tickerlake.operators.ledger import LEDGER_COLUMNS
from tickerlake.sources import files, incremental
from tickerlake.streaming import changes, folders


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_manifest_reads_names_and_sizes(spark, tmp_path):
    _write(str(tmp_path / "a.txt"), b"x" * 1075)
    _write(str(tmp_path / "sub" / "b.txt"), b"y" * 3)
    got = {r.file_name: (r.size_bytes, r.size_kb) for r in files.file_manifest(spark, str(tmp_path)).collect()}
    assert got == {"a.txt": (1075, 1.0), "b.txt": (3, 0.0)}


def test_text_ingest_cuts_at_byte_cap(spark, tmp_path):
    _write(str(tmp_path / "doc.txt"), "ab cd€".encode("utf-8"))
    r = files.text_ingest(spark, str(tmp_path), max_bytes=6).first()
    assert r.content == "ab cd�" and r.word_count == 2 and r.char_count == 6


def test_document_parse_pages_and_errors(spark):
    rows = [("good.pdf", "page one\n\fpage two".encode()), ("bad.pdf", b"\xff" + "x".encode())]
    df = spark.createDataFrame(rows, "path string, content binary")
    for decoder in (None, files.strict_utf8_pages):
        got = sorted(tuple(r) for r in files.document_parse(df, decoder).collect())
        assert got[0][:3] == ("bad.pdf", None, None) and got[0][3]
        assert got[1:] == [("good.pdf", 1, "page one\n", None), ("good.pdf", 2, "page two", None)]


def test_csv_quarantine_splits_bad_records(spark, tmp_path):
    text = 'a,b,c\n1,"x, ""quoted""\nline",3\n1,2,3,4\n5,6\n7,,""\n'
    _write(str(tmp_path / "f.csv"), text.encode())
    got = sorted((r.status, r.a, r.b, r.c, r.raw_record) for r in files.csv_quarantine(spark, str(tmp_path), ["a", "b", "c"]).collect())
    assert got == [
        ("bad", None, None, None, "1,2,3,4"), ("bad", None, None, None, "5,6"),
        ("good", "1", 'x, "quoted"\nline', "3", None), ("good", "7", None, "", None),
    ]


def test_history_union_skips_empty_and_corrupt(spark, tmp_path):
    schema = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("Close", T.DoubleType())])
    spark.createDataFrame([("A", 1.0), ("A", 1.0)], schema).write.parquet(str(tmp_path / "A"))
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "E"))
    _write(str(tmp_path / "C" / "part-0.parquet"), b"not parquet")
    rows, skipped = files.history_union(spark, {"A": str(tmp_path / "A"), "E": str(tmp_path / "E"), "C": str(tmp_path / "C")}, schema)
    assert rows.count() == 2
    reasons = {r.ticker: r.reason for r in skipped.collect()}
    assert reasons["E"] == "empty" and reasons["C"].startswith("unreadable")


def test_history_union_reports_one_corrupt_file_and_a_missing_path(spark, tmp_path):
    schema = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("Close", T.DoubleType())])
    spark.createDataFrame([("A", 1.0)], schema).write.parquet(str(tmp_path / "A"))
    _write(str(tmp_path / "A" / "part-9.parquet"), b"not parquet")
    rows, skipped = files.history_union(spark, {"A": str(tmp_path / "A"), "M": str(tmp_path / "gone")}, schema)
    assert rows.count() == 1
    found = {r.ticker: (r.path, r.reason) for r in skipped.collect()}
    assert found["A"][0].endswith("part-9.parquet") and found["A"][1].startswith("unreadable")
    assert found["M"][1].startswith("missing")


def test_upsert_replaces_older_repeats_of_a_line(spark):
    from tickerlake.operators import ledger
    from tickerlake.plans import ledger_jobs
    from tickerlake.sources.keyed import write_keyed

    changes = spark.read.parquet(os.path.join(SMALL, "pnl_changes.parquet")).limit(1)
    newest = ledger.changes_as_lines(ledger.dedup_latest(changes)).select(*ledger.LEDGER_COLUMNS)
    older = newest.withColumn("Revenue", F.lit("1"))
    write_keyed(newest.union(older), "upsert_test.ledger", "Row_Id")
    table, changed = ledger_jobs.upsert_ledger_table(spark, "upsert_test.ledger", changes)
    assert changed == 0 and table.count() == 1 and table.exceptAll(newest).count() == 0
    assert ledger_jobs.upsert_ledger_table(spark, "upsert_test.ledger", changes)[1] is None


def test_update_rewrites_only_touched_buckets(spark):
    from tickerlake.sources.keyed import replace_keys, write_keyed

    files = lambda: {b: f for b, f in spark.table("keyed_test.t").select("bucket", F.input_file_name()).distinct().collect()}
    rows = spark.createDataFrame([(n, "old") for n in range(40)] + [(7, "old"), (None, "old")], "k long, v string")
    write_keyed(rows, "keyed_test.t", "k", n_buckets=16)
    before = files()
    new = spark.createDataFrame([(7, "new"), (None, "old"), (99, "new"), (99, "new")], "k long, v string")
    assert replace_keys(new, "keyed_test.t", "k") == 3
    spark.catalog.refreshTable("keyed_test.t")
    after = files()
    assert 1 <= sum(before.get(b) != f for b, f in after.items()) <= 3
    found = sorted(map(str, spark.table("keyed_test.t").drop("bucket").collect()))
    kept = [(n, "old") for n in range(40) if n != 7]
    assert found == sorted(map(str, spark.createDataFrame([*kept, *map(tuple, new.collect())], "k long, v string").collect()))
    everything = spark.table("keyed_test.t").select("k").distinct()
    assert replace_keys(new.limit(0), "keyed_test.t", "k", everything) == 0 and spark.table("keyed_test.t").count() == 0


def test_finance_refresh_reports_changes(spark):
    """Two nightly runs, a repeated one and one over unchanged input, against tables built afresh."""
    from tickerlake.operators import filings, ledger
    from tickerlake.plans.ledger_jobs import refresh_finance_data

    export, changes, docs = (spark.read.parquet(os.path.join(SMALL, f"{t}.parquet")) for t in ("pnl_raw", "pnl_changes", "filing_docs"))
    states = [(changes.where("changed_at < '2025-01-01'"), docs.where("received_at < '2025-01-01'")), (changes, docs), (changes, docs)]
    before, wanted = {}, []
    for run, (seen, texts) in enumerate(states, 1):
        book = ledger.ledger_upsert(export, seen)
        now = {"ledger": book, "gold": ledger.pnl_clean_gold(book), "filings": filings.field_extract(texts)}
        for name, df in now.items():
            wanted.append((run, name, df.count(), df.exceptAll(before[name]).count() if before else df.count()))
        before = now
        report = refresh_finance_data(spark, export, seen, texts, run, "refresh_test_data")
    assert sorted(map(tuple, report.collect())) == sorted(wanted)
    assert all(changed == 0 for run, _, _, changed in wanted if run == 3)
    again = refresh_finance_data(spark, export, changes, docs, 3, "refresh_test_data")
    assert sorted(map(tuple, again.collect())) == sorted(wanted)


def test_reverted_document_is_extracted_again(spark):
    from tickerlake.sources import incremental

    docs = spark.read.parquet(os.path.join(SMALL, "filing_docs.parquet")).limit(1)
    edited = docs.withColumn("text", F.concat("text", F.lit("\nTotal assets: 1.0")))
    first, _ = incremental.refresh_extracted(spark, docs, "revert_test.extracted")
    before = first.collect()
    incremental.refresh_extracted(spark, edited, "revert_test.extracted")
    again, n = incremental.refresh_extracted(spark, docs, "revert_test.extracted")
    assert n == 1 and again.collect() == before
    assert incremental.refresh_extracted(spark, docs, "revert_test.extracted")[1] == 0


def test_refresh_extracts_only_new_and_changed(spark):
    schema = "doc_id long, ticker string, doc_type string, period string, text string"
    run1 = spark.createDataFrame([(1, "A", "10-K", "2024-Q4", "Net income: 5"), (2, "B", "10-K", "2024-Q4", "Net income: 6")], schema)
    table, n1 = incremental.refresh_extracted(spark, run1, "refresh_test.extracted")
    run2 = spark.createDataFrame(
        [(1, "A", "10-K", "2024-Q4", "Net income: 5"), (2, "B", "10-K", "2024-Q4", "Net income: 7"),
         (3, "C", "10-K", "2024-Q4", "Net income: 8")], schema)
    table, n2 = incremental.refresh_extracted(spark, run2, "refresh_test.extracted")
    assert (n1, n2) == (2, 2)
    assert sorted((r.doc_id, r.net_income) for r in table.collect()) == [(1, 5.0), (2, 7.0), (3, 8.0)]


def _ledger_csv(rows):
    head = ",".join(LEDGER_COLUMNS) + "\n"
    return (head + "".join(",".join(r) + "\n" for r in rows)).encode()


def test_folder_sync_lands_each_file_once(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    row = lambda i: [str(i), "E1", "CP", "EMEA", "2024-Q1", '"1,000"', "2024-01-02 03:04:05", '"note, with comma"']
    _write(f"{landing}/w1.csv", _ledger_csv([row(1), row(2)]))
    _write(f"{landing}/notes.txt", b"ignored")
    for wave in range(2):
        if wave == 1:
            _write(f"{landing}/w2.csv", _ledger_csv([row(3)]))
        schema = folders.infer_csv_schema(spark, landing, f"{state}/schema")
        folders.stream_folder_sync(folders.stream_csv_scan(spark, landing, schema), f"{state}/t", f"{state}/ck").awaitTermination()
    out = spark.read.parquet(f"{state}/t")
    assert sorted(r.Row_Id for r in out.collect()) == [1, 2, 3]
    assert dict(out.dtypes)["Updated_At"] == "timestamp"


def test_messages_decode_and_set_aside(spark):
    schema = T.StructType([T.StructField("Revenue", T.StringType()), T.StructField("batch_id", T.LongType())])
    rows = [(b"1", '{"Revenue": "1,000 €", "batch_id": 3}'.encode(), dt.datetime(2024, 1, 1)),
            (b"2", b"{oops", dt.datetime(2024, 1, 1)), (b"3", None, dt.datetime(2024, 1, 1))]
    msgs = spark.createDataFrame(rows, "key binary, value binary, timestamp timestamp")
    good, bad = changes.decode_messages(msgs, schema)
    assert [tuple(r) for r in good.select("Row_Id", "Revenue", "batch_id").collect()] == [("1", "1,000 €", 3)]
    assert sorted(r.key for r in bad.collect()) == [b"2", b"3"]


def test_history_union_with_every_input_skipped(spark, tmp_path):
    schema = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("Close", T.DoubleType())])
    _write(str(tmp_path / "C" / "part-0.parquet"), b"not parquet")
    rows, skipped = files.history_union(spark, {"C": str(tmp_path / "C")}, schema)
    assert rows.count() == 0 and rows.schema == schema
    assert [r.ticker for r in skipped.collect()] == ["C"]
    rows, skipped = files.history_union(spark, {}, schema)
    assert rows.count() == 0 and skipped.count() == 0


def test_landing_with_quarantine_writes_three_tables(spark, tmp_path):
    _write(str(tmp_path / "in" / "f.csv"), b"a,b\n1,2\n3\n4,5\n")
    split = files.land_with_quarantine(spark, str(tmp_path / "in"), ["a", "b"], "landing_test", "t", str(tmp_path / "st"))
    assert split.count() == 3
    assert sorted(tuple(r) for r in spark.table("landing_test.t").collect()) == [("1", "2"), ("4", "5")]
    assert [r.raw_record for r in spark.table("landing_test.t_quarantine").collect()] == ["3"]
    assert {r.status: r["count"] for r in spark.table("landing_test.t_counts").collect()} == {"good": 2, "bad": 1}


def test_messages_land_once_with_undecodable_ones_aside(spark, tmp_path):
    schema = T.StructType([T.StructField("Revenue", T.StringType())])
    rows = [(b"1", b'{"Revenue": "5"}', dt.datetime(2024, 1, 1)), (b"2", b"{oops", dt.datetime(2024, 1, 1))]
    messages = spark.createDataFrame(rows, "key binary, value binary, timestamp timestamp")
    messages.write.parquet(str(tmp_path / "bus"))
    stream = spark.readStream.schema(messages.schema).parquet(str(tmp_path / "bus"))
    for _ in range(2):
        changes.stream_message_land(stream, schema, str(tmp_path / "t"), str(tmp_path / "ck")).awaitTermination()
    landed = {r.status: (r.Row_Id, r.Revenue, r.value) for r in spark.read.parquet(str(tmp_path / "t")).collect()}
    assert landed == {"good": ("1", "5", None), "bad": (None, None, b"{oops")}


@pytest.mark.parametrize("stray", [False, True])
def test_long_csv_files_are_read_in_splits(spark, tmp_path, monkeypatch, stray):
    """Made-up comments hold line ends, quotes and commas; a stray quote makes the file one for a single task."""
    comments = ["plain", 'two\nlines, "quoted"', "\n\n", '"', "", " é ", 'a\n"\n"b', "x\r\ny", None]
    rows = spark.range(3000).select(
        F.col("id").cast("string").alias("a"),
        F.element_at(F.array(*map(F.lit, comments)), (F.col("id") % len(comments) + 1).cast("int")).alias("b"),
        F.lit("end").alias("c"),
    )
    rows.coalesce(1).write.option("header", "true").option("escape", '"').csv(str(tmp_path / "rows"))
    if stray:
        (tmp_path / "rows" / "more.csv").write_text('a,b,c\n1,5" pipe,x\n2,"y\nz",w\n')
    expected = sorted(map(str, files.csv_raw_scan(spark, str(tmp_path / "rows")).collect()))
    monkeypatch.setattr(files, "LONG_FILE", 1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = files.csv_long_scan(spark, str(tmp_path / "rows"))
        assert sorted(map(str, found.collect())) == expected
        assert any(f.endswith(".csv") for f in found.inputFiles()) == stray
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
