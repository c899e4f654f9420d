"""Golden cases for parsing, cleaning and text operators, on rows built here (all made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickerlake.functions import numbers, text
from tickerlake.operators import facts, filings, ledger, market, transcripts


def _one_col(spark, values, schema="v string"):
    return spark.createDataFrame([(v,) for v in values], schema)


def test_revenue_parse_examples(spark):
    cases = {
        "1,347": 1347.0, "$1,347.50": 1347.5, "3.5M": 3500000.0, "$0.5M": 500000.0, "-1,347": -1347.0,
        "USD 1,347": None, "¥1,347": None, "€3.5M": None, "1,347.456 SGD": None, "n/a": None, "": None, None: None,
    }
    got = dict(_one_col(spark, list(cases)).select("v", numbers.revenue_amount("v").alias("a")).collect())
    assert got == cases


def test_money_parse_examples(spark):
    cases = {
        "1,347": (None, Decimal("1347.00")), "$1,347.5": ("USD", Decimal("1347.50")),
        "€3.5M": ("EUR", Decimal("3500000.00")), "1,347.456 SGD": ("SGD", Decimal("1347.46")),
        "USD 1,347": ("USD", Decimal("1347.00")), "¥1,347": ("JPY", Decimal("1347.00")),
        "n/a": (None, None), "": (None, None), None: (None, None), "-1,347": (None, Decimal("-1347.00")),
        "0.005": (None, Decimal("0.01")),
    }
    df = _one_col(spark, list(cases)).select("v", numbers.money_currency("v").alias("c"), numbers.money_amount("v").alias("a"))
    got = {r.v: (r.c, r.a) for r in df.collect()}
    assert got == cases


def test_segment_mapping_spellings(spark):
    cases = {
        "Prof-Svcs": "Professional Services", " prof-svcs": "Professional Services", "Prof‑Svcs": "Professional Services",
        "Prof Servces": "Professional Services", "PS": "Professional Services", "CP": "Cloud Platform",
        "Cloud-Platfrom": "Cloud Platform", "ＣＨＷ": "Compute Hardware", "Softwre and services": "Software & Services",
        "SW & Svcs": "Software & Services", "PX": None, "TBD": None, "Corporate / Other": None, "": None, None: None,
    }
    df = ledger.segment_mapping(_one_col(spark, list(cases), "Business_Segment string"))
    got = {r.Business_Segment: r.segment for r in df.collect()}
    assert got == cases


def test_word_and_char_counts(spark):
    df = _one_col(spark, ["", " a b ", "a\tb\nc", "naïve 日本"]).select(
        "v", text.word_count("v").alias("w"), text.char_count("v").alias("c")
    )
    got = {r.v: (r.w, r.c) for r in df.collect()}
    assert got == {"": (1, 0), " a b ": (4, 5), "a\tb\nc": (3, 5), "naïve 日本": (2, 8)}


def test_coerce_types_rejects_loose_text(spark):
    rows = [("12", "2024-01-02 03:04:05", "1347"), ("1.5", "2023-02-30 00:00:00", "1,347"),
            ("99999999999999999999", "2024-01-02T03:04:05", "$5"), ("-7", None, "-2.50")]
    df = spark.createDataFrame(rows, "Row_Id string, Updated_At string, Revenue string")
    got = [tuple(r) for r in ledger.coerce_types(df).collect()]
    assert got == [
        (12, dt.datetime(2024, 1, 2, 3, 4, 5), 1347.0), (None, None, None), (None, None, None), (-7, None, -2.5),
    ]


# Filing text made up for the test, covering the label and value styles of landed filings.
FILING_TEXT = """Form: 10-K
Fiscal period: 2024-Q4
Total revenue growth was strong: 12%
TOTAL REVENUE : $12.35 billion
Total revenue: 1.0
Net income: (1,234.5)
Long-term debt: USD 12,345.6 million
Research and development expense: n/a
Cash and cash equivalents: $2,278 million
TOTAL EMPLOYEES: 12,400
"""


def test_field_extract_value_styles(spark):
    docs = spark.createDataFrame([(1, "10-K", "ORCH", "2024-Q4", FILING_TEXT)], "doc_id long, doc_type string, ticker string, period string, text string")
    r = filings.field_extract(docs).first()
    assert r.total_revenue == pytest.approx(12350.0)
    assert r.net_income == -1234.5
    assert r.long_term_debt == 12345.6
    assert r.r_and_d_expense is None
    assert r.cash_and_cash_equivalents == 2278.0
    assert r.total_assets is None
    assert r.total_employees == 12400


# Transcript made up for the test: a line before the first turn, continuation lines, odd roles.
TRANSCRIPT = "Welcome note\n[Operator, 00:00:05] Good morning.\n[CEO, 00:01:10] We saw Strong Demand.\nIt continued.\n[Investor Relations, 01:02:03] Share repurchases and competition."


def test_transcript_segment_turns(spark):
    calls = spark.createDataFrame([(7, "ORCH", "2024-Q1", TRANSCRIPT)], "doc_id long, ticker string, period string, text string")
    turns = transcripts.transcript_segment(calls).orderBy("turn").collect()
    assert [t.turn for t in turns] == [0, 1, 2, 3]
    assert turns[0].role is None and turns[0].text == "Welcome note"
    assert turns[2].text == "We saw Strong Demand.\nIt continued."
    assert turns[2].citation == "[CEO, 00:01:10]" and turns[2].start_seconds == 70
    assert turns[3].start_seconds == 3723 and turns[3].role == "Investor Relations"


def test_commentary_themes_whole_words(spark):
    calls = spark.createDataFrame([(7, "ORCH", "2024-Q1", TRANSCRIPT)], "doc_id long, ticker string, period string, text string")
    themes = {r.theme: (r.turns, r.citations) for r in transcripts.commentary_themes(transcripts.transcript_segment(calls)).collect()}
    # 'Share repurchases' is not the whole phrase 'share repurchase'; 'competition' is a whole word.
    assert themes == {
        "growth_driver": (1, ["[CEO, 00:01:10]"]),
        "headwind": (1, ["[Investor Relations, 01:02:03]"]),
    }


def test_guidance_parse_examples(spark):
    cases = {
        "$94.0B - $98.0B": (94000.0, 98000.0), "94,000 to 98,000 million": (94000.0, 98000.0),
        "$94,000M-$98,000M": (94000.0, 98000.0), "approximately $96.0 billion": (96000.0, 96000.0),
        "between 45.0% and 46.0%": (45.0, 46.0), "$1.20 - $1.25": (1.2, 1.25), "about 45.5%": (45.5, 45.5),
        "not provided": (None, None),
    }
    parsed = facts.guidance_parse(F.col("v"))
    got = {r.v: (r.low, r.high) for r in _one_col(spark, list(cases)).select("v", parsed["low"].alias("low"), parsed["high"].alias("high")).collect()}
    assert got == cases


def test_ticker_filter_rules(spark):
    rows = [(dt.date(2023, 3, 1), "A"), (dt.date(2023, 7, 1), "A"), (None, "A"), (dt.date(2023, 3, 2), "B")]
    df = spark.createDataFrame(rows, "date date, company_name string")
    assert market.ticker_filter(df, ["A"], "2023-03-01", "2023-06-30").count() == 1
    assert market.ticker_filter(df, ["A"], "2023-03-01", None).count() == 3
    assert market.ticker_filter(df, [], "2023-03-01", "2023-06-30").count() == 0


def test_null_ticker_fails_normalisation(spark):
    rows = [("X", dt.datetime(2024, 1, 2), 1.00005, 2.00015, 5), (None, dt.datetime(2024, 1, 3), 1.0, 2.0, 6)]
    df = spark.createDataFrame(rows, "ticker string, Date timestamp_ntz, Open double, Close double, Volume long")
    with pytest.raises(Exception, match="ticker"):
        market.ticker_normalize(df).collect()
    ok = market.ticker_normalize(df.where("ticker is not null")).first()
    assert (ok.price_open, ok.price_close) == (1.0, 2.0002)


def test_peak_close_windows(spark):
    rows = [(dt.date(2023, 5, 1), "A", 9.0), (dt.date(2024, 2, 1), "A", 7.0), (dt.date(2024, 3, 1), "A", 7.0),
            (dt.date(2024, 6, 1), "A", None), (dt.date(2024, 6, 2), "B", None)]
    df = spark.createDataFrame(rows, "date date, company_name string, price_close double")
    trailing = {r.company_name: (r.peak_close, r.peak_date) for r in market.peak_close(df).collect()}
    assert trailing == {"A": (7.0, dt.date(2024, 2, 1))}
    all_time = {r.company_name: (r.peak_close, r.peak_date) for r in market.peak_close(df, months=None).collect()}
    assert all_time == {"A": (9.0, dt.date(2023, 5, 1))}
    year = {r.company_name: r.peak_close for r in market.peak_close(df, start="2023-01-01", end="2023-12-31").collect()}
    assert year == {"A": 9.0}


def test_period_change_skips_gaps(spark):
    rows = [("A", "2023-Q1", 10.0), ("A", "2023-Q2", 12.0), ("A", "2023-Q4", 6.0), ("A", "2024-Q1", 0.0), ("A", "2024-Q2", 3.0)]
    df = spark.createDataFrame(rows, "ticker string, period string, value double")
    got = {r.period: (r.qoq, r.yoy) for r in facts.period_change(df, ["ticker"]).collect()}
    assert got["2023-Q2"] == (pytest.approx(0.2), None)
    assert got["2023-Q4"] == (None, None)  # 2023-Q3 is missing: no carrying forward
    assert got["2024-Q1"] == (-1.0, -1.0)
    assert got["2024-Q2"] == (None, pytest.approx(-0.75))  # prior quarter is zero
