"""Filings and releases as parsed text: statistics, field extraction, deduplication and the
analysts' comparisons over each company's latest annual filing.

Filing text carries ``Label: value`` lines for the headline figures. Values are USD millions
written in several styles ('$12,345.6', '$12.35 billion', '(1,234.5)', 'n/a').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import numbers, text

# Extracted field -> label of its line in the filing text.
FILING_FIELDS = [
    ("total_revenue", "Total revenue"),
    ("net_income", "Net income"),
    ("long_term_debt", "Long-term debt"),
    ("r_and_d_expense", "Research and development expense"),
    ("cash_and_cash_equivalents", "Cash and cash equivalents"),
    ("total_assets", "Total assets"),
    ("total_employees", "Total employees"),
]
WHOLE_NUMBER_FIELDS = {"total_employees"}
ANNUAL_FORM = "10-K"


def _label_value(label: str):
    """Value text of the first line starting with ``label`` (any case), optional spaces and ':'."""
    pattern = r"(?im)^" + label.replace("-", r"\-") + r" *:(.*)$"
    return F.nullif(F.regexp_extract(F.col("text"), pattern, 1), F.lit(""))


def field_extract(docs: DataFrame, fields: list[tuple[str, str]] | None = None) -> DataFrame:
    """One wide typed row per filing: each field from its label line, in USD millions; an absent
    or unparseable value is null. One projection of regular expressions, no shuffle."""
    cols = []
    for name, label in fields or FILING_FIELDS:
        raw = _label_value(label)
        parsed = numbers.filing_whole_number(raw) if name in WHOLE_NUMBER_FIELDS else numbers.filing_value(raw)
        cols.append(parsed.alias(name))
    return docs.select("doc_id", "ticker", "doc_type", "period", *cols)


def doc_stats(docs: DataFrame, col: str = "text") -> DataFrame:
    """Word count (whitespace split without trimming) and character count per document."""
    return docs.select("doc_id", text.word_count(col).alias("word_count"), text.char_count(col).alias("char_count"))


DOC_STATS_SQL = r"""
SELECT doc_id, len(regexp_split_to_array(text, '[ \t\n\r\f]+'))::INT AS word_count, length(text)::INT AS char_count
FROM filing_docs
"""


def dedup_content_hash(docs: DataFrame, cols: str | list[str] = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per distinct content (byte-equal): the least id and the number of copies.

    Rows are grouped by a SHA-256 digest plus the byte length rather than the content itself, so the
    shuffle moves about 40 bytes per row instead of the document. Several columns are hashed as
    one JSON record.
    """
    cols = [cols] if isinstance(cols, str) else cols
    content = F.col(cols[0]) if len(cols) == 1 else F.to_json(F.struct(*cols))
    return docs.groupBy(F.sha2(content, 256).alias("_h"), F.octet_length(content).alias("_n")).agg(
        F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("copies")
    ).select(id_col, "copies")


DEDUP_CONTENT_HASH_SQL = """
SELECT min(doc_id) AS doc_id, count(*)::BIGINT AS copies FROM filing_docs GROUP BY text
"""


def latest_filing(docs: DataFrame) -> DataFrame:
    """Most recent document per (ticker, doc_type): greatest period, then received_at, then doc_id."""
    best = F.max(F.struct("period", "received_at", "doc_id")).alias("b")
    return (
        docs.where(F.col("ticker").isNotNull())
        .groupBy("ticker", "doc_type")
        .agg(best)
        .select("ticker", "doc_type", F.col("b.doc_id").alias("doc_id"), F.col("b.period").alias("period"),
                F.col("b.received_at").alias("received_at"))
    )


LATEST_FILING_SQL = """
SELECT ticker, doc_type, doc_id, period, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, doc_type ORDER BY period DESC, received_at DESC, doc_id DESC) AS rn
  FROM filing_docs WHERE ticker IS NOT NULL) WHERE rn = 1
"""


def latest_annual_figures(docs: DataFrame) -> DataFrame:
    """Extracted figures of each ticker's latest annual filing.

    Only the chosen documents are parsed: the latest-filing keys are joined to the documents by
    id first, so regex work is one document per company.
    """
    latest = latest_filing(docs.where(F.col("doc_type") == ANNUAL_FORM).select(
        "doc_id", "ticker", "doc_type", "period", "received_at"
    )).select("doc_id")
    chosen = docs.join(latest, "doc_id", "left_semi")
    return field_extract(chosen)


def filing_metric_compare(
    docs: DataFrame, metrics: list[str] | None = None, tickers: list[str] | None = None
) -> DataFrame:
    """Companies ranked per metric on their latest annual figures (rank 1 = largest; ties share),
    optionally among the given tickers only.

    The rank runs over one row per company and metric.
    """
    metrics = metrics or ["total_revenue", "r_and_d_expense", "net_income"]
    if tickers is not None:
        docs = docs.where(F.col("ticker").isin(list(tickers)))
    figs = latest_annual_figures(docs)
    long = figs.select(
        "ticker", "doc_id",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m"),
    ).select("m.metric", "ticker", "doc_id", "m.value").where(F.col("value").isNotNull())
    w = Window.partitionBy("metric").orderBy(F.col("value").desc())
    return long.withColumn("rank", F.rank().over(w).cast("int"))


def avg_net_income(docs: DataFrame) -> DataFrame:
    """Mean net income across companies from each one's latest annual filing."""
    figs = latest_annual_figures(docs)
    return figs.agg(
        F.count("net_income").alias("companies"), F.avg("net_income").alias("avg_net_income")
    )


def debt_vs_cash(docs: DataFrame) -> DataFrame:
    """Long-term debt beside cash per company, with net debt and the debt-to-cash ratio."""
    figs = latest_annual_figures(docs)
    debt, cash = F.col("long_term_debt"), F.col("cash_and_cash_equivalents")
    return figs.select(
        "ticker", "doc_id", debt.alias("long_term_debt"), cash.alias("cash"),
        (debt - cash).alias("net_debt"),
        F.when(cash != 0, debt / cash).alias("debt_to_cash"),
    )


def ticker_filings_join(prices: DataFrame, docs: DataFrame) -> DataFrame:
    """Each price row paired with each annual filing of the same company (years not matched).

    Filings per company are few; when their measured size allows they are broadcast, otherwise
    both sides shuffle on the ticker and adaptive execution splits a hot ticker.
    """
    filings = field_extract(docs.where((F.col("doc_type") == ANNUAL_FORM) & F.col("ticker").isNotNull()))
    filings = filings.select(F.col("ticker").alias("_t"), "doc_id", "period", "total_revenue")
    p = prices.select("date", "company_name", "price_close")
    j = p.join(filings, p.company_name == filings._t, "inner")
    return j.select("date", "company_name", "price_close", "doc_id", "period", "total_revenue")


def max_close_with_filing(prices: DataFrame, docs: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per covered ticker: whether it has an annual filing and, if so, its highest close."""
    covered = tickers.select("ticker").distinct()
    filed = docs.where(F.col("doc_type") == ANNUAL_FORM).select("ticker").distinct().withColumn("has_filing", F.lit(True))
    highs = (
        prices.join(covered.withColumnRenamed("ticker", "company_name"), "company_name", "left_semi")
        .groupBy("company_name").agg(F.max("price_close").alias("_max"))
        .withColumnRenamed("company_name", "ticker")
    )
    out = covered.join(filed, "ticker", "left").join(highs, "ticker", "left")
    has = F.coalesce(F.col("has_filing"), F.lit(False))
    return out.select("ticker", has.alias("has_filing"), F.when(has, F.col("_max")).alias("max_close"))


MAX_CLOSE_WITH_FILING_SQL = """
SELECT c.ticker, EXISTS (SELECT 1 FROM filing_docs f WHERE f.ticker = c.ticker AND f.doc_type = '10-K') AS has_filing,
       CASE WHEN EXISTS (SELECT 1 FROM filing_docs f WHERE f.ticker = c.ticker AND f.doc_type = '10-K')
            THEN (SELECT max(price_close) FROM daily_prices p WHERE p.company_name = c.ticker) END AS max_close
FROM coverage c
"""

# A labelled line: a label of letters, digits, spaces, '&', '-' or apostrophes (1 to 60
# characters, starting with a letter), optional spaces, ':', a space and a non-empty value.
LABELLED_LINE = r"(?m)^(\p{L}[\p{L}0-9 &'\-]{0,59}) *: ([^\n]+)$"


def schema_discover(docs: DataFrame, min_support: float = 0.5) -> DataFrame:
    """Fields proposed from labelled lines: label name, documents using it, share of documents, and
    'number' when every value except 'n/a' parses as a filing figure."""
    total = docs.count()
    labels = F.regexp_extract_all(F.col("text"), F.lit(LABELLED_LINE), 1)
    values = F.regexp_extract_all(F.col("text"), F.lit(LABELLED_LINE), 2)
    pairs = docs.select("doc_id", F.explode(F.arrays_zip(labels.alias("l"), values.alias("v"))).alias("p"))
    pairs = pairs.select(
        "doc_id", F.regexp_replace(F.lower(F.trim(F.col("p.l"))), " +", " ").alias("label"), F.col("p.v").alias("value")
    )
    numeric = (F.col("value") == "n/a") | numbers.filing_value(F.col("value")).isNotNull()
    per = pairs.groupBy("label").agg(
        F.count_distinct("doc_id").alias("docs"), F.bool_and(numeric).alias("_num")
    )
    return per.select(
        "label", "docs", (F.col("docs") / F.lit(total)).alias("share"),
        F.when(F.col("_num"), F.lit("number")).otherwise(F.lit("string")).alias("value_type"),
    ).where(F.col("share") >= min_support)


def corpus_union(collections: dict[str, DataFrame]) -> DataFrame:
    """One corpus of (doc_id, doc_type, ticker, period, text). A collection that already has a
    ``doc_type`` column keeps it; others are tagged with their key."""
    out = None
    for doc_type, df in collections.items():
        tagged = df if "doc_type" in df.columns else df.withColumn("doc_type", F.lit(doc_type))
        tagged = tagged.select("doc_id", "doc_type", "ticker", "period", "text")
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def _sql_label_value(label: str) -> str:
    return f"nullif(regexp_extract(text, '(?im)^{label} *:(.*)$', 1), '')"


def _sql_filing_value(raw: str, whole: bool) -> str:
    v = f"lower({raw})"
    neg = f"(contains({v}, '(') AND contains({v}, ')'))"
    if whole:
        body = f"regexp_replace({v}, 'usd|[$,()\\s]', '', 'g')"
        val = f"CASE WHEN regexp_full_match({body}, '-?[0-9]+') THEN TRY_CAST({body} AS BIGINT) END"
    else:
        body = f"regexp_replace({v}, 'billion|million|usd|[$,()\\s]', '', 'g')"
        scale = f"(CASE WHEN contains({v}, 'billion') THEN 1000.0 ELSE 1.0 END)"
        val = f"(CASE WHEN regexp_full_match({body}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({body} AS DOUBLE) END * {scale})"
    return f"CASE WHEN {neg} THEN -({val}) ELSE {val} END"


def field_extract_sql(source: str = "filing_docs") -> str:
    """DuckDB SQL stating what ``field_extract`` returns for every row of ``source``."""
    cols = ",\n       ".join(
        f"{_sql_filing_value(_sql_label_value(label), name in WHOLE_NUMBER_FIELDS)} AS {name}"
        for name, label in FILING_FIELDS
    )
    return f"SELECT doc_id, ticker, doc_type, period,\n       {cols}\nFROM {source}"


FIELD_EXTRACT_SQL = field_extract_sql()

LATEST_ANNUAL_FIGURES_SQL = (
    "WITH lf AS (SELECT doc_id FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY period DESC, "
    "received_at DESC, doc_id DESC) AS rn FROM filing_docs WHERE ticker IS NOT NULL AND doc_type = '10-K') WHERE rn = 1), "
    "fx AS (" + field_extract_sql("(SELECT * FROM filing_docs WHERE doc_id IN (SELECT doc_id FROM lf))") + ")\n"
)

FILING_METRIC_COMPARE_SQL = LATEST_ANNUAL_FIGURES_SQL + """
, l AS (SELECT 'total_revenue' AS metric, ticker, doc_id, total_revenue AS value FROM fx
        UNION ALL SELECT 'r_and_d_expense', ticker, doc_id, r_and_d_expense FROM fx
        UNION ALL SELECT 'net_income', ticker, doc_id, net_income FROM fx)
SELECT metric, ticker, doc_id, value, (rank() OVER (PARTITION BY metric ORDER BY value DESC))::INT AS rank
FROM l WHERE value IS NOT NULL
"""

AVG_NET_INCOME_SQL = LATEST_ANNUAL_FIGURES_SQL + """
SELECT count(net_income)::BIGINT AS companies, avg(net_income) AS avg_net_income FROM fx
"""

DEBT_VS_CASH_SQL = LATEST_ANNUAL_FIGURES_SQL + """
SELECT ticker, doc_id, long_term_debt, cash_and_cash_equivalents AS cash,
       long_term_debt - cash_and_cash_equivalents AS net_debt,
       CASE WHEN cash_and_cash_equivalents <> 0 THEN long_term_debt / cash_and_cash_equivalents END AS debt_to_cash
FROM fx
"""

TICKER_FILINGS_JOIN_SQL = "WITH fx AS (" + field_extract_sql(
    "(SELECT * FROM filing_docs WHERE doc_type = '10-K' AND ticker IS NOT NULL)"
) + """)
SELECT p.date, p.company_name, p.price_close, fx.doc_id, fx.period, fx.total_revenue
FROM daily_prices p JOIN fx ON p.company_name = fx.ticker
"""

SCHEMA_DISCOVER_SQL = r"""
WITH l AS (
  SELECT doc_id, unnest(regexp_extract_all(text, '(?m)^(\pL[\pL0-9 &''\-]{0,59}) *: ([^\n]+)$', 1)) AS lab,
                 unnest(regexp_extract_all(text, '(?m)^(\pL[\pL0-9 &''\-]{0,59}) *: ([^\n]+)$', 2)) AS val
  FROM filing_docs),
n AS (SELECT regexp_replace(lower(trim(lab)), ' +', ' ', 'g') AS label, doc_id, lower(val) AS v, val FROM l),
p AS (SELECT label, doc_id, val = 'n/a' OR regexp_full_match(regexp_replace(v, 'billion|million|usd|[$,()\s]', '', 'g'),
             '-?[0-9]+(\.[0-9]+)?') AS ok FROM n)
SELECT label, count(DISTINCT doc_id)::BIGINT AS docs, count(DISTINCT doc_id) / (SELECT count(*) FROM filing_docs) AS share,
       CASE WHEN bool_and(ok) THEN 'number' ELSE 'string' END AS value_type
FROM p GROUP BY label HAVING count(DISTINCT doc_id) / (SELECT count(*) FROM filing_docs) >= 0.5
"""

CORPUS_UNION_SQL = """
SELECT doc_id, doc_type, ticker, period, text FROM filing_docs
UNION ALL
SELECT doc_id, 'earnings_call', ticker, period, text FROM call_transcripts
"""
