"""Daily price table: loading, validation, dashboard views and the analysts' market questions.

The price table has one row per ticker and trading day: ``date, company_name, price_open,
price_close, volume`` plus a snapshot of fundamentals stamped on every row. Real loads repeat
some ticker-days and leave gaps, so every operator states how repeats and nulls count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.ranking import top_k_with_rank

PRICE_COLUMNS = [
    "date", "company_name", "price_open", "price_close", "volume",
    "pe_trailing", "pe_forward", "ev_ebitda", "market_cap", "beta",
]
# Fundamentals snapshot field -> price table column.
FUNDAMENTAL_COLUMNS = [
    ("trailingPE", "pe_trailing"),
    ("forwardPE", "pe_forward"),
    ("enterpriseToEbitda", "ev_ebitda"),
    ("marketCap", "market_cap"),
    ("beta", "beta"),
]


def latest_date(prices: DataFrame) -> dt.date | None:
    """The greatest non-null date, the default 'as of' day of the market questions.

    A single scalar comes back to the driver so that the date window becomes a literal filter
    that Spark pushes into the Parquet scan.
    """
    return prices.agg(F.max("date")).first()[0]


def ticker_normalize(history: DataFrame) -> DataFrame:
    """Landed history (ticker, Date, Open, Close, Volume) to the price schema.

    Prices are rounded half to even to four decimals; a null ticker fails the job.
    """
    symbol = F.when(
        F.col("ticker").isNull(), F.raise_error(F.lit("price history row without a ticker symbol"))
    ).otherwise(F.col("ticker"))
    return history.select(
        F.to_date("Date").alias("date"),
        symbol.cast("string").alias("company_name"),
        F.bround("Open", 4).alias("price_open"),
        F.bround("Close", 4).alias("price_close"),
        F.col("Volume").cast("bigint").alias("volume"),
    )


def fundamentals_attach(prices: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Stamp the current fundamentals snapshot of each ticker on all of its price rows.

    The snapshot is current, not historical. It has one row per ticker, so it is broadcast when
    its measured size allows and shuffled otherwise.
    """
    snap = fundamentals.select(
        F.col("ticker").alias("_ticker"), *[F.col(s).alias(t) for s, t in FUNDAMENTAL_COLUMNS]
    )
    base = prices.select("date", "company_name", "price_open", "price_close", "volume")
    joined = base.join(snap, base.company_name == snap._ticker, "left")
    return joined.select(
        "date", "company_name", "price_open", "price_close", "volume",
        F.col("pe_trailing").cast("double"), F.col("pe_forward").cast("double"),
        F.col("ev_ebitda").cast("double"), F.col("market_cap").cast("bigint"),
        F.col("beta").cast("double"),
    )


def ticker_summary(prices: DataFrame) -> DataFrame:
    """Per ticker: date range, rows, and min, max and mean close rounded half up to 2 decimals."""
    return (
        prices.groupBy("company_name")
        .agg(
            F.min("date").alias("earliest_date"),
            F.max("date").alias("latest_date"),
            F.count(F.lit(1)).alias("trading_days"),
            F.round(F.min("price_close"), 2).alias("min_close"),
            F.round(F.max("price_close"), 2).alias("max_close"),
            F.round(F.avg("price_close"), 2).alias("avg_close"),
        )
        .orderBy("company_name")
    )


TICKER_SUMMARY_SQL = """
SELECT company_name,
       min(date) AS earliest_date,
       max(date) AS latest_date,
       count(*)::BIGINT AS trading_days,
       round(min(price_close)::DECIMAL(38,10), 2)::DOUBLE AS min_close,
       round(max(price_close)::DECIMAL(38,10), 2)::DOUBLE AS max_close,
       round(avg(price_close)::DECIMAL(38,10), 2)::DOUBLE AS avg_close
FROM daily_prices
GROUP BY company_name
ORDER BY company_name
"""


def table_profile(df: DataFrame, key: str = "company_name", date_col: str = "date") -> DataFrame:
    """One row: rows, columns, date bounds and the sorted distinct keys (tickers by default).

    Rows are first reduced per key (with map-side combining), so the final single-row aggregate
    collects one entry per key rather than per row.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.min(date_col).alias("lo"), F.max(date_col).alias("hi")
    )
    return per_key.agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.min("lo").alias("min_date"),
        F.max("hi").alias("max_date"),
        F.sort_array(F.collect_list(key)).alias("tickers"),
    )


TABLE_PROFILE_SQL = """
SELECT count(*)::BIGINT AS row_count, 10 AS column_count, min(date) AS min_date, max(date) AS max_date,
       (SELECT list(company_name ORDER BY company_name) FROM (SELECT DISTINCT company_name FROM daily_prices
        WHERE company_name IS NOT NULL)) AS tickers
FROM daily_prices
"""


def ticker_day_conflicts(prices: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    """Ticker-days whose rows differ in any column, with their lowest and highest row."""
    rows = prices.where(F.col("date").isNotNull())
    if tickers is not None:
        rows = rows.where(F.col("company_name").isin(tickers))
    row = F.struct(*[c for c in prices.columns if c not in ("date", "company_name")])
    return (
        rows.groupBy("date", "company_name")
        .agg(F.count("*").alias("rows"), F.min(row).alias("lowest"), F.max(row).alias("highest"))
        .where("rows > 1 and not (lowest <=> highest)")
    )


def price_pivot(prices: DataFrame, tickers: list[str], value: str) -> DataFrame:
    """Date-by-ticker matrix of ``value`` for the given tickers; the largest value on repeats.

    The ticker list is passed to ``pivot`` explicitly so Spark skips the distinct-values job, and the
    ticker filter reaches the Parquet scan.
    """
    ordered = sorted(tickers)
    return (
        prices.where(F.col("date").isNotNull() & F.col("company_name").isin(ordered))
        .groupBy("date")
        .pivot("company_name", ordered)
        .agg(F.max(value))
    )


CLOSE_PIVOT_SQL = """
SELECT date,
       max(price_close) FILTER (WHERE company_name = 'CRSW') AS "CRSW",
       max(price_close) FILTER (WHERE company_name = 'LNKS') AS "LNKS",
       max(price_close) FILTER (WHERE company_name = 'MTRV') AS "MTRV",
       max(price_close) FILTER (WHERE company_name = 'ORCH') AS "ORCH",
       max(price_close) FILTER (WHERE company_name = 'QSRA') AS "QSRA",
       max(price_close) FILTER (WHERE company_name = 'RVRN') AS "RVRN",
       max(price_close) FILTER (WHERE company_name = 'VLTG') AS "VLTG"
FROM daily_prices
WHERE date IS NOT NULL AND company_name IN ('CRSW', 'LNKS', 'MTRV', 'ORCH', 'QSRA', 'RVRN', 'VLTG')
GROUP BY date
"""

VOLUME_PIVOT_SQL = CLOSE_PIVOT_SQL.replace("price_close", "volume")


def price_quality_check(prices: DataFrame) -> DataFrame:
    """Per ticker: rows, null dates, null closes, repeated ticker-days and conflicting ticker-days.

    A ticker-day conflicts when its rows are not all identical in every column (nulls equal).
    Two aggregations only: rows per (ticker, day) with their distinct row images, then per ticker.
    """
    row = F.struct(*prices.columns)
    per_day = (
        prices.groupBy("company_name", "date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("price_close").isNull().cast("long")).alias("null_closes"),
            F.min(row).alias("lo"),
            F.max(row).alias("hi"),
        )
    )
    return per_day.groupBy("company_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("date").isNull(), F.col("n")).otherwise(0)).alias("null_dates"),
        F.sum("null_closes").alias("null_closes"),
        F.count_if(F.col("date").isNotNull() & (F.col("n") > 1)).alias("repeated_days"),
        F.count_if(F.col("date").isNotNull() & (F.col("n") > 1) & ~F.col("lo").eqNullSafe(F.col("hi"))).alias(
            "conflicting_days"
        ),
    )


PRICE_QUALITY_CHECK_SQL = """
WITH per_day AS (
  SELECT company_name, date, count(*) AS n, count(*) FILTER (WHERE price_close IS NULL) AS null_closes,
         count(DISTINCT (date, company_name, price_open, price_close, volume, pe_trailing, pe_forward,
                         ev_ebitda, market_cap, beta)::VARCHAR) AS images
  FROM daily_prices GROUP BY company_name, date)
SELECT company_name, sum(n)::BIGINT AS rows,
       coalesce(sum(n) FILTER (WHERE date IS NULL), 0)::BIGINT AS null_dates,
       sum(null_closes)::BIGINT AS null_closes,
       count(*) FILTER (WHERE date IS NOT NULL AND n > 1)::BIGINT AS repeated_days,
       count(*) FILTER (WHERE date IS NOT NULL AND n > 1 AND images > 1)::BIGINT AS conflicting_days
FROM per_day GROUP BY company_name
"""


def latest_snapshot(prices: DataFrame) -> DataFrame:
    """Per ticker the last known close and open, each from its own latest day, and their difference.

    ``max`` over (date, value) structs picks the latest day and, on repeats, the largest value in one
    hash aggregate with map-side combining; there is no window and no sort.
    """
    rows = prices.where(F.col("date").isNotNull())
    known_close = F.col("price_close").isNotNull()
    known_open = F.col("price_open").isNotNull()
    agg = rows.groupBy("company_name").agg(
        F.max(F.when(known_close, F.struct(F.col("date").alias("d"), F.col("price_close").alias("v")))).alias("c"),
        F.max(F.when(known_open, F.struct(F.col("date").alias("d"), F.col("price_open").alias("v")))).alias("o"),
    )
    return agg.select(
        "company_name",
        F.col("c.d").alias("close_date"),
        F.col("c.v").alias("price_close"),
        F.col("o.d").alias("open_date"),
        F.col("o.v").alias("price_open"),
        (F.col("c.v") - F.col("o.v")).alias("day_delta"),
    )


LATEST_SNAPSHOT_SQL = """
WITH r AS (SELECT * FROM daily_prices WHERE date IS NOT NULL),
c AS (SELECT company_name, max(date) AS close_date FROM r WHERE price_close IS NOT NULL GROUP BY 1),
cv AS (SELECT r.company_name, c.close_date, max(r.price_close) AS price_close FROM r JOIN c
       ON r.company_name = c.company_name AND r.date = c.close_date GROUP BY 1, 2),
o AS (SELECT company_name, max(date) AS open_date FROM r WHERE price_open IS NOT NULL GROUP BY 1),
ov AS (SELECT r.company_name, o.open_date, max(r.price_open) AS price_open FROM r JOIN o
       ON r.company_name = o.company_name AND r.date = o.open_date GROUP BY 1, 2),
t AS (SELECT DISTINCT company_name FROM r)
SELECT t.company_name, cv.close_date, cv.price_close, ov.open_date, ov.price_open,
       cv.price_close - ov.price_open AS day_delta
FROM t LEFT JOIN cv USING (company_name) LEFT JOIN ov USING (company_name)
"""


def ticker_filter(
    prices: DataFrame,
    tickers: list[str],
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Rows of the given tickers within [start, end], both inclusive.

    If only one end of the range is given, every date passes; an empty ticker set gives no rows;
    a null date never passes a given range.
    """
    if not tickers:
        return prices.where(F.lit(False))
    cond = F.col("company_name").isin(list(tickers))
    if start is not None and end is not None:
        cond = cond & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return prices.where(cond)


def sorted_view(prices: DataFrame, by: str = "date", ascending: bool = True) -> DataFrame:
    """The whole table sorted by one column with nulls last, then date and ticker as tie-breakers."""
    key = F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()
    order = [key]
    if by != "date":
        order.append(F.col("date").asc_nulls_last())
    if by != "company_name":
        order.append(F.col("company_name").asc_nulls_last())
    return prices.orderBy(*order)


def preview(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows; with ``order_by`` (ascending, nulls last) the result is repeatable."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.limit(n)


def daily_close(prices: DataFrame) -> DataFrame:
    """One row per (company_name, date) with a non-null close: the largest close of that date."""
    return (
        prices.where(F.col("date").isNotNull() & F.col("price_close").isNotNull())
        .groupBy("company_name", "date")
        .agg(F.max("price_close").alias("close"))
    )


def recent_closes(prices: DataFrame, ticker: str, n: int = 5) -> DataFrame:
    """The newest ``n`` dates of one ticker with that day's largest close (null if none)."""
    return (
        prices.where((F.col("company_name") == ticker) & F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.max("price_close").alias("price_close"))
        .orderBy(F.col("date").desc())
        .limit(n)
    )


def trailing_window(prices: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Rows dated after ``as_of`` minus ``months`` calendar months, up to ``as_of`` inclusive."""
    start = F.add_months(F.lit(as_of), -months)
    return prices.where((F.col("date") > start) & (F.col("date") <= F.lit(as_of)))


def peak_close(
    prices: DataFrame,
    as_of: dt.date | None = None,
    months: int | None = 12,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Highest close per ticker and the earliest date it occurred; null closes never win.

    The window is [start, end] when both are given (a calendar year, say), otherwise the trailing
    ``months`` up to ``as_of`` (default: the latest date), or all time when ``months`` is None.
    """
    if start is not None and end is not None:
        rows = prices.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    elif months is None:
        rows = prices.where(F.col("date").isNotNull())
    else:
        rows = trailing_window(prices, as_of or latest_date(prices), months)
    rows = rows.where(F.col("price_close").isNotNull())
    best = F.min(F.struct((-F.col("price_close")).alias("neg"), F.col("date").alias("d")))
    return rows.groupBy("company_name").agg(best.alias("b")).select(
        "company_name", (-F.col("b.neg")).alias("peak_close"), F.col("b.d").alias("peak_date")
    )


PEAK_CLOSE_SQL = """
WITH a AS (SELECT max(date) AS as_of FROM daily_prices),
w AS (SELECT p.* FROM daily_prices p, a
      WHERE p.date > a.as_of - INTERVAL 12 MONTH AND p.date <= a.as_of AND p.price_close IS NOT NULL),
m AS (SELECT company_name, max(price_close) AS peak_close FROM w GROUP BY 1)
SELECT m.company_name, m.peak_close, min(w.date) AS peak_date
FROM m JOIN w ON w.company_name = m.company_name AND w.price_close = m.peak_close
GROUP BY 1, 2
"""


def top_volume_month(prices: DataFrame, as_of: dt.date | None = None, k: int = 1) -> DataFrame:
    """Tickers with the most total volume in the calendar month before ``as_of``'s month, by default that of
    the latest date; no rows if there is none."""
    as_of = as_of or latest_date(prices) or dt.date(1970, 1, 1)
    month_start = (as_of.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    next_month = as_of.replace(day=1)
    totals = (
        prices.where((F.col("date") >= F.lit(month_start)) & (F.col("date") < F.lit(next_month)))
        .groupBy("company_name")
        .agg(F.sum("volume").cast("bigint").alias("total_volume"))
    )
    return top_k_with_rank(totals, "total_volume", k).select(
        "company_name", F.lit(month_start).alias("month_start"), "total_volume", "rank"
    )


TOP_VOLUME_MONTH_SQL = """
WITH a AS (SELECT date_trunc('month', max(date))::DATE AS m FROM daily_prices),
t AS (SELECT company_name, (a.m - INTERVAL 1 MONTH)::DATE AS month_start, sum(volume)::BIGINT AS total_volume
      FROM daily_prices, a WHERE date >= a.m - INTERVAL 1 MONTH AND date < a.m GROUP BY 1, 2),
r AS (SELECT *, (rank() OVER (ORDER BY total_volume DESC))::INT AS rank FROM t WHERE total_volume IS NOT NULL)
SELECT * FROM r WHERE rank <= 1
"""


def top_avg_close(prices: DataFrame, year: int, k: int = 1) -> DataFrame:
    """Tickers with the highest mean close in a calendar year; ties all kept."""
    start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    means = (
        prices.where(F.col("date").between(F.lit(start), F.lit(end)))
        .groupBy("company_name")
        .agg(F.avg("price_close").alias("avg_close"))
    )
    return top_k_with_rank(means, "avg_close", k).select("company_name", "avg_close", "rank")


TOP_AVG_CLOSE_SQL = """
WITH t AS (SELECT company_name, avg(price_close) AS avg_close FROM daily_prices
           WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1),
r AS (SELECT *, (rank() OVER (ORDER BY avg_close DESC))::INT AS rank FROM t WHERE avg_close IS NOT NULL)
SELECT * FROM r WHERE rank <= 1
"""


def price_trend(prices: DataFrame, as_of: dt.date | None = None, months: int = 12, ma_rows: int = 20) -> DataFrame:
    """Close series per ticker over the trailing window with daily return and a moving average.

    Rows are first reduced to one close per ticker-day, so the per-ticker window holds at most a
    year of trading days however many repeats the table has.
    """
    as_of = as_of or latest_date(prices)
    series = daily_close(trailing_window(prices, as_of, months))
    w = Window.partitionBy("company_name").orderBy("date")
    return series.select(
        "company_name",
        "date",
        "close",
        (F.col("close") / F.lag("close").over(w) - 1).alias("daily_return"),
        F.avg("close").over(w.rowsBetween(-(ma_rows - 1), 0)).alias("ma20"),
    )


PRICE_TREND_SQL = """
WITH a AS (SELECT max(date) AS as_of FROM daily_prices),
s AS (SELECT company_name, date, max(price_close) AS close FROM daily_prices, a
      WHERE date > a.as_of - INTERVAL 12 MONTH AND date <= a.as_of AND price_close IS NOT NULL GROUP BY 1, 2)
SELECT company_name, date, close,
       close / lag(close) OVER (PARTITION BY company_name ORDER BY date) - 1 AS daily_return,
       avg(close) OVER (PARTITION BY company_name ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20
FROM s
"""


def monthly_returns(prices: DataFrame) -> DataFrame:
    """Month-end close per ticker and month, and the return over the previous calendar month's.

    Month-end close is the largest close on the last date of the month that has a close. The
    return is null when the immediately preceding calendar month has no month-end close.
    """
    month = F.trunc("date", "month")
    ends = (
        prices.where(F.col("date").isNotNull() & F.col("price_close").isNotNull())
        .groupBy("company_name", month.alias("month"))
        .agg(F.max(F.struct("date", "price_close")).alias("e"))
        .select("company_name", "month", F.col("e.price_close").alias("month_close"))
    )
    w = Window.partitionBy("company_name").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_close = F.lag("month_close").over(w)
    return ends.select(
        "company_name",
        "month",
        "month_close",
        F.when(prev_month == F.add_months("month", -1), F.col("month_close") / prev_close - 1).alias(
            "month_return"
        ),
    )


MONTHLY_RETURNS_SQL = """
WITH d AS (SELECT company_name, date, max(price_close) AS c FROM daily_prices
           WHERE date IS NOT NULL AND price_close IS NOT NULL GROUP BY 1, 2),
e AS (SELECT company_name, date_trunc('month', date)::DATE AS month, arg_max(c, date) AS month_close FROM d GROUP BY 1, 2),
r AS (SELECT e.company_name, e.month, e.month_close / p.month_close - 1 AS month_return
      FROM e LEFT JOIN e p ON p.company_name = e.company_name AND p.month = (e.month - INTERVAL 1 MONTH)::DATE)
"""

BEST_MONTH_SQL = MONTHLY_RETURNS_SQL + """
SELECT company_name, arg_max(month, (month_return, -epoch(month))) AS month, max(month_return) AS month_return
FROM r WHERE month_return IS NOT NULL GROUP BY 1
"""


def best_month(prices: DataFrame) -> DataFrame:
    """Best monthly return per ticker; ties go to the earliest month."""
    r = monthly_returns(prices).where(F.col("month_return").isNotNull())
    best = F.min(F.struct((-F.col("month_return")).alias("neg"), F.col("month").alias("m")))
    return r.groupBy("company_name").agg(best.alias("b")).select(
        "company_name", F.col("b.m").alias("month"), (-F.col("b.neg")).alias("month_return")
    )


def growth_consistency(prices: DataFrame) -> DataFrame:
    """Rank tickers by share of positive months, then by lower deviation of monthly return.

    The rank runs over one row per ticker, so its single ordered window is as large as the ticker
    universe, not the price history.
    """
    r = monthly_returns(prices).where(F.col("month_return").isNotNull())
    per = r.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg((F.col("month_return") > 0).cast("double")).alias("positive_share"),
        F.stddev_samp("month_return").alias("return_stddev"),
    )
    w = Window.orderBy(F.col("positive_share").desc(), F.col("return_stddev").asc_nulls_last())
    return per.withColumn("rank", F.rank().over(w).cast("int"))


GROWTH_CONSISTENCY_SQL = MONTHLY_RETURNS_SQL + """,
p AS (SELECT company_name, count(*)::BIGINT AS months, avg((month_return > 0)::INT::DOUBLE) AS positive_share,
             stddev_samp(month_return) AS return_stddev FROM r WHERE month_return IS NOT NULL GROUP BY 1)
SELECT *, (rank() OVER (ORDER BY positive_share DESC, return_stddev ASC NULLS LAST))::INT AS rank FROM p
"""


PRICE_COLUMNS_SQL = ", ".join(PRICE_COLUMNS)

DASHBOARD_EXPORT_SQL = f"""
SELECT {PRICE_COLUMNS_SQL} FROM daily_prices
WHERE company_name IN ('ORCH', 'VLTG') AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

TICKER_FILTER_SQL = f"""
SELECT {PRICE_COLUMNS_SQL} FROM daily_prices
WHERE (company_name IN ('ORCH', 'QSRA', 'MTRV')
       OR company_name IN (SELECT DISTINCT company_name FROM daily_prices ORDER BY company_name LIMIT 3))
  AND date BETWEEN DATE '2023-03-01' AND DATE '2023-06-30'
"""

SORTED_VIEW_SQL = f"SELECT {PRICE_COLUMNS_SQL} FROM daily_prices"

PREVIEW_SQL = f"""
SELECT {PRICE_COLUMNS_SQL} FROM daily_prices
ORDER BY date NULLS LAST, company_name NULLS LAST, price_open NULLS LAST, price_close NULLS LAST, volume NULLS LAST
LIMIT 10
"""

RECENT_CLOSES_SQL = """
SELECT date, max(price_close) AS price_close FROM daily_prices
WHERE company_name = 'ORCH' AND date IS NOT NULL GROUP BY date ORDER BY date DESC LIMIT 5
"""

FUNDAMENTALS_ATTACH_SQL = """
SELECT p.date, p.company_name, p.price_open, p.price_close, p.volume, f.trailingPE AS pe_trailing,
       f.forwardPE AS pe_forward, f.enterpriseToEbitda AS ev_ebitda, f.marketCap AS market_cap, f.beta
FROM daily_prices p LEFT JOIN fundamentals f ON f.ticker = p.company_name
"""

TICKER_NORMALIZE_SQL = """
SELECT CAST(Date AS DATE) AS date, ticker AS company_name, round_even(Open, 4) AS price_open,
       round_even(Close, 4) AS price_close, Volume AS volume
FROM price_history
"""

PRICE_TABLE_LOAD_SQL = """
SELECT CAST(h.Date AS DATE) AS date, h.ticker AS company_name, round_even(h.Open, 4) AS price_open,
       round_even(h.Close, 4) AS price_close, h.Volume AS volume, f.trailingPE AS pe_trailing,
       f.forwardPE AS pe_forward, f.enterpriseToEbitda AS ev_ebitda, f.marketCap AS market_cap, f.beta
FROM price_history h LEFT JOIN fundamentals f ON f.ticker = h.ticker
"""


def call_price_reaction(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Last close before each earnings call, first close after it, and the change between them.

    The call's own day counts on neither side, as its hour is unknown. Calls and closes of a ticker
    are read once in date order and once in reverse, each call taking the nearest close so far; no
    call is paired with all prices. A side without a close is null.
    """
    days = (
        prices.where("date is not null and price_close is not null")
        .join(calls.select(F.col("ticker").alias("company_name")).distinct(), "company_name", "left_semi")
        .groupBy(F.col("company_name").alias("ticker"), F.unix_date("date").alias("day"))
        .agg(F.max("price_close").alias("close"))
    )
    held = F.struct("doc_id", "period", "call_date").alias("call")
    events = calls.select("ticker", F.unix_date("call_date").alias("day"), F.lit(None).cast("double").alias("close"), held)
    events = events.unionByName(days, allowMissingColumns=True)
    nearest = F.last(F.when(F.col("close").isNotNull(), F.struct("day", "close")), ignorenulls=True)
    earlier = Window.partitionBy("ticker").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("ticker").orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, -1)
    found = events.withColumns({"before": nearest.over(earlier), "after": nearest.over(later)}).where("call is not null")
    change = F.when(F.col("before.close") != 0, F.try_divide("after.close", "before.close") - 1)
    return found.select(
        "call.doc_id", "ticker", "call.period", "call.call_date",
        F.date_from_unix_date("before.day").alias("before_date"), F.col("before.close").alias("close_before"),
        F.date_from_unix_date("after.day").alias("after_date"), F.col("after.close").alias("close_after"),
        change.alias("reaction"),
    )


CALL_PRICE_REACTION_SQL = """
WITH d AS (SELECT company_name AS ticker, date, max(price_close) AS close FROM daily_prices
           WHERE date IS NOT NULL AND price_close IS NOT NULL GROUP BY ALL),
b AS (SELECT c.doc_id, max(d.date) AS before_date FROM call_transcripts c JOIN d
      ON d.ticker = c.ticker AND d.date < c.call_date GROUP BY 1),
a AS (SELECT c.doc_id, min(d.date) AS after_date FROM call_transcripts c JOIN d
      ON d.ticker = c.ticker AND d.date > c.call_date GROUP BY 1)
SELECT c.doc_id, c.ticker, c.period, c.call_date, b.before_date, x.close AS close_before, a.after_date,
       y.close AS close_after, y.close / nullif(x.close, 0) - 1 AS reaction
FROM call_transcripts c LEFT JOIN b USING (doc_id) LEFT JOIN a USING (doc_id)
LEFT JOIN d x ON x.ticker = c.ticker AND x.date = b.before_date
LEFT JOIN d y ON y.ticker = c.ticker AND y.date = a.after_date
"""
