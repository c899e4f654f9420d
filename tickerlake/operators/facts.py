"""Reported quarterly figures, consensus estimates and guidance.

``reported_facts`` holds one row per filed figure; restatements repeat a (ticker, period, segment,
metric) key with a later ``filed_at``. Every analysis starts from the current value of each key.
Period arithmetic uses an integer index (4 x year + quarter) so a missing quarter yields a null
comparison instead of comparing with the wrong quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.periods import growth, period_index, period_year

FACT_KEY = ["ticker", "period", "segment", "metric"]
SCORECARD_METRICS = ["revenue", "eps_diluted", "gross_margin", "operating_margin", "free_cash_flow"]


def current_facts(facts: DataFrame) -> DataFrame:
    """The latest filed value of each key (null segment is its own value): greatest filed_at, then
    greatest fact_id. A struct ``max`` keeps this a single hash aggregate."""
    best = F.max(F.struct("filed_at", "fact_id", "unit", "value")).alias("b")
    return facts.groupBy(*FACT_KEY).agg(best).select(
        *FACT_KEY, F.col("b.unit").alias("unit"), F.col("b.value").alias("value"), F.col("b.fact_id").alias("fact_id")
    )


CURRENT_FACTS_SQL = """
SELECT ticker, period, segment, metric, unit, value, fact_id FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, period, segment, metric ORDER BY filed_at DESC, fact_id DESC) AS rn
  FROM reported_facts) WHERE rn = 1
"""

_IDX_SQL = "(CAST(substr(period, 1, 4) AS INT) * 4 + CAST(substr(period, 7, 1) AS INT))"


def _with_prior(df: DataFrame, keys: list[str], value: str, lags: dict[str, int]) -> DataFrame:
    """Adds, for each name -> n, the ``value`` of the same keys at period index - n (null if absent)."""
    w = Window.partitionBy(*keys).orderBy("idx")
    return df.withColumns({name: F.first(value).over(w.rangeBetween(-n, -n)) for name, n in lags.items()})


def period_change(df: DataFrame, keys: list[str], period: str = "period", value: str = "value") -> DataFrame:
    """Adds ``qoq`` and ``yoy``: change of ``value`` against the same ``keys`` one quarter and four
    quarters earlier by period index; a missing prior period, a null or a zero prior gives null."""
    indexed = _with_prior(df.withColumn("idx", period_index(period)), keys, value, {"_q": 1, "_y": 4})
    return indexed.withColumns({
        "qoq": growth(F.col(value), F.col("_q")), "yoy": growth(F.col(value), F.col("_y")),
    }).drop("_q", "_y", "idx")


def company_facts(facts: DataFrame) -> DataFrame:
    """Current company-level figures (null segment) with their period index."""
    return current_facts(facts).where(F.col("segment").isNull()).withColumn("idx", period_index("period"))


def period_growth(facts: DataFrame) -> DataFrame:
    """Quarter-on-quarter and year-on-year change of every company-level metric, without carrying
    values over gaps."""
    cf = _with_prior(company_facts(facts), ["ticker", "metric"], "value", {"_q": 1, "_y": 4})
    return cf.select(
        "ticker", "metric", "period", "value",
        growth(F.col("value"), F.col("_q")).alias("qoq"),
        growth(F.col("value"), F.col("_y")).alias("yoy"),
    )


PERIOD_GROWTH_SQL = "WITH cf AS (" + CURRENT_FACTS_SQL + f"""),
b AS (SELECT ticker, metric, period, value, {_IDX_SQL} AS idx FROM cf WHERE segment IS NULL)
SELECT a.ticker, a.metric, a.period, a.value,
       CASE WHEN q.value <> 0 AND a.value IS NOT NULL THEN a.value / q.value - 1 END AS qoq,
       CASE WHEN y.value <> 0 AND a.value IS NOT NULL THEN a.value / y.value - 1 END AS yoy
FROM b a
LEFT JOIN b q ON q.ticker = a.ticker AND q.metric = a.metric AND q.idx = a.idx - 1
LEFT JOIN b y ON y.ticker = a.ticker AND y.metric = a.metric AND y.idx = a.idx - 4
"""


def restatement_log(facts: DataFrame) -> DataFrame:
    """Each consecutive pair of filings of one key, by filed_at then fact_id, with the change."""
    w = Window.partitionBy(*FACT_KEY).orderBy("filed_at", "fact_id")
    nxt = {c: F.lead(c).over(w) for c in ["fact_id", "value", "filed_at"]}
    pairs = facts.select(
        *FACT_KEY,
        F.col("fact_id").alias("old_fact_id"), nxt["fact_id"].alias("new_fact_id"),
        F.col("value").alias("old_value"), nxt["value"].alias("new_value"),
        F.col("filed_at").alias("old_filed_at"), nxt["filed_at"].alias("new_filed_at"),
    ).where(F.col("new_fact_id").isNotNull())
    return pairs.withColumn("change", F.col("new_value") - F.col("old_value"))


RESTATEMENT_LOG_SQL = """
SELECT * FROM (
  SELECT ticker, period, segment, metric, fact_id AS old_fact_id,
         lead(fact_id) OVER w AS new_fact_id, value AS old_value, lead(value) OVER w AS new_value,
         filed_at AS old_filed_at, lead(filed_at) OVER w AS new_filed_at,
         lead(value) OVER w - value AS change
  FROM reported_facts WINDOW w AS (PARTITION BY ticker, period, segment, metric ORDER BY filed_at, fact_id))
WHERE new_fact_id IS NOT NULL
"""


def latest_consensus(estimates: DataFrame) -> DataFrame:
    """Latest consensus value per (ticker, period, metric): greatest published_at, then estimate_id."""
    best = F.max(F.struct("published_at", "estimate_id", "value")).alias("b")
    return (
        estimates.where(F.col("kind") == "consensus")
        .groupBy("ticker", "period", "metric")
        .agg(best)
        .select("ticker", "period", "metric", F.col("b.value").alias("consensus"))
    )


def earnings_scorecard(facts: DataFrame, estimates: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Reported against consensus per company, quarter and metric, with Beat/Miss/Inline and growth."""
    metrics = metrics or SCORECARD_METRICS
    pg = period_growth(facts).where(F.col("metric").isin(metrics))
    cons = latest_consensus(estimates.where(F.col("metric").isin(metrics)))
    j = pg.join(cons, ["ticker", "period", "metric"], "left")
    outcome = (
        F.when(F.col("value").isNull() | F.col("consensus").isNull(), F.lit("NA"))
        .when(F.col("value") > F.col("consensus"), F.lit("Beat"))
        .when(F.col("value") < F.col("consensus"), F.lit("Miss"))
        .otherwise(F.lit("Inline"))
    )
    return j.select(
        "ticker", "period", "metric", F.col("value").alias("reported"), "consensus",
        outcome.alias("beat_miss"), (F.col("yoy") * 100).alias("yoy_pct"), (F.col("qoq") * 100).alias("qoq_pct"),
    )


EARNINGS_SCORECARD_SQL = "WITH pg AS (" + PERIOD_GROWTH_SQL + """),
c AS (SELECT ticker, period, metric, value AS consensus FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, period, metric ORDER BY published_at DESC, estimate_id DESC) rn
        FROM estimates WHERE kind = 'consensus') WHERE rn = 1)
SELECT pg.ticker, pg.period, pg.metric, pg.value AS reported, c.consensus,
       CASE WHEN pg.value IS NULL OR c.consensus IS NULL THEN 'NA' WHEN pg.value > c.consensus THEN 'Beat'
            WHEN pg.value < c.consensus THEN 'Miss' ELSE 'Inline' END AS beat_miss,
       pg.yoy * 100 AS yoy_pct, pg.qoq * 100 AS qoq_pct
FROM pg LEFT JOIN c ON c.ticker = pg.ticker AND c.period = pg.period AND c.metric = pg.metric
WHERE pg.metric IN ('revenue', 'eps_diluted', 'gross_margin', 'operating_margin', 'free_cash_flow')
"""


def segment_trends(facts: DataFrame) -> DataFrame:
    """Per company, quarter and segment: revenue, share of segment revenue, change in share, growth."""
    seg = (
        current_facts(facts.where(F.col("metric") == "revenue"))
        .where(F.col("segment").isNotNull())
        .withColumn("idx", period_index("period"))
    )
    total = F.sum("value").over(Window.partitionBy("ticker", "period"))
    seg = seg.withColumn("share", F.when(total != 0, F.col("value") / total))
    seg = _with_prior(seg, ["ticker", "segment"], "value", {"_q": 1, "_y": 4})
    w = Window.partitionBy("ticker", "segment").orderBy("idx").rangeBetween(-1, -1)
    return seg.select(
        "ticker", "period", "segment", F.col("value").alias("revenue"), "share",
        (F.col("share") - F.first("share").over(w)).alias("share_change"),
        growth(F.col("value"), F.col("_q")).alias("qoq"),
        growth(F.col("value"), F.col("_y")).alias("yoy"),
    )


SEGMENT_TRENDS_SQL = "WITH cf AS (" + CURRENT_FACTS_SQL + f"""),
s AS (SELECT ticker, period, segment, value, {_IDX_SQL} AS idx,
             value / nullif(sum(value) OVER (PARTITION BY ticker, period), 0) AS share
      FROM cf WHERE metric = 'revenue' AND segment IS NOT NULL)
SELECT a.ticker, a.period, a.segment, a.value AS revenue, a.share, a.share - q.share AS share_change,
       CASE WHEN q.value <> 0 AND a.value IS NOT NULL THEN a.value / q.value - 1 END AS qoq,
       CASE WHEN y.value <> 0 AND a.value IS NOT NULL THEN a.value / y.value - 1 END AS yoy
FROM s a
LEFT JOIN s q ON q.ticker = a.ticker AND q.segment = a.segment AND q.idx = a.idx - 1
LEFT JOIN s y ON y.ticker = a.ticker AND y.segment = a.segment AND y.idx = a.idx - 4
"""

# A number, optionally followed by a scale word or letter: B or billion (x1000), M or million (x1).
_GUIDANCE_NUMBER = r"([0-9]+(?:\.[0-9]+)?)\s*(billion|million|b\b|m\b)?"


def guidance_parse(range_text) -> dict:
    """low, high and midpoint of a guidance text such as '$94.0B - $98.0B' or 'about 45.5%'."""
    cleaned = F.lower(F.regexp_replace(range_text, r"[,$%]", ""))
    nums = F.regexp_extract_all(cleaned, F.lit(_GUIDANCE_NUMBER), 1)
    units = F.regexp_extract_all(cleaned, F.lit(_GUIDANCE_NUMBER), 2)

    def value(i):
        scale = F.when(F.element_at(units, i).isin("b", "billion"), F.lit(1000.0)).otherwise(F.lit(1.0))
        return F.element_at(nums, i).try_cast("double") * scale

    low = F.when(F.size(nums) >= 1, value(1))
    high = F.when(F.size(nums) >= 2, value(2)).when(F.size(nums) == 1, value(1))
    return {"low": low, "high": high}


def guidance_math(estimates: DataFrame, facts: DataFrame) -> DataFrame:
    """Guidance ranges to midpoints, implied growth over reported values, change against the prior
    guidance and against the latest consensus published at or before it.

    The consensus lookup is an as-of join done as one window over the union of guidance and
    consensus rows of each (ticker, period, metric): consensus sorts before guidance at equal time.
    """
    key = ["ticker", "period", "metric"]
    rows = estimates.select(
        "estimate_id", *key, "kind", "value", "published_at", *[
            v.alias(k) for k, v in guidance_parse(F.col("range_text")).items()
        ]
    ).withColumn("midpoint", (F.col("low") + F.col("high")) / 2)
    order = [F.col("published_at"), F.when(F.col("kind") == "consensus", 0).otherwise(1), F.col("estimate_id")]
    w_all = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn(
        "_cons", F.last(F.when(F.col("kind") == "consensus", F.col("value")), ignorenulls=True).over(w_all)
    )
    g = rows.where(F.col("kind") == "guidance")
    w_g = Window.partitionBy(*key).orderBy("published_at", "estimate_id")
    g = g.withColumn("vs_prior", F.col("midpoint") - F.lag("midpoint").over(w_g))
    g = g.withColumn("vs_consensus", F.col("midpoint") - F.col("_cons")).withColumn("idx", period_index("period"))
    cf = company_facts(facts).select("ticker", "metric", F.col("idx").alias("_idx"), F.col("value").alias("_v"))
    q = cf.select("ticker", "metric", (F.col("_idx") + 1).alias("idx"), F.col("_v").alias("_q"))
    y = cf.select("ticker", "metric", (F.col("_idx") + 4).alias("idx"), F.col("_v").alias("_y"))
    g = g.join(q, ["ticker", "metric", "idx"], "left").join(y, ["ticker", "metric", "idx"], "left")
    return g.select(
        "estimate_id", *key, "low", "high", "midpoint",
        growth(F.col("midpoint"), F.col("_q")).alias("implied_qoq"),
        growth(F.col("midpoint"), F.col("_y")).alias("implied_yoy"),
        "vs_prior", "vs_consensus",
    )


def signal_flags(facts: DataFrame, estimates: DataFrame) -> DataFrame:
    """Red and green flags per company and quarter with the figures that triggered them."""
    cf = company_facts(facts).where(F.col("metric").isin("dso", "inventory_days", "free_cash_flow", "net_income"))
    wide = cf.groupBy("ticker", "period", "idx").pivot(
        "metric", ["dso", "inventory_days", "free_cash_flow", "net_income"]
    ).agg(F.first("value"))
    wide = wide.withColumn(
        "cash_conversion",
        F.when(F.col("net_income") != 0, F.col("free_cash_flow") / F.col("net_income")),
    )
    prior = wide.select(
        "ticker", (F.col("idx") + 1).alias("idx"),
        *[F.col(c).alias(f"p_{c}") for c in ["dso", "inventory_days", "cash_conversion"]],
    )
    j = wide.join(prior, ["ticker", "idx"], "inner")

    def rule(name, flag, now, before, cond):
        return F.when(cond, F.struct(
            F.lit(name).alias("rule"), F.lit(flag).alias("flag"),
            now.cast("double").alias("value_now"), before.cast("double").alias("value_prior"),
        ))

    rules = F.array_compact(F.array(
        rule("rising_dso", "red", F.col("dso"), F.col("p_dso"), F.col("dso") > F.col("p_dso")),
        rule("inventory_build", "red", F.col("inventory_days"), F.col("p_inventory_days"),
             F.col("inventory_days") > F.col("p_inventory_days")),
        rule("better_cash_conversion", "green", F.col("cash_conversion"), F.col("p_cash_conversion"),
             F.col("cash_conversion") > F.col("p_cash_conversion")),
    ))
    fact_flags = j.select("ticker", "period", F.explode(rules).alias("f")).select("ticker", "period", "f.*")
    gm = guidance_math(estimates.where(F.col("metric") == "revenue"), facts.where(F.lit(False)))
    g = estimates.select("estimate_id", "published_at").join(gm, "estimate_id")
    w = Window.partitionBy("ticker", "period", "metric").orderBy("published_at", "estimate_id")
    g = g.withColumn("prior_mid", F.lag("midpoint").over(w)).where(F.col("vs_prior") < 0)
    cuts = g.groupBy("ticker", "period").agg(
        F.max(F.struct("published_at", "estimate_id", "midpoint", "prior_mid")).alias("c")
    ).select(
        "ticker", "period", F.lit("guidance_cut").alias("rule"), F.lit("red").alias("flag"),
        F.col("c.midpoint").alias("value_now"), F.col("c.prior_mid").alias("value_prior"),
    )
    return fact_flags.unionByName(cuts)


def growth_vs_price(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Per company and year: reported revenue, its growth over the prior year, and the stock's
    price change from the year's first to its last close. Both sides are reduced to (ticker, year)
    before the join, so no price row is multiplied by filings."""
    rev = (
        current_facts(facts.where((F.col("metric") == "revenue") & F.col("segment").isNull()))
        .groupBy("ticker", period_year("period").alias("year"))
        .agg(F.sum("value").alias("revenue"))
    )
    prior = rev.select("ticker", (F.col("year") + 1).alias("year"), F.col("revenue").alias("_prior"))
    rev = rev.join(prior, ["ticker", "year"], "left").withColumn("revenue_growth", growth(F.col("revenue"), F.col("_prior")))
    closes = prices.where(F.col("date").isNotNull() & F.col("price_close").isNotNull())
    yearly = closes.groupBy(F.col("company_name").alias("ticker"), F.year("date").alias("year")).agg(
        F.min(F.struct(F.col("date"), (-F.col("price_close")).alias("neg"))).alias("f"),
        F.max(F.struct(F.col("date"), F.col("price_close").alias("c"))).alias("l"),
    )
    yearly = yearly.select("ticker", "year", (F.col("l.c") / -F.col("f.neg") - 1).alias("price_change"))
    return rev.join(yearly, ["ticker", "year"], "inner").select(
        "ticker", F.col("year").cast("int"), "revenue", "revenue_growth", "price_change"
    )


GROWTH_VS_PRICE_SQL = "WITH cf AS (" + CURRENT_FACTS_SQL + """),
r AS (SELECT ticker, CAST(substr(period, 1, 4) AS INT) AS year, sum(value) AS revenue
      FROM cf WHERE metric = 'revenue' AND segment IS NULL GROUP BY 1, 2),
rg AS (SELECT a.ticker, a.year, a.revenue,
              CASE WHEN p.revenue <> 0 AND a.revenue IS NOT NULL THEN a.revenue / p.revenue - 1 END AS revenue_growth
       FROM r a LEFT JOIN r p ON p.ticker = a.ticker AND p.year = a.year - 1),
d AS (SELECT company_name, date, max(price_close) AS c FROM daily_prices
      WHERE date IS NOT NULL AND price_close IS NOT NULL GROUP BY 1, 2),
y AS (SELECT company_name AS ticker, CAST(year(date) AS INT) AS year, arg_max(c, date) / arg_min(c, date) - 1 AS price_change
      FROM d GROUP BY 1, 2)
SELECT rg.ticker, rg.year, rg.revenue, rg.revenue_growth, y.price_change FROM rg JOIN y USING (ticker, year)
"""


GUIDANCE_MATH_SQL = "WITH cf AS (" + CURRENT_FACTS_SQL + f"""),
b AS (SELECT ticker, metric, value, {_IDX_SQL} AS idx FROM cf WHERE segment IS NULL),
p AS (SELECT *, regexp_extract_all(lower(regexp_replace(range_text, '[,$%]', '', 'g')),
                  '([0-9]+(?:\\.[0-9]+)?)\\s*(billion|million|b\\b|m\\b)?', 1) AS nums,
             regexp_extract_all(lower(regexp_replace(range_text, '[,$%]', '', 'g')),
                  '([0-9]+(?:\\.[0-9]+)?)\\s*(billion|million|b\\b|m\\b)?', 2) AS units,
             {_IDX_SQL} AS idx
      FROM estimates WHERE kind = 'guidance'),
v AS (SELECT *,
             CASE WHEN len(nums) >= 1 THEN CAST(nums[1] AS DOUBLE) * (CASE WHEN units[1] IN ('b', 'billion') THEN 1000.0 ELSE 1.0 END) END AS low,
             CASE WHEN len(nums) >= 2 THEN CAST(nums[2] AS DOUBLE) * (CASE WHEN units[2] IN ('b', 'billion') THEN 1000.0 ELSE 1.0 END)
                  WHEN len(nums) = 1 THEN CAST(nums[1] AS DOUBLE) * (CASE WHEN units[1] IN ('b', 'billion') THEN 1000.0 ELSE 1.0 END) END AS high
      FROM p),
m AS (SELECT *, (low + high) / 2 AS midpoint FROM v),
c AS (SELECT m.estimate_id, arg_max(e.value, (e.published_at, e.estimate_id)) AS cons
      FROM m JOIN estimates e ON e.kind = 'consensus' AND e.ticker = m.ticker AND e.period = m.period
           AND e.metric = m.metric AND e.published_at <= m.published_at GROUP BY 1)
SELECT m.estimate_id, m.ticker, m.period, m.metric, m.low, m.high, m.midpoint,
       CASE WHEN q.value <> 0 AND m.midpoint IS NOT NULL THEN m.midpoint / q.value - 1 END AS implied_qoq,
       CASE WHEN y.value <> 0 AND m.midpoint IS NOT NULL THEN m.midpoint / y.value - 1 END AS implied_yoy,
       m.midpoint - lag(m.midpoint) OVER (PARTITION BY m.ticker, m.period, m.metric ORDER BY m.published_at, m.estimate_id) AS vs_prior,
       m.midpoint - c.cons AS vs_consensus
FROM m
LEFT JOIN b q ON q.ticker = m.ticker AND q.metric = m.metric AND q.idx = m.idx - 1
LEFT JOIN b y ON y.ticker = m.ticker AND y.metric = m.metric AND y.idx = m.idx - 4
LEFT JOIN c ON c.estimate_id = m.estimate_id
"""


SIGNAL_FLAGS_SQL = "WITH cf AS (" + CURRENT_FACTS_SQL + f"""),
b AS (SELECT ticker, period, {_IDX_SQL} AS idx, metric, value FROM cf WHERE segment IS NULL),
w AS (SELECT ticker, period, idx,
             max(value) FILTER (WHERE metric = 'dso') AS dso,
             max(value) FILTER (WHERE metric = 'inventory_days') AS inventory_days,
             max(value) FILTER (WHERE metric = 'free_cash_flow') AS fcf,
             max(value) FILTER (WHERE metric = 'net_income') AS ni
      FROM b WHERE metric IN ('dso', 'inventory_days', 'free_cash_flow', 'net_income') GROUP BY 1, 2, 3),
w2 AS (SELECT *, CASE WHEN ni <> 0 THEN fcf / ni END AS cc FROM w),
j AS (SELECT a.ticker, a.period, a.dso, p.dso AS p_dso, a.inventory_days, p.inventory_days AS p_inv, a.cc, p.cc AS p_cc
      FROM w2 a JOIN w2 p ON p.ticker = a.ticker AND p.idx = a.idx - 1),
gm AS (""" + GUIDANCE_MATH_SQL + """),
g AS (SELECT gm.*, e.published_at,
             lag(gm.midpoint) OVER (PARTITION BY gm.ticker, gm.period, gm.metric ORDER BY e.published_at, gm.estimate_id) AS prior_mid
      FROM gm JOIN estimates e USING (estimate_id) WHERE gm.metric = 'revenue'),
cuts AS (SELECT ticker, period, arg_max(midpoint, (published_at, estimate_id)) AS value_now,
                arg_max(prior_mid, (published_at, estimate_id)) AS value_prior
         FROM g WHERE vs_prior < 0 GROUP BY 1, 2)
SELECT ticker, period, 'rising_dso' AS rule, 'red' AS flag, dso AS value_now, p_dso AS value_prior FROM j WHERE dso > p_dso
UNION ALL SELECT ticker, period, 'inventory_build', 'red', inventory_days, p_inv FROM j WHERE inventory_days > p_inv
UNION ALL SELECT ticker, period, 'better_cash_conversion', 'green', cc, p_cc FROM j WHERE cc > p_cc
UNION ALL SELECT ticker, period, 'guidance_cut', 'red', value_now, value_prior FROM cuts
"""


def guidance_outcome(estimates: DataFrame, facts: DataFrame) -> DataFrame:
    """Each guided figure beside what was then reported: above, within or below the range.

    The guidance published last counts, among those that state a figure; the ends belong to the
    range. Restated figures count with their latest value. Without a reported figure the outcome is
    NA and the surprise null.
    """
    key = ["ticker", "period", "metric"]
    parsed = {k: v.alias(k) for k, v in guidance_parse(F.col("range_text")).items()}
    ranges = estimates.where("kind = 'guidance'").select("estimate_id", "published_at", *key, *parsed.values())
    ranges = ranges.withColumn("midpoint", (F.col("low") + F.col("high")) / 2).where("midpoint is not null")
    last = F.max(F.struct("published_at", "estimate_id", "low", "high", "midpoint")).alias("g")
    reported = company_facts(facts).select(*key, F.col("value").alias("reported"))
    outcome = (
        F.when(F.col("reported").isNull(), "NA")
        .when(F.col("reported") > F.col("g.high"), "above")
        .when(F.col("reported") < F.col("g.low"), "below")
        .otherwise("within")
    )
    surprise = F.when(F.col("g.midpoint") != 0, F.try_divide("reported", F.col("g.midpoint")) - 1)
    return ranges.groupBy(*key).agg(last).join(reported, key, "left").select(
        *key, "g.estimate_id", "g.low", "g.high", "g.midpoint", "reported",
        outcome.alias("outcome"), surprise.alias("surprise"),
    )


GUIDANCE_OUTCOME_SQL = f"""
WITH g AS (SELECT m.*, row_number() OVER (PARTITION BY m.ticker, m.period, m.metric
                                          ORDER BY e.published_at DESC, m.estimate_id DESC) AS rn
           FROM ({GUIDANCE_MATH_SQL}) m JOIN estimates e USING (estimate_id) WHERE m.midpoint IS NOT NULL),
f AS (SELECT * FROM ({CURRENT_FACTS_SQL}) WHERE segment IS NULL)
SELECT g.ticker, g.period, g.metric, g.estimate_id, g.low, g.high, g.midpoint, f.value AS reported,
       CASE WHEN f.value IS NULL THEN 'NA' WHEN f.value > g.high THEN 'above' WHEN f.value < g.low THEN 'below'
            ELSE 'within' END AS outcome,
       f.value / nullif(g.midpoint, 0) - 1 AS surprise
FROM g LEFT JOIN f ON f.ticker = g.ticker AND f.period = g.period AND f.metric = g.metric WHERE g.rn = 1
"""


def annual_guidance_track(guidance: DataFrame, facts: DataFrame) -> DataFrame:
    """Full-year guidance after each quarter: the range in force, what is reached and what the rest must bring.

    In force is the last guidance with a figure that was published before the next quarter began.
    ``reached`` sums the year's quarters so far and is null if one is missing. The outcome stays 'open'
    until the fourth quarter. All four quarters come from one pass over the guidance.
    """
    key = ["ticker", "fiscal_year", "metric"]
    parsed = {k: v.alias(k) for k, v in guidance_parse(F.col("range_text")).items()}
    ranges = guidance.select("guidance_id", "published_at", *key, *parsed.values())
    midpoint = (F.col("low") + F.col("high")) / 2
    said = F.struct("published_at", "guidance_id", "low", "high", midpoint.alias("midpoint"))
    ends = {q: F.make_date(F.col("fiscal_year") + q // 4, F.lit(3 * q % 12 + 1), F.lit(1)) for q in range(1, 5)}
    known = midpoint.isNotNull()
    last = [F.max(F.when(known & (F.col("published_at") < end), said)).alias(f"g{q}") for q, end in ends.items()]
    quarter = F.substring("period", 7, 1).cast("int")
    year = company_facts(facts).groupBy("ticker", period_year("period").cast("int").alias("fiscal_year"), "metric").agg(
        *[F.max(F.when(quarter == q, F.col("value"))).alias(f"v{q}") for q in ends]
    )
    total, quarters = F.lit(0.0), []
    for q in ends:
        total = total + F.col(f"v{q}")
        quarters.append(F.struct(F.lit(q).alias("quarter"), F.col(f"g{q}").alias("g"), total.alias("reached")))
    rows = ranges.groupBy(*key).agg(*last).join(year, key, "left").select(*key, F.inline(F.array(*quarters)))
    outcome = (
        F.when(F.col("quarter") < 4, "open")
        .when(F.col("reached").isNull() | F.col("g").isNull(), "NA")
        .when(F.col("reached") > F.col("g.high"), "above")
        .when(F.col("reached") < F.col("g.low"), "below")
        .otherwise("within")
    )
    return rows.select(
        *key, "quarter", "g.guidance_id", "g.low", "g.high", "g.midpoint", "reached",
        (F.col("g.midpoint") - F.col("reached")).alias("needed"), outcome.alias("outcome"),
    )


_GUIDED = """regexp_extract_all(lower(regexp_replace(range_text, '[,$%]', '', 'g')),
                                 '([0-9]+(?:\\.[0-9]+)?)\\s*(billion|million|b\\b|m\\b)?', {group})"""

ANNUAL_GUIDANCE_TRACK_SQL = f"""
WITH p AS (SELECT *, {_GUIDED.format(group=1)} AS nums, {_GUIDED.format(group=2)} AS units FROM annual_guidance),
v AS (SELECT *, list_transform(list_zip(nums, units),
                               lambda x: x[1]::DOUBLE * CASE WHEN x[2] IN ('b', 'billion') THEN 1000.0 ELSE 1.0 END) AS x FROM p),
m AS (SELECT *, x[1] AS low, coalesce(x[2], x[1]) AS high, (x[1] + coalesce(x[2], x[1])) / 2 AS midpoint FROM v),
k AS (SELECT * FROM (SELECT DISTINCT ticker, fiscal_year, metric FROM annual_guidance), range(1, 5) r(quarter)),
g AS (SELECT k.*, m.guidance_id, m.low, m.high, m.midpoint,
             row_number() OVER (PARTITION BY k.ticker, k.fiscal_year, k.metric, k.quarter
                                ORDER BY m.published_at DESC NULLS LAST, m.guidance_id DESC) AS rn
      FROM k LEFT JOIN m ON m.ticker = k.ticker AND m.fiscal_year = k.fiscal_year AND m.metric = k.metric
           AND m.midpoint IS NOT NULL
           AND m.published_at < make_date(k.fiscal_year, 1, 1) + to_months((3 * k.quarter)::INT)),
f AS (SELECT ticker, metric, substr(period, 1, 4)::INT AS fiscal_year, substr(period, 7, 1)::INT AS q, value
      FROM ({CURRENT_FACTS_SQL}) WHERE segment IS NULL AND value IS NOT NULL),
t AS (SELECT g.*, (SELECT CASE WHEN count(*) = g.quarter THEN sum(value) END FROM f
                   WHERE f.ticker = g.ticker AND f.metric = g.metric AND f.fiscal_year = g.fiscal_year AND f.q <= g.quarter) AS reached
      FROM g WHERE rn = 1)
SELECT ticker, fiscal_year, metric, quarter::INT AS quarter, guidance_id, low, high, midpoint, reached,
       midpoint - reached AS needed,
       CASE WHEN quarter < 4 THEN 'open' WHEN reached IS NULL OR midpoint IS NULL THEN 'NA' WHEN reached > high THEN 'above'
            WHEN reached < low THEN 'below' ELSE 'within' END AS outcome
FROM t
"""
