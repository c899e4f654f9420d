"""Questions about single companies: passages from their own documents, figures with their source,
and a brief on each holding.

Company names in questions come from ``research.scope_guard``; tickers are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.periods import period_index
from tickerlake.operators import facts, filings, market, research, retrieval, transcripts

# Words that narrow a search to kinds of document.
TYPE_CUES = {
    "10-k": ["10-K"],
    "10-q": ["10-Q"],
    "annual": ["10-K", "annual_report"],
    "release": ["press_release"],
    "call": ["earnings_call"],
}
# Words that narrow a search to the company's newest period.
RECENT_CUES = ["latest", "recent", "last"]
# Words that ask for a figure of the latest annual filing.
FIGURE_CUES = {
    "revenue": "total_revenue",
    "revenues": "total_revenue",
    "income": "net_income",
    "r&d": "r_and_d_expense",
    "debt": "long_term_debt",
    "cash": "cash_and_cash_equivalents",
    "employees": "total_employees",
}


def _any_of(tokens: str, words: list[str]) -> Column:
    return F.arrays_overlap(tokens, F.array(*[F.lit(w) for w in words]))


def _shelf(ticker, doc_type, period) -> Column:
    """The set of documents that a search looks through; the ticker stands last, as it is free text."""
    return F.concat_ws("|", doc_type, period, ticker)


def company_passages(questions: DataFrame, scope: DataFrame, corpus: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best chunks for each company that a question names, from its own documents only.

    Words of the question narrow the search to kinds of document and to the company's newest period
    of each kind. Chunks stand on up to four shelves (all or one kind, all or newest period), and a
    search visits just the shelves it needs. A search without a hit gives one row with ``found`` false.
    """
    named = questions.join(scope.where(F.size("companies") > 0).select("question_id", "companies"), "question_id")
    kinds = F.array_distinct(F.flatten(F.array(*[
        F.when(F.array_contains("_tok", cue), F.array(*[F.lit(t) for t in types])).otherwise(F.array().cast("array<string>"))
        for cue, types in TYPE_CUES.items()
    ])))
    searches = (
        named.select("question_id", "companies", research.cue_tokens().alias("_tok"),
                     retrieval.hashed_embedding("text").alias("vec"))
        .select("question_id", "vec", "companies", kinds.alias("_kinds"),
                F.when(_any_of("_tok", RECENT_CUES), "newest").otherwise("all").alias("_period"))
        .withColumn("_kinds", F.when(F.size("_kinds") == 0, F.array(F.lit("all"))).otherwise(F.col("_kinds")))
        .withColumn("ticker", F.explode("companies"))
        .withColumn("_kind", F.explode("_kinds"))
        .select("question_id", "vec", _shelf("ticker", "_kind", "_period").alias("shelf"))
    )

    companies = scope.select(F.explode("companies").alias("ticker")).distinct()
    own = corpus.join(companies, "ticker", "left_semi")
    newest = own.groupBy("ticker", "doc_type").agg(F.max("period").alias("_newest"))
    own = own.join(newest, ["ticker", "doc_type"]).withColumn("newest", F.col("period") == F.col("_newest"))
    periods = F.when(F.col("newest"), F.array(F.lit("all"), F.lit("newest"))).otherwise(F.array(F.lit("all")))
    chunks = retrieval.doc_chunk(own, keep=("newest",)).withColumn("embedding", retrieval.hashed_embedding("text"))
    shelved = (
        retrieval.packed_vectors(chunks)
        .select("doc_id", "chunk_index", "packed", "ticker", "doc_type", F.explode(periods).alias("_period"))
        .withColumn("_kind", F.explode(F.array(F.lit("all"), F.col("doc_type"))))
        .select("doc_id", "chunk_index", "packed", _shelf("ticker", "_kind", "_period").alias("shelf"))
    )
    candidates = retrieval.block_candidates(searches, shelved, k, group="shelf")
    candidates = candidates.withColumn("ticker", F.split("group", r"\|", 3)[2])
    hits = retrieval.best_k(candidates, k, "question_id", "ticker")
    return (
        scope.select("question_id", F.explode("companies").alias("ticker"))
        .join(hits, ["question_id", "ticker"], "left")
        .select("question_id", "ticker", "rank", "doc_id", "chunk_index", "score", F.col("rank").isNotNull().alias("found"))
    )


def best_passages(passages: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best hits per question over all its companies, ranked anew."""
    return retrieval.best_k(passages.where("found").drop("rank"), k, "question_id")


def question_figures(questions: DataFrame, scope: DataFrame, coverage: DataFrame, prices: DataFrame, docs: DataFrame) -> DataFrame:
    """The figures each question asks for, per company, with the filing they come from.

    A question about the group asks for every covered company. Filing figures come from the latest
    annual filing only and are null when it lacks them. 'Highest' or 'max' asks for the greatest
    close instead of the last one, within the last twelve months if the question speaks of months.
    """
    covered = coverage.select("ticker")
    everyone = F.broadcast(coverage.agg(F.collect_set("ticker").alias("_all")))  # one row, one entry per covered company
    price = F.when(_any_of("_tok", ["highest", "max"]), F.when(F.array_contains("_tok", "months"), "peak_price")
                   .otherwise("max_price")).otherwise("last_price")
    metrics = F.array_distinct(F.array_compact(F.array(
        *[F.when(F.array_contains("_tok", cue), F.lit(metric)) for cue, metric in FIGURE_CUES.items()],
        F.when(_any_of("_tok", ["price", "prices"]), price),
    )))
    asked = (
        questions.select("question_id", research.cue_tokens().alias("_tok"))
        .select("question_id", metrics.alias("_metrics")).where(F.size("_metrics") > 0)
        .join(scope.where("in_scope"), "question_id")
        .join(everyone)
        .withColumn("ticker", F.explode(F.when(F.col("names_group"), F.col("_all")).otherwise(F.col("companies"))))
        .select("question_id", "ticker", F.explode("_metrics").alias("metric"))
    )

    annual = filings.latest_annual_figures(docs.join(covered, "ticker", "left_semi"))
    reported = annual.select("ticker", "doc_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in dict.fromkeys(FIGURE_CUES.values())
    ])).alias("f")).select("ticker", "f.metric", "f.value", "doc_id")

    as_of = market.latest_date(prices)
    closes = prices.join(covered, prices["company_name"] == covered["ticker"], "left_semi")
    priced = (
        market.latest_snapshot(closes).select("company_name", F.lit("last_price").alias("metric"), F.col("price_close").alias("value"))
        .unionByName(market.peak_close(closes, as_of).select(
            "company_name", F.lit("peak_price").alias("metric"), F.col("peak_close").alias("value")))
        .unionByName(closes.groupBy("company_name").agg(F.max("price_close").alias("value")).withColumn("metric", F.lit("max_price")))
        .select(F.col("company_name").alias("ticker"), "metric", "value", F.lit(None).cast("bigint").alias("doc_id"))
    )
    found = asked.join(reported.unionByName(priced), ["ticker", "metric"], "left")
    named = F.when(F.col("metric") == "peak_price", "max_price").otherwise(F.col("metric"))
    return found.select("question_id", "ticker", named.alias("metric"), "value", "doc_id")


def position_brief(
    coverage: DataFrame, prices: DataFrame, docs: DataFrame, calls: DataFrame, reported: DataFrame, estimates: DataFrame
) -> DataFrame:
    """One row per covered company on whether the holding is at risk: its price against the peak of
    twelve months, debt to cash, headwinds named in the latest call, the revenue growth guided for
    the next quarter and the red flags of the call's quarter. What is missing is null or an empty list."""
    covered = coverage.select("ticker")
    as_of = market.latest_date(prices)
    closes = prices.join(covered, prices["company_name"] == covered["ticker"], "left_semi")
    last = market.latest_snapshot(closes).select(F.col("company_name").alias("ticker"), F.col("price_close").alias("last_close"))
    peak = market.peak_close(closes, as_of).select(F.col("company_name").alias("ticker"), "peak_close")
    debt = filings.debt_vs_cash(docs.join(covered, "ticker", "left_semi")).select("ticker", "debt_to_cash")

    own_calls = calls.join(covered, "ticker", "left_semi")
    latest = own_calls.groupBy("ticker").agg(F.max(F.struct("period", "call_date", "doc_id")).alias("c")).select(
        "ticker", F.col("c.doc_id").alias("call_id"), F.col("c.period").alias("call_period")
    )
    turns = transcripts.transcript_segment(own_calls.join(latest, F.col("doc_id") == F.col("call_id"), "left_semi"))
    headwinds = transcripts.commentary_themes(turns).where("theme = 'headwind'").select(
        F.col("doc_id").alias("call_id"), F.col("citations").alias("headwinds")
    )

    guided = estimates.join(covered, "ticker", "left_semi").where("metric = 'revenue'")
    revenue = reported.join(covered, "ticker", "left_semi")
    outlook = (
        facts.guidance_math(guided, revenue).join(guided.select("estimate_id", "published_at"), "estimate_id")
        .groupBy("ticker", period_index("period").alias("_next"))
        .agg(F.max(F.struct("published_at", "estimate_id", "implied_yoy")).alias("g"))
        .select("ticker", "_next", F.col("g.implied_yoy").alias("revenue_outlook"))
    )
    flags = (
        facts.signal_flags(revenue, guided).where("flag = 'red'").groupBy("ticker", F.col("period").alias("call_period"))
        .agg(F.sort_array(F.collect_set("rule")).alias("red_flags"))
    )

    none = F.array().cast("array<string>")
    return (
        covered.join(last, "ticker", "left").join(peak, "ticker", "left").join(debt, "ticker", "left")
        .join(latest, "ticker", "left").join(headwinds, "call_id", "left")
        .withColumn("_next", period_index("call_period") + 1).join(outlook, ["ticker", "_next"], "left")
        .join(flags, ["ticker", "call_period"], "left")
        .select(
            "ticker", "last_close", (F.try_divide("last_close", "peak_close") - 1).alias("from_peak"), "debt_to_cash",
            "call_id", "call_period", F.coalesce("headwinds", none).alias("headwinds"), "revenue_outlook",
            F.coalesce("red_flags", none).alias("red_flags"),
        )
    )


_CUES_SQL = "coalesce(list_filter(regexp_split_to_array(lower(text), '[^\\pL\\pN&\\-]+'), lambda x: x <> ''), [])"

COMPANY_PASSAGES_SQL = f"""
WITH sg AS ({research.SCOPE_GUARD_SQL}),
s AS (SELECT question_id, unnest(companies) AS ticker FROM sg),
tok AS (SELECT question_id, {_CUES_SQL} AS t FROM questions),
want AS (SELECT question_id, list_has_any(t, ['latest', 'recent', 'last']) AS recent,
                list_concat(CASE WHEN list_contains(t, '10-k') THEN ['10-K'] ELSE [] END,
                            CASE WHEN list_contains(t, '10-q') THEN ['10-Q'] ELSE [] END,
                            CASE WHEN list_contains(t, 'annual') THEN ['10-K', 'annual_report'] ELSE [] END,
                            CASE WHEN list_contains(t, 'release') THEN ['press_release'] ELSE [] END,
                            CASE WHEN list_contains(t, 'call') THEN ['earnings_call'] ELSE [] END) AS kinds FROM tok),
docs AS (SELECT *, period = max(period) OVER (PARTITION BY ticker, doc_type) AS newest FROM ({filings.CORPUS_UNION_SQL})),
ce AS ({retrieval.CHUNK_EMBED_SQL}),
qc AS (SELECT question_id, {retrieval._embedding_sql('text')} AS cnt FROM questions),
sc AS (SELECT s.question_id, s.ticker, ce.doc_id, ce.chunk_index,
              round(list_inner_product(qc.cnt::DOUBLE[], ce.embedding)
                    / nullif(sqrt(list_inner_product(qc.cnt::DOUBLE[], qc.cnt::DOUBLE[])), 0), 12) AS score
       FROM s JOIN want USING (question_id) JOIN qc USING (question_id) JOIN docs ON docs.ticker = s.ticker
         AND (len(kinds) = 0 OR list_contains(kinds, docs.doc_type)) AND (NOT recent OR docs.newest)
       JOIN ce ON ce.doc_id = docs.doc_id),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id, ticker ORDER BY score DESC, doc_id, chunk_index) AS rk
      FROM sc WHERE score > 0)
SELECT s.question_id, s.ticker, rk::INT AS rank, doc_id, chunk_index::INT AS chunk_index, score, rk IS NOT NULL AS found
FROM s LEFT JOIN (SELECT * FROM r WHERE rk <= 5) r ON r.question_id = s.question_id AND r.ticker = s.ticker
"""

QUESTION_FIGURES_SQL = f"""
WITH sg AS ({research.SCOPE_GUARD_SQL}),
s AS (SELECT question_id, unnest(CASE WHEN names_group THEN (SELECT list(ticker) FROM coverage) ELSE companies END) AS ticker FROM sg),
tok AS (SELECT question_id, {_CUES_SQL} AS t FROM questions),
m AS (SELECT question_id, 'total_revenue' AS metric, 'total_revenue' AS source FROM tok WHERE list_has_any(t, ['revenue', 'revenues'])
      UNION ALL SELECT question_id, 'net_income', 'net_income' FROM tok WHERE list_contains(t, 'income')
      UNION ALL SELECT question_id, 'r_and_d_expense', 'r_and_d_expense' FROM tok WHERE list_contains(t, 'r&d')
      UNION ALL SELECT question_id, 'long_term_debt', 'long_term_debt' FROM tok WHERE list_contains(t, 'debt')
      UNION ALL SELECT question_id, 'cash_and_cash_equivalents', 'cash_and_cash_equivalents' FROM tok WHERE list_contains(t, 'cash')
      UNION ALL SELECT question_id, 'total_employees', 'total_employees' FROM tok WHERE list_contains(t, 'employees')
      UNION ALL SELECT question_id, CASE WHEN list_has_any(t, ['highest', 'max']) THEN 'max_price' ELSE 'last_price' END,
                       CASE WHEN NOT list_has_any(t, ['highest', 'max']) THEN 'last' WHEN list_contains(t, 'months') THEN 'peak' ELSE 'max' END
                FROM tok WHERE list_has_any(t, ['price', 'prices'])),
fx AS (SELECT * FROM ({filings.LATEST_ANNUAL_FIGURES_SQL} SELECT * FROM fx)),
v AS (SELECT ticker, 'total_revenue' AS source, total_revenue::DOUBLE AS value, doc_id FROM fx
      UNION ALL SELECT ticker, 'net_income', net_income, doc_id FROM fx
      UNION ALL SELECT ticker, 'r_and_d_expense', r_and_d_expense, doc_id FROM fx
      UNION ALL SELECT ticker, 'long_term_debt', long_term_debt, doc_id FROM fx
      UNION ALL SELECT ticker, 'cash_and_cash_equivalents', cash_and_cash_equivalents, doc_id FROM fx
      UNION ALL SELECT ticker, 'total_employees', total_employees, doc_id FROM fx
      UNION ALL SELECT company_name, 'last', price_close, NULL FROM ({market.LATEST_SNAPSHOT_SQL})
      UNION ALL SELECT company_name, 'peak', peak_close, NULL FROM ({market.PEAK_CLOSE_SQL})
      UNION ALL SELECT company_name, 'max', max(price_close), NULL FROM daily_prices GROUP BY 1)
SELECT s.question_id, s.ticker, m.metric, v.value, v.doc_id
FROM s JOIN m USING (question_id) LEFT JOIN v ON v.ticker = s.ticker AND v.source = m.source
"""

POSITION_BRIEF_SQL = f"""
WITH lc AS (SELECT ticker, doc_id, period FROM (
              SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY period DESC, call_date DESC, doc_id DESC) AS rn
              FROM call_transcripts) WHERE rn = 1),
th AS (SELECT doc_id, citations FROM ({transcripts.COMMENTARY_THEMES_SQL}) WHERE theme = 'headwind'),
gm AS (SELECT g.ticker, g.period, arg_max([g.implied_yoy], (e.published_at, g.estimate_id))[1] AS yoy
       FROM ({facts.GUIDANCE_MATH_SQL}) g JOIN estimates e USING (estimate_id) WHERE g.metric = 'revenue' GROUP BY 1, 2),
fl AS (SELECT ticker, period, list_sort(list(DISTINCT rule)) AS rules FROM ({facts.SIGNAL_FLAGS_SQL}) WHERE flag = 'red' GROUP BY 1, 2)
SELECT c.ticker, ls.price_close AS last_close, ls.price_close / nullif(pk.peak_close, 0) - 1 AS from_peak, dc.debt_to_cash,
       lc.doc_id AS call_id, lc.period AS call_period, coalesce(th.citations, []) AS headwinds, gm.yoy AS revenue_outlook,
       coalesce(fl.rules, []) AS red_flags
FROM coverage c
LEFT JOIN ({market.LATEST_SNAPSHOT_SQL}) ls ON ls.company_name = c.ticker
LEFT JOIN ({market.PEAK_CLOSE_SQL}) pk ON pk.company_name = c.ticker
LEFT JOIN ({filings.DEBT_VS_CASH_SQL}) dc ON dc.ticker = c.ticker
LEFT JOIN lc ON lc.ticker = c.ticker
LEFT JOIN th ON th.doc_id = lc.doc_id
LEFT JOIN gm ON gm.ticker = c.ticker AND gm.period = CASE WHEN substr(lc.period, 7, 1) = '4'
     THEN (substr(lc.period, 1, 4)::INT + 1)::VARCHAR || '-Q1' ELSE substr(lc.period, 1, 6) || (substr(lc.period, 7, 1)::INT + 1)::VARCHAR END
LEFT JOIN fl ON fl.ticker = c.ticker AND fl.period = lc.period
"""
