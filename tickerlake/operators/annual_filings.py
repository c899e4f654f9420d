"""Annual filings by section: cited answers from them, and how a company's risk factors change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlake.operators import retrieval
from tickerlake.operators.ledger import latest_per_key
from tickerlake.operators.research import SCOPE_GUARD_SQL

# A line that opens a section of an annual filing.
HEADING = r"(?i)^item [0-9]+[a-z]?\."
RISK_HEADING = r"(?i)^item 1a\."


def latest_filings(filings: DataFrame, *key: str) -> DataFrame:
    """The filing of each key that counts: latest year, then latest filing date, then greatest id."""
    order = [c for c in ("fiscal_year", "filed_on", "doc_id") if c not in key]
    return latest_per_key(filings, list(key), order)


def sections(filings: DataFrame) -> DataFrame:
    """One row per section, with the filing's columns but ``text``: its ``heading`` (null before the first one) and
    ``lines``, an array of (line number from 1, words).

    Sections are cut inside each filing's own array of lines, so filings aren't shuffled.
    """
    lines = F.transform(F.split("text", "\n", -1), lambda x, n: F.struct((n + 1).alias("line"), x.alias("words")))
    top = F.array(F.struct(F.lit(0).alias("line"), F.lit(None).cast("string").alias("words")))
    heads = F.concat(top, F.filter("_lines", lambda x: x["words"].rlike(HEADING)))

    def section(head, n):
        end = F.coalesce(F.get("_heads", n + 1)["line"], F.size("_lines") + 1)
        own = F.slice("_lines", head["line"] + 1, F.greatest(end - head["line"] - 1, F.lit(0)))
        return F.struct(head["words"].alias("heading"), own.alias("lines"))

    rows = filings.withColumn("_lines", lines).withColumn("_heads", heads)
    kept = [c for c in filings.columns if c != "text"]
    return rows.select(*kept, F.inline(F.transform("_heads", section)))


def section_citations(questions: DataFrame, scope: DataFrame, filings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best lines of each named company's latest annual filing, with document, section and line.

    One search per question and company of ``scope``; a search without a hit gives one row with
    ``found`` false. Only filings of named companies are cut and embedded.
    """
    named = scope.select("question_id", F.explode("companies").alias("ticker"))
    own = latest_filings(filings.join(named.select("ticker").distinct(), "ticker", "left_semi"), "ticker")
    lines = sections(own).select("ticker", "doc_id", F.trim("heading").alias("section"), F.explode("lines").alias("x"))
    lines = lines.select("ticker", "doc_id", "section", F.col("x.line").cast("int").alias("chunk_index"), "x.words")
    lines = lines.where(F.col("words").rlike(r"\S")).withColumn("embedding", retrieval.hashed_embedding("words"))
    # Texts are joined, not vectors: a table that is small as texts would be broadcast as vectors of many times its size.
    searches = named.join(questions.select("question_id", "text"), "question_id")
    searches = searches.select("question_id", "ticker", retrieval.hashed_embedding("text").alias("vec"))
    found = retrieval.block_candidates(searches, lines, k, group="ticker", decimals=9).withColumnRenamed("group", "ticker")
    hits = retrieval.best_k(found, k, "question_id", "ticker")
    hits = hits.join(lines.select("ticker", "chunk_index", "section"), ["ticker", "chunk_index"])
    return named.join(hits, ["question_id", "ticker"], "left").select(
        "question_id", "ticker", "rank", "doc_id", "section", F.col("chunk_index").alias("passage"), "score",
        F.col("rank").isNotNull().alias("found"),
    )


_SECTION_LINES_SQL = """
l AS (SELECT {columns}, unnest(list_zip(string_split(text, chr(10)), range(1, len(string_split(text, chr(10))) + 1))) AS z
      FROM {source}),
h AS (SELECT {columns}, z[1] AS words, z[2]::INT AS line, regexp_matches(z[1], '(?i)^item [0-9]+[a-z]?\\.') AS head FROM l),
s AS (SELECT *, last_value(CASE WHEN head THEN words END IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY line) AS heading
      FROM h)"""

SECTION_CITATIONS_SQL = f"""
WITH g AS ({SCOPE_GUARD_SQL}),
n AS (SELECT question_id, unnest(companies) AS ticker FROM g),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC, filed_on DESC, doc_id DESC)
                            AS rn FROM annual_filings) WHERE rn = 1 AND ticker IN (SELECT ticker FROM n)),
{_SECTION_LINES_SQL.format(columns="ticker, doc_id", source="f")},
e AS (SELECT ticker, doc_id, line, trim(heading) AS section, {retrieval._embedding_sql("words")} AS v
      FROM s WHERE NOT head AND regexp_matches(words, '\\S')),
q AS (SELECT question_id, {retrieval._embedding_sql("text")} AS v FROM questions),
p AS (SELECT n.question_id, e.*, round(list_inner_product(q.v::DOUBLE[], e.v::DOUBLE[])
             / nullif(sqrt(list_inner_product(q.v::DOUBLE[], q.v::DOUBLE[]) * list_inner_product(e.v::DOUBLE[], e.v::DOUBLE[])), 0),
             9) AS score
      FROM n JOIN q USING (question_id) JOIN e ON e.ticker = n.ticker),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id, ticker ORDER BY score DESC, line)::INT AS rank
      FROM p WHERE score > 0)
SELECT n.question_id, n.ticker, r.rank, r.doc_id, r.section, r.line AS passage, r.score, r.rank IS NOT NULL AS found
FROM n LEFT JOIN r ON r.question_id = n.question_id AND r.ticker = n.ticker AND r.rank <= 5
"""


def _labelled(risks: Column, change: str) -> Column:
    return F.transform(risks, lambda r: F.struct(r.alias("risk"), F.lit(change).alias("change")))


def risk_factor_changes(filings: DataFrame) -> DataFrame:
    """Risk factors added, dropped or kept between each annual filing and the company's one before.

    A risk is the title of a ``- `` line in a section headed Item 1A. Filings without such a section don't count;
    of several for one year the latest does. The first filing of a company gives no rows.
    """
    latest = latest_filings(filings.where(F.concat(F.lit("\n"), "text").rlike(r"(?i)\nitem 1a\.")), "ticker", "fiscal_year")
    risky = sections(latest).where(F.col("heading").rlike(RISK_HEADING))
    bullets = F.filter(F.transform("lines", lambda x: x["words"]), lambda w: w.startswith("- "))
    title = lambda w: F.trim(F.regexp_replace(F.lower(F.regexp_extract(w, r"(?s)^- ([^.]*)", 1)), r"\s+", " "))
    titles = F.filter(F.transform(bullets, title), lambda t: t != "")
    years = risky.groupBy("ticker", "fiscal_year").agg(F.array_distinct(F.flatten(F.collect_list(titles))).alias("new"))
    before = Window.partitionBy("ticker").orderBy("fiscal_year")  # one row per filing
    pairs = years.withColumns({"old": F.lag("new").over(before), "prior_year": F.lag("fiscal_year").over(before)})
    changes = F.concat(
        _labelled(F.array_except("new", "old"), "added"),
        _labelled(F.array_except("old", "new"), "dropped"),
        _labelled(F.array_intersect("new", "old"), "kept"),
    )
    rows = pairs.where("prior_year is not null").select("ticker", "fiscal_year", "prior_year", F.inline(changes))
    return rows.select("ticker", "fiscal_year", "risk", "prior_year", "change")


RISK_FACTOR_CHANGES_SQL = f"""
WITH {_SECTION_LINES_SQL.format(columns="ticker, fiscal_year, filed_on, doc_id", source="annual_filings").strip()},
r AS (SELECT * FROM s WHERE regexp_matches(heading, '(?i)^item 1a\\.')),
f AS (SELECT ticker, fiscal_year, arg_max(doc_id, (filed_on, doc_id)) AS doc_id FROM r GROUP BY 1, 2),
y AS (SELECT *, lag(fiscal_year) OVER w AS prior_year, lag(doc_id) OVER w AS prior_doc FROM f
      WINDOW w AS (PARTITION BY ticker ORDER BY fiscal_year)),
t AS (SELECT DISTINCT doc_id, trim(regexp_replace(lower(regexp_extract(words, '^- ([^.]*)', 1)), '\\s+', ' ', 'g')) AS risk
      FROM r WHERE starts_with(words, '- ')),
n AS (SELECT y.*, t.risk FROM y JOIN t USING (doc_id) WHERE t.risk <> '' AND y.prior_year IS NOT NULL),
o AS (SELECT y.*, t.risk FROM y JOIN t ON t.doc_id = y.prior_doc WHERE t.risk <> '')
SELECT coalesce(n.ticker, o.ticker) AS ticker, coalesce(n.fiscal_year, o.fiscal_year) AS fiscal_year,
       coalesce(n.risk, o.risk) AS risk, coalesce(n.prior_year, o.prior_year) AS prior_year,
       CASE WHEN o.risk IS NULL THEN 'added' WHEN n.risk IS NULL THEN 'dropped' ELSE 'kept' END AS change
FROM n FULL JOIN o ON o.doc_id = n.doc_id AND o.risk = n.risk
"""
