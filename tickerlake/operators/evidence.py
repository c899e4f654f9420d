"""Where management stated a reported figure: spoken names and numbers in call turns, matched to the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.facts import CURRENT_FACTS_SQL, company_facts
from tickerlake.operators.transcripts import TRANSCRIPT_SEGMENT_SQL, transcript_segment

# What management calls each metric.
SPOKEN_NAMES = {
    "revenue": "revenue",
    "earnings per share": "eps_diluted",
    "gross margin": "gross_margin",
    "operating margin": "operating_margin",
    "free cash flow": "free_cash_flow",
    "net income": "net_income",
    "days sales outstanding": "dso",
    "inventory days": "inventory_days",
    "capital expenditures": "capex",
}
_NAMES = rf"\b({'|'.join(SPOKEN_NAMES)})\b"
_NUMBER = r"([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)(\s*billion\b)?"


def stated_figures(turns: DataFrame) -> DataFrame:
    """Every number that a turn states for a metric: doc_id, turn, place, metric, citation, ``stated`` (in the
    facts' units) and ``slack``, half a unit of its last spoken digit.

    A name states the first number after it in its turn, unless another name comes first. Turns are
    cut before each name, so every piece holds one name and no turn leaves its task.
    """
    piece = F.posexplode(F.split("text", f"(?i)(?={_NAMES})", -1)).alias("place", "piece")
    found = turns.select("doc_id", "turn", "citation", piece)
    part = lambda n: F.regexp_extract("piece", f"(?i)^{_NAMES}[^0-9]*{_NUMBER}", n)
    metric = F.create_map(*[F.lit(x) for pair in SPOKEN_NAMES.items() for x in pair])[F.lower(part(1))]
    number = F.regexp_replace(part(2), ",", "")
    decimals = F.char_length(F.regexp_extract(number, r"\.([0-9]+)", 1))
    unit = F.when(part(3) == "", 1).otherwise(1000).cast("decimal(4,0)")
    half = F.concat(F.lit("0."), F.repeat(F.lit("0"), decimals), F.lit("5"))
    return found.where(part(2) != "").select(
        "doc_id", "turn", "place", "citation", metric.alias("metric"),
        (number.cast("decimal(24,10)") * unit).alias("stated"), (half.cast("decimal(12,11)") * unit).alias("slack"),
    )


def figure_evidence(calls: DataFrame, facts: DataFrame) -> DataFrame:
    """Each company figure of a call's quarter with the turn that states it.

    A statement supports a figure that it rounds to. ``status`` is 'supported', 'differs' (only other
    numbers were stated) or 'unstated'; ``stated`` and ``citation`` come from the first supporting
    statement, else from the first one.
    """
    figures = company_facts(facts).where("value is not null").select("ticker", "period", "metric", "value")
    figures = calls.select("doc_id", "ticker", "period").join(figures, ["ticker", "period"])
    value = F.col("value").cast("decimal(24,10)")
    differs = F.abs(value - F.col("stated")) > F.col("slack")
    first = F.min(F.when(F.col("stated").isNotNull(), F.struct(differs.alias("differs"), "turn", "place", "stated", "citation")))
    found = figures.join(stated_figures(transcript_segment(calls)), ["doc_id", "metric"], "left")
    status = F.when(F.col("f").isNull(), "unstated").when(F.col("f.differs"), "differs").otherwise("supported")
    return found.groupBy("doc_id", "metric", "ticker", "period", "value").agg(first.alias("f")).select(
        "doc_id", "ticker", "period", "metric", "value", status.alias("status"),
        F.col("f.stated").cast("double").alias("stated"), F.col("f.citation").alias("citation"),
    )


_METRIC_CASE = "CASE lower(m.name) " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SPOKEN_NAMES.items()) + " END"

FIGURE_EVIDENCE_SQL = f"""
WITH seg AS ({TRANSCRIPT_SEGMENT_SQL.replace("FROM call_transcripts", "FROM results_calls")}),
piece AS (SELECT doc_id, turn, citation, unnest(list_zip(p, range(len(p)))) AS z
          FROM (SELECT *, string_split(regexp_replace(text, '{_NAMES}', chr(1) || '\\1', 'gi'), chr(1)) AS p FROM seg)),
said AS (SELECT doc_id, turn, citation, z[2] AS place,
                regexp_extract(z[1], '(?i)^{_NAMES}[^0-9]*{_NUMBER}', ['name', 'number', 'billion']) AS m FROM piece),
num AS (SELECT doc_id, turn, place, citation, {_METRIC_CASE} AS metric,
               CASE WHEN m.billion = '' THEN 1 ELSE 1000 END AS unit, replace(m.number, ',', '') AS number
        FROM said WHERE m.number <> ''),
st AS (SELECT *, number::DECIMAL(24,10) * unit AS stated,
              ('0.' || repeat('0', length(split_part(number, '.', 2))) || '5')::DECIMAL(12,11) * unit AS slack FROM num),
f AS (SELECT c.doc_id, c.ticker, c.period, x.metric, x.value
      FROM results_calls c JOIN ({CURRENT_FACTS_SQL}) x ON x.ticker = c.ticker AND x.period = c.period
      WHERE x.segment IS NULL AND x.value IS NOT NULL),
j AS (SELECT f.*, st.stated, st.citation, abs(f.value::DECIMAL(24,10) - st.stated) > st.slack AS differs,
             row_number() OVER (PARTITION BY f.doc_id, f.metric
                                ORDER BY abs(f.value::DECIMAL(24,10) - st.stated) > st.slack, st.turn, st.place) AS rn
      FROM f LEFT JOIN st ON st.doc_id = f.doc_id AND st.metric = f.metric)
SELECT doc_id, ticker, period, metric, value,
       CASE WHEN stated IS NULL THEN 'unstated' WHEN differs THEN 'differs' ELSE 'supported' END AS status,
       stated::DOUBLE AS stated, citation
FROM j WHERE rn = 1
"""
