"""Earnings call transcripts: speaker turns with citations, and management themes per call.

A transcript is lines of ``[Role, HH:MM:SS] words``; a line without the prefix continues the
previous turn. Turns are cut with one regular-expression split per document, so segmenting needs
no shuffle: every turn stays in the task that read its document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_PREFIX = r"\[([^,\]\n]+), ([0-9]{2}):([0-9]{2}):([0-9]{2})\]"
_STARTS_TURN = r"^" + TURN_PREFIX + r" ?"
_SPLIT_BEFORE_TURN = r"\n(?=" + TURN_PREFIX + r")"


def transcript_segment(calls: DataFrame) -> DataFrame:
    """One row per turn: doc_id, ticker, period, turn (1-based; 0 for lines before the first
    prefix), role, start_time, start_seconds, text (first line's rest plus continuation lines) and
    the citation tag '[Role, HH:MM:SS]'."""
    pieces = calls.select(
        "doc_id", "ticker", "period",
        F.col("text").rlike(_STARTS_TURN).alias("_lead"),
        F.posexplode(F.split(F.col("text"), _SPLIT_BEFORE_TURN, -1)).alias("_pos", "_piece"),
    )
    piece = F.col("_piece")
    is_turn = (F.col("_pos") > 0) | F.col("_lead")
    role = F.when(is_turn, F.regexp_extract(piece, _STARTS_TURN, 1))
    hh, mm, ss = (F.regexp_extract(piece, _STARTS_TURN, i) for i in (2, 3, 4))
    start_time = F.when(is_turn, F.concat_ws(":", hh, mm, ss))
    seconds = F.when(is_turn, (hh.cast("int") * 3600 + mm.cast("int") * 60 + ss.cast("int")))
    body = F.when(is_turn, F.regexp_replace(piece, _STARTS_TURN, "")).otherwise(piece)
    turn = (F.col("_pos") + F.when(F.col("_lead"), 1).otherwise(0)).cast("int")
    return pieces.select(
        "doc_id", "ticker", "period", turn.alias("turn"), role.alias("role"), start_time.alias("start_time"),
        seconds.cast("int").alias("start_seconds"), body.alias("text"),
        F.when(is_turn, F.concat(F.lit("["), role, F.lit(", "), start_time, F.lit("]"))).alias("citation"),
    )


# Management themes and the phrases that signal them.
THEME_LEXICON = {
    "growth_driver": ["strong demand", "customer adoption", "record backlog", "new launch"],
    "headwind": ["competition", "pricing pressure", "supply constraints", "regulatory scrutiny"],
    "cost_capex": ["capital expenditures", "data center buildout", "operating expense discipline"],
    "capital_allocation": ["share repurchase", "dividend increase", "net cash position"],
}


def _phrase_pattern(phrases: list[str]) -> str:
    return r"(?i)\b(" + "|".join(phrases) + r")\b"


def turn_themes(turns: DataFrame, lexicon: dict[str, list[str]] | None = None) -> DataFrame:
    """Adds ``themes``: the themes whose phrases occur in the turn as whole words, any case."""
    lexicon = lexicon or THEME_LEXICON
    tags = [F.when(F.col("text").rlike(_phrase_pattern(p)), F.lit(t)) for t, p in lexicon.items()]
    return turns.withColumn("themes", F.array_compact(F.array(*tags)))


def commentary_themes(turns: DataFrame, lexicon: dict[str, list[str]] | None = None) -> DataFrame:
    """Per call and theme: ticker, period, number of turns and their distinct citations in time order."""
    tagged = turn_themes(turns, lexicon).select(
        "doc_id", "ticker", "period", "start_seconds", "citation", F.explode("themes").alias("theme")
    )
    agg = tagged.groupBy("doc_id", "theme").agg(
        F.first("ticker").alias("ticker"), F.first("period").alias("period"),
        F.count(F.lit(1)).alias("turns"),
        F.array_sort(F.collect_set(F.struct("start_seconds", "citation"))).alias("_c"),
    )
    return agg.select(
        "doc_id", "theme", "ticker", "period", "turns",
        F.array_distinct(F.transform("_c", lambda c: c["citation"])).alias("citations"),
    )


TRANSCRIPT_SEGMENT_SQL = r"""
WITH s AS (SELECT doc_id, ticker, period, string_split(text, chr(10)) AS lines FROM call_transcripts),
l AS (SELECT doc_id, ticker, period, unnest(list_zip(lines, range(1, len(lines) + 1))) AS z FROM s),
f AS (SELECT doc_id, ticker, period, z[1] AS line, z[2] AS pos,
             regexp_matches(z[1], '^\[([^,\]\n]+), ([0-9]{2}):([0-9]{2}):([0-9]{2})\]') AS starts FROM l),
t AS (SELECT *, sum(starts::INT) OVER (PARTITION BY doc_id ORDER BY pos) AS turn FROM f),
h AS (SELECT doc_id, turn, regexp_extract(line, '^\[([^,\]\n]+), ([0-9]{2}):([0-9]{2}):([0-9]{2})\] ?',
                                          ['role', 'hh', 'mm', 'ss']) AS m
      FROM t WHERE starts)
SELECT t.doc_id, t.ticker, t.period, t.turn::INT AS turn,
       CASE WHEN t.turn > 0 THEN any_value(h.m.role) END AS role,
       CASE WHEN t.turn > 0 THEN any_value(h.m.hh || ':' || h.m.mm || ':' || h.m.ss) END AS start_time,
       CASE WHEN t.turn > 0 THEN any_value(h.m.hh::INT * 3600 + h.m.mm::INT * 60 + h.m.ss::INT) END::INT AS start_seconds,
       string_agg(CASE WHEN t.starts THEN regexp_replace(t.line, '^\[([^,\]\n]+), ([0-9]{2}):([0-9]{2}):([0-9]{2})\] ?', '')
                       ELSE t.line END, chr(10) ORDER BY t.pos) AS text,
       CASE WHEN t.turn > 0 THEN '[' || any_value(h.m.role) || ', ' || any_value(h.m.hh || ':' || h.m.mm || ':' || h.m.ss) || ']' END AS citation
FROM t LEFT JOIN h ON h.doc_id = t.doc_id AND h.turn = t.turn
GROUP BY t.doc_id, t.ticker, t.period, t.turn
"""


def _theme_case_sql(lexicon: dict[str, list[str]]) -> str:
    parts = ", ".join(
        f"CASE WHEN regexp_matches(text, '(?i)\\b({'|'.join(p)})\\b') THEN '{t}' END" for t, p in lexicon.items()
    )
    return f"list_filter([{parts}], lambda x: x IS NOT NULL)"


COMMENTARY_THEMES_SQL = "WITH seg AS (" + TRANSCRIPT_SEGMENT_SQL + f"""),
tt AS (SELECT doc_id, ticker, period, start_seconds, citation, unnest({_theme_case_sql(THEME_LEXICON)}) AS theme FROM seg),
c AS (SELECT doc_id, theme, citation, min(start_seconds) AS s FROM tt GROUP BY 1, 2, 3)
SELECT tt.doc_id, tt.theme, any_value(tt.ticker) AS ticker, any_value(tt.period) AS period, count(*)::BIGINT AS turns,
       (SELECT list(c.citation ORDER BY c.s, c.citation) FROM c WHERE c.doc_id = tt.doc_id AND c.theme = tt.theme) AS citations
FROM tt GROUP BY tt.doc_id, tt.theme
"""
