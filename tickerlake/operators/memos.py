"""Analyst memos per earnings call, assembled from the call's figures, and checked against the
memo guidelines that can be verified mechanically.

Each input is first reduced to one row per call key with a sorted list of its lines, then the
lists are joined to the calls and concatenated into Markdown; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.periods import period_index

SECTIONS = ["Summary", "Scorecard", "Segment trends", "Management commentary", "Guidance", "Flags"]
MAX_WORDS = 800
MAX_SUMMARY_WORDS = 120
CITATION = r"\[[A-Za-z][A-Za-z ]*, [0-9]{2}:[0-9]{2}:[0-9]{2}\]"


def _fmt(c, digits: int = 2):
    return F.coalesce(F.format_number(c, digits), F.lit("NA"))


def _lines_per_key(df: DataFrame, keys: list[str], order, line, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(order.alias("o"), line.alias("l")))), lambda x: x["l"]).alias(name)
    )


# The figure of the call that backs a flag.
FLAG_METRICS = {"rising_dso": "dso", "inventory_build": "inventory_days", "better_cash_conversion": "free_cash_flow"}


def _marks(evidence: DataFrame) -> DataFrame:
    """Per call a map from metric to what stands behind its figure: the citation, or that the call lacks it."""
    said = F.concat(F.lit(" (call: "), _fmt(F.col("stated")), F.lit(" "), F.col("citation"), F.lit(")"))
    mark = (
        F.when(F.col("status") == "supported", F.concat(F.lit(" "), F.col("citation")))
        .when(F.col("status") == "differs", said)
        .otherwise(" (not in call)")
    )
    entry = F.struct("metric", F.coalesce(mark, F.lit(" (not in call)")))
    return evidence.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(entry)).alias("marks"))


def memo_assemble(
    calls: DataFrame, scorecard: DataFrame, trends: DataFrame, themes: DataFrame, guidance: DataFrame, flags: DataFrame,
    evidence: DataFrame,
) -> DataFrame:
    """One six-section Markdown memo per call (doc_id, ticker, period, recommendation, memo).

    The recommendation is Increase, Hold or Decrease by the sign of green minus red flags. Reported
    figures and flags carry the call turn that states them, by ``evidence.figure_evidence``, or a note that
    the call states another figure or none. The scorecard ends with the guidance for the next quarter.
    """
    key = ["ticker", "period"]
    score_rows = _lines_per_key(
        scorecard, key, F.col("metric"),
        F.struct(
            "metric", F.concat(F.lit("| "), F.col("metric"), F.lit(" | "), _fmt(F.col("reported"))).alias("figure"),
            F.concat(F.lit(" | "), _fmt(F.col("consensus")), F.lit(" | "), F.col("beat_miss"), F.lit(" | "), _fmt(F.col("yoy_pct"), 1), F.lit(" | "), _fmt(F.col("qoq_pct"), 1), F.lit(" |")).alias("rest"),
        ),
        "score_lines",
    )
    beats = scorecard.groupBy(*key).agg(
        F.count_if(F.col("beat_miss") == "Beat").alias("beats"), F.count_if(F.col("beat_miss") == "Miss").alias("misses")
    )
    trend_rows = _lines_per_key(
        trends, key, F.col("segment"),
        F.concat(F.lit("- "), F.col("segment"), F.lit(": revenue "), _fmt(F.col("revenue"), 1), F.lit(", share "),
                 _fmt(F.col("share") * 100, 1), F.lit("%, YoY "), _fmt(F.col("yoy") * 100, 1), F.lit("%")),
        "trend_lines",
    )
    theme_rows = _lines_per_key(
        themes, ["doc_id"], F.col("theme"),
        F.concat(F.lit("- "), F.col("theme"), F.lit(" ("), F.col("turns").cast("string"), F.lit(" turns) "),
                 F.array_join("citations", " ")),
        "theme_lines",
    )
    g = guidance.withColumn("idx", period_index("period"))
    latest_g = g.groupBy("ticker", "period", "metric").agg(F.max(F.struct("estimate_id", "midpoint", "vs_consensus", "implied_yoy", "implied_qoq")).alias("x"))
    guide_rows = _lines_per_key(
        latest_g, key, F.col("metric"),
        F.concat(F.lit("- "), F.col("metric"), F.lit(" guidance midpoint "), _fmt(F.col("x.midpoint")),
                 F.lit(", vs consensus "), _fmt(F.col("x.vs_consensus")),
                 F.lit(", implied YoY "), _fmt(F.col("x.implied_yoy") * 100, 1),
                 F.lit("%, implied QoQ "), _fmt(F.col("x.implied_qoq") * 100, 1), F.lit("%")),
        "guide_lines",
    ).withColumnRenamed("period", "guide_period")
    gap = F.col("x.vs_consensus")
    versus = F.when(gap > 0, "Above").when(gap < 0, "Below").when(gap == 0, "Inline").otherwise("NA")
    guide_scores = _lines_per_key(
        latest_g.where(F.col("metric").isin("revenue", "eps_diluted")), key, F.col("metric"),
        F.concat(F.lit("| guidance "), F.col("metric"), F.lit(" | "), _fmt(F.col("x.midpoint")), F.lit(" | "),
                 _fmt(F.col("x.midpoint") - gap), F.lit(" | "), versus, F.lit(" | "), _fmt(F.col("x.implied_yoy") * 100, 1),
                 F.lit(" | "), _fmt(F.col("x.implied_qoq") * 100, 1), F.lit(" |")),
        "guide_scores",
    ).withColumnRenamed("period", "guide_period")
    flag_rows = _lines_per_key(
        flags, key, F.col("rule"),
        F.struct(
            F.create_map(*[F.lit(x) for pair in FLAG_METRICS.items() for x in pair])[F.col("rule")].alias("metric"),
            F.concat(F.lit("- "), F.upper(F.col("flag")), F.lit(" "), F.col("rule"), F.lit(": "), _fmt(F.col("value_now")),
                     F.lit(" vs "), _fmt(F.col("value_prior"))).alias("figure"),
            F.lit("").alias("rest"),
        ),
        "flag_lines",
    )
    tally = flags.groupBy(*key).agg(
        (F.count_if(F.col("flag") == "green") - F.count_if(F.col("flag") == "red")).alias("net_flags")
    )
    c = calls.select("doc_id", "ticker", "period").withColumn("idx", period_index("period"))
    nxt = F.concat((F.floor((F.col("idx")) / 4)).cast("int").cast("string"), F.lit("-Q"), (F.col("idx") % 4 + 1).cast("string"))
    c = c.withColumn("guide_period", F.when(F.col("idx") % 4 == 0, F.concat((F.col("idx") / 4).cast("int").cast("string"), F.lit("-Q1"))).otherwise(nxt))
    j = (
        c.join(score_rows, key, "left").join(beats, key, "left").join(trend_rows, key, "left")
        .join(theme_rows, "doc_id", "left").join(guide_rows, ["ticker", "guide_period"], "left")
        .join(guide_scores, ["ticker", "guide_period"], "left")
        .join(flag_rows, key, "left").join(tally, key, "left").join(_marks(evidence), "doc_id", "left")
    )
    net = F.coalesce(F.col("net_flags"), F.lit(0))
    rec = F.when(net > 0, "Increase").when(net < 0, "Decrease").otherwise("Hold")
    empty = F.array().cast("array<string>")

    def block(col, none):
        return F.when(F.size(F.coalesce(col, empty)) > 0, F.array_join(col, "\n")).otherwise(F.lit(none))

    def cited(lines):
        mark = lambda x: F.when(x["metric"].isNotNull() & F.col("marks").isNotNull(), F.col("marks")[x["metric"]])
        return F.transform(lines, lambda x: F.concat(x["figure"], F.coalesce(mark(x), F.lit("")), x["rest"]))

    summary = F.concat(
        F.col("ticker"), F.lit(" "), F.col("period"), F.lit(": "), F.coalesce(F.col("beats"), F.lit(0)).cast("string"),
        F.lit(" metrics beat consensus and "), F.coalesce(F.col("misses"), F.lit(0)).cast("string"),
        F.lit(" missed. Net flags "), net.cast("string"), F.lit(", so the position call is "), rec, F.lit("."),
    )
    table = F.concat(
        F.lit("| Metric | Reported | Consensus | Beat/Miss | YoY % | QoQ % |\n|---|---|---|---|---|---|\n"),
        block(cited(F.col("score_lines")), "| NA | NA | NA | NA | NA | NA |"),
        F.lit("\n"), block(F.col("guide_scores"), "| guidance | NA | NA | NA | NA | NA |"),
    )
    memo = F.concat_ws(
        "\n\n",
        F.lit("## Summary"), summary,
        F.lit("## Scorecard"), table,
        F.lit("## Segment trends"), block(F.col("trend_lines"), "- No segment figures reported."),
        F.lit("## Management commentary"), block(F.col("theme_lines"), "- No tagged commentary."),
        F.lit("## Guidance"), block(F.col("guide_lines"), "- No guidance provided."),
        F.lit("## Flags"), block(cited(F.col("flag_lines")), "- No flags triggered."),
    )
    return j.select("doc_id", "ticker", "period", rec.alias("recommendation"), memo.alias("memo"))


def memo_check(memos: DataFrame) -> DataFrame:
    """Pass or fail per memo and checkable guideline: total words, summary words, the six headers
    in order, a Markdown table, bullets, well-formed citations, evidence beside every reported
    figure of the scorecard, NA for missing figures and implied growth beside each guidance midpoint. One row per (doc_id, guideline)."""
    words = F.size(F.filter(F.split(F.col("memo"), r"\s+", -1), lambda w: w != ""))
    summary = F.regexp_extract("memo", r"(?s)## Summary\n\n(.*?)\n\n## ", 1)
    summary_words = F.size(F.filter(F.split(summary, r"\s+", -1), lambda w: w != ""))
    headers = "(?s)" + ".*".join(f"## {s}" for s in SECTIONS)
    cites = F.regexp_extract_all("memo", F.lit(r"\[[^\]\n]*:[0-9]{2}:[0-9]{2}\]"), 0)
    good_cites = F.forall(cites, lambda c: c.rlike("^" + CITATION + "$"))
    guidance = F.regexp_extract_all("memo", F.lit(r"(?m)^- .* guidance midpoint .*$"), 0)
    figures = F.regexp_extract_all("memo", F.lit(r"(?m)^\| (?!guidance|Metric)[a-z_]+ \| -?[0-9][^|]*\|"), 0)
    rules = [
        ("max_words", words <= MAX_WORDS),
        ("summary_words", (summary_words <= MAX_SUMMARY_WORDS) & (summary != "")),
        ("six_headers", F.col("memo").rlike(headers)),
        ("has_table", F.col("memo").rlike(r"(?m)^\|.*\|\n\|[-| ]+\|$")),
        ("has_bullets", F.col("memo").rlike(r"(?m)^- ")),
        ("citation_format", good_cites),
        ("figures_backed", F.forall(figures, lambda f: f.rlike(CITATION) | f.contains("(not in call)"))),
        ("missing_as_na", ~F.lower("memo").contains("n/a")),
        ("guidance_growth", F.forall(guidance, lambda g: g.rlike("implied YoY .*implied QoQ "))),
    ]
    checks = F.array(*[
        F.struct(F.lit(name).alias("guideline"), F.coalesce(rule, F.lit(False)).alias("passed")) for name, rule in rules
    ])
    return memos.select("doc_id", F.inline(checks)).select("doc_id", "guideline", "passed")
