"""Allow and block rules for web addresses, looked up by each rule's rarest token."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import ascii_lower, stored

# Site rules: the verdict, then a host with all its subdomains and the start of the path.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# Words that mark spam, adult, gambling and shop pages on sites no rule names. Each entry is a run
# of whole words in the host or path, joined by dashes, dots, slashes or underscores.
BLOCKED_TERMS = (
    "spam", "spam farm", "cheap pills", "online pharmacy", "weight loss", "casino", "free slots",
    "sports betting", "poker", "lottery", "xxx", "porn", "escorts", "adult chat", "payday loans",
    "replica watches", "essay writing", "click farm", "link exchange", "wp login php", "checkout",
)

# The strongest kind of rule that fits an address decides.
_TERM, _WILDCARD, _SITE = range(3)
_RULES = "kind int, rule string, verdict string, pattern string, literals array<string>"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host after the first ``://``, and the path up to a query or fragment."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return ascii_lower(host), path


def _literals(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text)


def compile_rules(site_rules: Sequence[tuple[str, str]], blocked_terms: Sequence[str]) -> list[tuple]:
    """Rules as regular expressions over host and path, with the whole words that a match contains."""
    rows = []
    for verdict, rule in site_rules:
        host, slash, path = rule.partition("/")
        pattern = rf"^(?:[^/]*\.)?\Q{host.lower()}\E" + (rf"\Q/{path}\E" if slash else "(?:/|$)")
        rows.append((_SITE, rule, verdict, pattern, _literals(host.lower())))
    for term in blocked_terms:
        words = _literals(term)
        rows.append((_TERM, None, "block", rf"(?i)(?<![a-z0-9]){'[-._/]'.join(words)}(?![a-z0-9])", words))
    if not all(literals for *_, literals in rows):
        raise ValueError("each rule needs a host or a term with a letter or digit from a-z and 0-9")
    return rows


def compile_wildcards(rules: DataFrame) -> DataFrame:
    """Wildcard rules (``rule``, ``verdict``) in the form of ``compile_rules``, without leaving Spark.

    A rule describes a whole host and path; ``*`` stands for any characters, and case is ignored. Only
    words that no ``*`` touches are literals. A rule with none waits under the empty word, which every
    address has. Rows without a rule or with another verdict than allow or block are left out.
    """
    quoted = F.replace(F.replace("rule", F.lit("\\"), F.lit(r"\E\\\Q")), F.lit("*"), F.lit(r"\E.*\Q"))
    pieces = F.split(ascii_lower(F.col("rule")), "[^a-z0-9*]+")
    literals = F.filter(pieces, lambda w: (w != "") & ~F.contains(w, F.lit("*")))
    return rules.where("rule is not null and verdict in ('allow', 'block')").distinct().select(
        F.lit(_WILDCARD).alias("kind"),
        "rule",
        "verdict",
        F.concat(F.lit(r"(?is)\A\Q"), quoted, F.lit(r"\E\z")).alias("pattern"),
        F.when(F.size(literals) > 0, literals).otherwise(F.array(F.lit(""))).alias("literals"),
    )


def judge_urls(
    pages: DataFrame,
    site_rules: Sequence[tuple[str, str]] = SITE_RULES,
    blocked_terms: Sequence[str] = BLOCKED_TERMS,
    wildcards: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Allow or block every page by its address.

    A site rule fits its host and all subdomains if the path starts with the rule's; the longest
    fitting rule decides. For other addresses the longest fitting rule of ``wildcards`` does, a table
    with ``rule`` and ``verdict`` such as ``*.shop/*/cart*`` and ``block``; of equal rules with both
    verdicts, block wins. The rest are blocked if they contain a blocked term, and allowed otherwise. Each rule waits under the one of its literal words that is rarest
    in the addresses at hand, so an address runs only the expressions that its own words fetch.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` for each
    row of ``pages``. A null address, or one without ``://``, has an empty host and path and is
    allowed. Repeated rows stay repeated. Other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    places = judged.select("host", "path").distinct()
    words = F.split(ascii_lower(F.concat_ws("/", "host", "path")), "[^a-z0-9]+")
    words = F.array_union(words, F.array(F.lit("")))
    words = places.select("host", "path", F.explode(words).alias("word"))

    rules = pages.sparkSession.createDataFrame(compile_rules(site_rules, blocked_terms), _RULES)
    if wildcards is not None:
        rules = stored(rules.unionByName(compile_wildcards(wildcards)), "url_patterns")
    literals = rules.select("pattern", F.explode("literals").alias("word"))
    seen = words.join(literals.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    rarest = (
        literals.join(seen, "word", "left")
        .groupBy("pattern")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word"))["word"].alias("word"))
    )
    index = stored(rules.drop("literals").join(rarest, "pattern"), "url_rules")

    fits = F.expr("concat(host, path) rlike pattern")
    strength = F.struct("kind", F.coalesce(F.length("rule"), F.lit(0)).alias("length"), "rule", "verdict")
    best = words.join(index, "word").where(fits).groupBy("host", "path").agg(F.max(strength).alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )
