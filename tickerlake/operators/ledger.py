"""Ledger lines: parsing, cleaning, rules, deduplication, upserts and snapshot differences.

Ledger exports keep every column as text on purpose. Cleaning happens in layers: bronze is the raw
text, silver adds parsed amounts and drops rows that fail named rules, gold aggregates. The cleaned
flow also deduplicates re-exported lines, splits money into currency and amount and maps segment
spellings to four canonical segments.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tickerlake.functions import numbers

LEDGER_COLUMNS = ["Row_Id", "Entity", "Business_Segment", "Region", "Period", "Revenue", "Updated_At", "Comment"]
CHANGE_VALUE_COLUMNS = ["Entity", "Business_Segment", "Region", "Period", "Revenue"]


# ---------------------------------------------------------------- parsing

def revenue_parse(df: DataFrame, col: str = "Revenue", out: str = "revenue_amount") -> DataFrame:
    """Adds the silver layer's simple parse of a revenue text (see ``numbers.revenue_amount``)."""
    return df.withColumn(out, numbers.revenue_amount(col))


REVENUE_PARSE_SQL = r"""
SELECT Row_Id, Revenue,
       CASE WHEN regexp_full_match(regexp_replace(Revenue, '[$,M]', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_replace(Revenue, '[$,M]', '', 'g') AS DOUBLE)
                 * (CASE WHEN contains(Revenue, 'M') THEN 1000000.0 ELSE 1.0 END) END AS revenue_amount
FROM pnl_raw
"""


def money_parse(df: DataFrame, col: str = "Revenue") -> DataFrame:
    """Adds ``currency`` (ISO code from a symbol or code) and a two-decimal ``amount``."""
    return df.withColumns({"currency": numbers.money_currency(col), "amount": numbers.money_amount(col)})


MONEY_PARSE_SQL = r"""
WITH b AS (
  SELECT Row_Id, Revenue,
         trim(replace(regexp_replace(Revenue, '[$¥€]|(?i:\b(usd|jpy|eur|sgd)\b)', '', 'g'), ',', '')) AS body
  FROM pnl_raw)
SELECT Row_Id, Revenue,
       CASE WHEN regexp_matches(Revenue, '\$|(?i:\busd\b)') THEN 'USD'
            WHEN regexp_matches(Revenue, '¥|(?i:\bjpy\b)') THEN 'JPY'
            WHEN regexp_matches(Revenue, '€|(?i:\beur\b)') THEN 'EUR'
            WHEN regexp_matches(Revenue, '(?i:\bsgd\b)') THEN 'SGD' END AS currency,
       CASE WHEN regexp_full_match(body, '-?[0-9]+(\.[0-9]+)?M?')
            THEN CASE WHEN suffix(body, 'M')
                      THEN round(CAST(rtrim(body, 'M') AS DECIMAL(38,10)) * 1000000, 2)
                      ELSE round(CAST(body AS DECIMAL(38,10)), 2) END END::DECIMAL(20,2) AS amount
FROM b
"""


_LENIENT = {
    "bigint": numbers.plain_bigint,
    "double": numbers.plain_double,
    "timestamp": numbers.strict_timestamp,
}


def coerce_columns(df: DataFrame, spec: dict[str, tuple[str, str]]) -> DataFrame:
    """Typed columns from text columns: ``{out_name: (text_column, type)}`` with type 'bigint',
    'double' or 'timestamp'. Text that is not exactly a value of the type becomes null."""
    return df.select(*[_LENIENT[t](src).alias(out) for out, (src, t) in spec.items()])


LEDGER_TYPES = {
    "row_id": ("Row_Id", "bigint"),
    "updated_at": ("Updated_At", "timestamp"),
    "revenue_number": ("Revenue", "double"),
}


def coerce_types(df: DataFrame, spec: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Typed ``row_id``, ``updated_at`` and ``revenue_number`` of ledger lines by default;
    unparseable text becomes null instead of failing the job."""
    return coerce_columns(df, spec or LEDGER_TYPES)


COERCE_TYPES_SQL = r"""
SELECT CASE WHEN regexp_full_match(Row_Id, '-?[0-9]+') THEN TRY_CAST(Row_Id AS BIGINT) END AS row_id,
       CASE WHEN regexp_full_match(Updated_At, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(Updated_At, '%Y-%m-%d %H:%M:%S') END AS updated_at,
       CASE WHEN regexp_full_match(Revenue, '-?[0-9]+(\.[0-9]+)?') THEN CAST(Revenue AS DOUBLE) END AS revenue_number
FROM pnl_raw
"""


# ---------------------------------------------------------------- segments

# Canonical business segments and the spellings known to map to them.
SEGMENT_ALIASES = {
    "Professional Services": ["Prof-Svcs", "Prof. Services", "PROF_SVC", "PS"],
    "Software & Services": ["SW & Svcs", "software and services", "SWS"],
    "Compute Hardware": ["Compute HW", "COMPUTE_HW", "CHW"],
    "Cloud Platform": ["Cloud-Platform", "CP", "CLOUD_PLAT"],
}


def _nfkc_python(value: str | None) -> str | None:
    return None if value is None else unicodedata.normalize("NFKC", value)


def segment_key_python(value: str | None) -> str | None:
    """The matching key of a spelling, as plain Python: NFKC, lower case, letters and digits only."""
    if value is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFKC", value).lower() if ch.isalnum())


@pandas_udf(T.StringType())
def _nfkc(values: pd.Series) -> pd.Series:
    return values.map(_nfkc_python)


def segment_key(col: str | Column) -> Column:
    """NFKC (a vectorised Python helper; Spark has no Unicode normalisation), then lower case and
    only letters and digits, in Spark."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(_nfkc(c)), r"[^\p{L}\p{N}]", "")


def _alias_entries(aliases: dict[str, list[str]]) -> list[tuple[str, str]]:
    entries = []
    for canonical, spellings in aliases.items():
        for spelling in [canonical, *spellings]:
            entries.append((segment_key_python(spelling), canonical))
    return sorted(set(entries))


def segment_mapping(
    values: DataFrame,
    col: str = "Business_Segment",
    aliases: dict[str, list[str]] | None = None,
    max_dist: int = 2,
    min_fuzzy_len: int = 5,
) -> DataFrame:
    """Adds ``segment`` for each row of ``values``: exact key match, else the nearest alias within
    ``max_dist`` edits when all nearest aliases agree and the key has ``min_fuzzy_len`` characters.

    The alias list is a short constant, so distances are computed against an array literal with
    higher-order functions instead of a join.
    """
    entries = _alias_entries(aliases or SEGMENT_ALIASES)
    lexicon = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(c).alias("c")) for k, c in entries])
    exact_map = F.map_from_arrays(F.lit([k for k, _ in entries]), F.lit([c for _, c in entries]))
    key = F.col("_key")
    dists = F.transform(lexicon, lambda e: F.struct(F.levenshtein(key, e["k"]).alias("d"), e["c"].alias("c")))
    best = F.array_min(F.transform(F.col("_dists"), lambda e: e["d"]))
    nearest = F.array_distinct(
        F.transform(F.filter(F.col("_dists"), lambda e: e["d"] == best), lambda e: e["c"])
    )
    fuzzy = F.when((F.length(key) >= min_fuzzy_len) & (best <= max_dist) & (F.size(nearest) == 1), nearest[0])
    return (
        values.withColumn("_key", segment_key(col))
        .withColumn("_dists", dists)
        .withColumn("segment", F.coalesce(F.try_element_at(exact_map, key), fuzzy).cast("string"))
        .drop("_key", "_dists")
    )


def segment_standardize(ledger: DataFrame, col: str = "Business_Segment", **kw) -> DataFrame:
    """One row per distinct raw spelling (null is one value): its canonical segment and row count.

    Rows are counted per spelling first (map-side combined), so the matching runs once per spelling.
    """
    counts = ledger.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return segment_mapping(counts, col, **kw).select(col, "segment", "rows")


# ---------------------------------------------------------------- rules

def expect_or_drop(df: DataFrame, rules: dict[str, str | Column]) -> tuple[DataFrame, DataFrame]:
    """Keep rows passing every named rule (a null result fails); also count failures per rule.

    Returns ``(kept, counts)`` where counts has ``rule, rows_in, failed, passed``. The counts come
    from one aggregation with a conditional count per rule.
    """
    preds = {name: (F.expr(r) if isinstance(r, str) else r) for name, r in rules.items()}
    passing = {name: F.coalesce(p, F.lit(False)) for name, p in preds.items()}
    keep = F.lit(True)
    for p in passing.values():
        keep = keep & p
    aggs = [F.count(F.lit(1)).alias("rows_in")] + [
        F.count_if(~p).alias(f"failed_{i}") for i, p in enumerate(passing.values())
    ]
    totals = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(name).alias("rule"), F.col(f"failed_{i}").alias("failed"))
            for i, name in enumerate(passing)
        ])
    ).alias("r")
    counts = totals.select("rows_in", stacked).select(
        "r.rule", "rows_in", "r.failed", (F.col("rows_in") - F.col("r.failed")).alias("passed")
    )
    return df.where(keep), counts


EXPECT_OR_DROP_SQL = REVENUE_PARSE_SQL.replace("SELECT Row_Id, Revenue,", "WITH s AS (SELECT Row_Id, Revenue,", 1) + """)
SELECT 'valid_revenue' AS rule, count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE revenue_amount IS NULL)::BIGINT AS failed,
       count(*) FILTER (WHERE revenue_amount IS NOT NULL)::BIGINT AS passed
FROM s
"""

SILVER_RULES = {"valid_revenue": "revenue_amount IS NOT NULL"}


def pnl_silver(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bronze plus ``revenue_amount``, filtered by the silver rules; returns (silver, rule counts)."""
    return expect_or_drop(revenue_parse(bronze), SILVER_RULES)


def pnl_gold(silver: DataFrame) -> DataFrame:
    """Revenue by raw segment and period text. The sum is exact (decimal) and then a double, so it
    does not depend on how rows were partitioned."""
    return silver.groupBy("Business_Segment", "Period").agg(
        F.sum(F.col("revenue_amount").cast("decimal(38,6)")).cast("double").alias("total_revenue_usd")
    )


PNL_GOLD_SQL = REVENUE_PARSE_SQL.replace(
    "SELECT Row_Id, Revenue,", "WITH s AS (SELECT Business_Segment, Period,", 1
) + """)
SELECT Business_Segment, Period, sum(revenue_amount::DECIMAL(38,6))::DOUBLE AS total_revenue_usd
FROM s WHERE revenue_amount IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------- deduplication

def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (nulls lowest), other columns as tie-breakers.

    A ``max`` over a struct whose leading fields are the order is a hash aggregate with map-side
    combining, so a hot key is reduced on each mapper before the shuffle, unlike a window.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order_by + rest]).select(
        *df.columns
    )


def dedup_latest(changes: DataFrame, keys: list[str] | None = None, order_by: list[str] | None = None) -> DataFrame:
    """The newest change per line: greatest ``changed_at``, then greatest ``batch_id``."""
    return latest_per_key(changes, keys or ["Row_Id"], order_by or ["changed_at", "batch_id"])


DEDUP_LATEST_SQL = """
SELECT Row_Id, Entity, Business_Segment, Region, Period, Revenue, changed_at, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY Row_Id ORDER BY changed_at DESC, batch_id DESC) AS rn FROM pnl_changes)
WHERE rn = 1
"""

# Order that picks one ledger line per Row_Id among re-exports.
LINE_ORDER = ["Updated_At", "Revenue", "Business_Segment", "Region", "Period", "Comment", "Entity"]


def ledger_lines(ledger: DataFrame) -> DataFrame:
    """One line per Row_Id: latest Updated_At (text order, null lowest), then the greater Revenue,
    Business_Segment, Region, Period, Comment; identical rows count once."""
    return latest_per_key(ledger.select(*LEDGER_COLUMNS), ["Row_Id"], LINE_ORDER)


LEDGER_LINES_SQL = """
SELECT Row_Id, Entity, Business_Segment, Region, Period, Revenue, Updated_At, Comment FROM (
  SELECT *, row_number() OVER (PARTITION BY Row_Id ORDER BY Updated_At DESC NULLS LAST, Revenue DESC NULLS LAST,
      Business_Segment DESC NULLS LAST, Region DESC NULLS LAST, Period DESC NULLS LAST, Comment DESC NULLS LAST,
      Entity DESC NULLS LAST) AS rn FROM {source})
WHERE rn = 1
"""


def ledger_amounts(ledger: DataFrame) -> DataFrame:
    """``ledger_lines`` without Comment and Entity. These only decide between lines that agree in all else, so they
    needn't be shuffled where amounts are all that counts."""
    order = [c for c in LINE_ORDER if c not in ("Comment", "Entity")]
    return latest_per_key(ledger.select("Row_Id", *order), ["Row_Id"], order)


def gold_totals(lines: DataFrame, aliases: dict[str, list[str]] | None = None, times: str | None = None) -> DataFrame:
    """Exact totals and line counts per (segment, Period, currency) of ledger lines with a readable amount.

    Money is split into currency and amount and segments are canonical; no exchange rates are applied.
    ``times`` names a column with the times a line counts, -1 to take it out.
    """
    n = F.col(times) if times else F.lit(1)
    # Totals per raw spelling come first, so segments are matched on a few rows and nothing is joined.
    spelled = money_parse(lines).where(F.col("amount").isNotNull()).groupBy("Business_Segment", "Period", "currency").agg(
        F.sum(F.col("amount") * n.cast("decimal(1,0)")).alias("amount"), F.sum(n).cast("long").alias("n")
    )
    return segment_mapping(spelled, "Business_Segment", aliases).groupBy("segment", "Period", "currency").agg(
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"), F.sum("n").alias("lines")
    )


def pnl_clean_gold(ledger: DataFrame, aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Totals over the ledger with one line per Row_Id."""
    return gold_totals(ledger_amounts(ledger), aliases)


# ---------------------------------------------------------------- upserts and changes

def merge_upsert(
    target: DataFrame, updates: DataFrame, keys: list[str], order_by: list[str] | None = None
) -> DataFrame:
    """Rows of ``target`` whose key has no update, plus the newest update per key.

    Keys compare null-safe. Applying the same updates again gives the same table.
    """
    newest = latest_per_key(updates, keys, order_by) if order_by else updates
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(newest[k])
        cond = c if cond is None else cond & c
    kept = target.join(newest.select(*keys), cond, "left_anti")
    return kept.unionByName(newest.select(*target.columns))


def changes_as_lines(changes: DataFrame) -> DataFrame:
    """Change-feed rows in the ledger's shape: Updated_At from changed_at, Comment null."""
    return changes.select(
        "Row_Id", *CHANGE_VALUE_COLUMNS,
        F.date_format("changed_at", "yyyy-MM-dd HH:mm:ss").alias("Updated_At"),
        F.lit(None).cast("string").alias("Comment"),
    ).select(*LEDGER_COLUMNS)


def outdated_lines(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """The newest change of each line that ``ledger`` doesn't hold exactly once in that state.

    Lines are compared by a digest of all their columns, so the ledger's texts aren't shuffled."""
    digest = F.unhex(F.md5(F.to_json(F.struct(*LEDGER_COLUMNS), {"ignoreNullFields": "false"})))
    wanted = changes_as_lines(dedup_latest(changes)).withColumn("_wanted", digest)
    held = ledger.select("Row_Id", digest.alias("_held")).join(wanted.select("Row_Id"), "Row_Id").groupBy("Row_Id")
    held = held.agg(F.count("*").alias("_n"), F.max("_held").alias("_held"))
    return wanted.join(held, "Row_Id", "left").where("_n is null or _n > 1 or _held != _wanted").select(*LEDGER_COLUMNS)


def ledger_upsert(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the change feed: per Row_Id its newest change replaces all target rows or is inserted."""
    newest = changes_as_lines(dedup_latest(changes))
    return merge_upsert(ledger.select(*LEDGER_COLUMNS), newest, ["Row_Id"])


LEDGER_UPSERT_SQL = "WITH c AS (" + DEDUP_LATEST_SQL + """)
SELECT r.Row_Id, r.Entity, r.Business_Segment, r.Region, r.Period, r.Revenue, r.Updated_At, r.Comment
FROM pnl_raw r WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.Row_Id = r.Row_Id)
UNION ALL
SELECT Row_Id, Entity, Business_Segment, Region, Period, Revenue, strftime(changed_at, '%Y-%m-%d %H:%M:%S'),
       NULL::VARCHAR FROM c
"""


def snapshot_changes(old: DataFrame, new: DataFrame, keys: list[str], compare: list[str]) -> DataFrame:
    """Keys inserted, deleted or updated between two snapshots holding one row per key.

    One full outer join on the key; rows compare null-safe over ``compare``.
    """
    o = old.select(*keys, F.struct(*compare).alias("_old"))
    n = new.select(*keys, F.struct(*compare).alias("_new"))
    joined = o.join(n, keys, "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("insert"))
        .when(F.col("_new").isNull(), F.lit("delete"))
        .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("update"))
    )
    return joined.withColumn("change_type", change).where(F.col("change_type").isNotNull())


def ledger_snapshot_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Inserted, updated and deleted ledger lines between the ledger before and after the feed.

    Only lines that the feed names can differ, so only those of the old ledger are shuffled."""
    new = changes_as_lines(dedup_latest(changes))
    old = ledger_lines(ledger.join(new.select(F.col("Row_Id").alias("_id")), F.col("Row_Id").eqNullSafe(F.col("_id")), "left_semi"))
    compare = [c for c in LEDGER_COLUMNS if c != "Row_Id"]
    diff = snapshot_changes(old, new, ["Row_Id"], compare)
    return diff.select(
        "Row_Id", "change_type", F.col("_old.Revenue").alias("old_revenue"), F.col("_new.Revenue").alias("new_revenue")
    )


LEDGER_SNAPSHOT_CHANGES_SQL = """
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Row_Id ORDER BY changed_at DESC, batch_id DESC) AS rn
                 FROM pnl_changes) WHERE rn = 1),
u AS (
  SELECT r.Row_Id, r.Entity, r.Business_Segment, r.Region, r.Period, r.Revenue, r.Updated_At, r.Comment
  FROM pnl_raw r WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.Row_Id = r.Row_Id)
  UNION ALL
  SELECT Row_Id, Entity, Business_Segment, Region, Period, Revenue, strftime(changed_at, '%Y-%m-%d %H:%M:%S'),
         NULL::VARCHAR FROM c),
o AS (""" + LEDGER_LINES_SQL.format(source="pnl_raw") + """),
n AS (""" + LEDGER_LINES_SQL.format(source="u") + """)
SELECT coalesce(o.Row_Id, n.Row_Id) AS Row_Id,
       CASE WHEN o.Row_Id IS NULL THEN 'insert' WHEN n.Row_Id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       o.Revenue AS old_revenue, n.Revenue AS new_revenue
FROM o FULL OUTER JOIN n ON o.Row_Id = n.Row_Id
WHERE o.Row_Id IS NULL OR n.Row_Id IS NULL
   OR o.Entity IS DISTINCT FROM n.Entity OR o.Business_Segment IS DISTINCT FROM n.Business_Segment
   OR o.Region IS DISTINCT FROM n.Region OR o.Period IS DISTINCT FROM n.Period
   OR o.Revenue IS DISTINCT FROM n.Revenue OR o.Updated_At IS DISTINCT FROM n.Updated_At
   OR o.Comment IS DISTINCT FROM n.Comment
"""


def lineage_stamp(df: DataFrame, source: str, pipeline: str, at: Column | None = None) -> DataFrame:
    """Adds ``_ingestion_source``, ``_ingested_at`` (one value per run) and ``_pipeline``."""
    return df.withColumns({
        "_ingestion_source": F.lit(source),
        "_ingested_at": (at if at is not None else F.current_timestamp()).cast("timestamp"),
        "_pipeline": F.lit(pipeline),
    })
