"""Personal data in texts: exact formats, plus further spans proposed widely and judged by boosted trees.

Everything runs as Spark SQL expressions on the rows of the documents; no text is shuffled. The
trees are trained by Spark ML and then written out as an expression.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import stored

KINDS = ("email", "ip", "card", "phone")

# Exact formats. Groups are possessive, so that long texts can't exhaust the matcher's stack, and
# look back to the start of a run, so that a long run is read once. Cards are whole chains of 14 to
# 19 digits, each pair at most one blank or dash apart.
_LOCAL = "A-Za-z0-9._%+-"
_FORMATS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9]|[0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"

# Wide nets for what the exact formats miss: anything around an @, and any long run of digits.
_CANDIDATES = (r"[^\s@]{1,64}@[^\s@]{2,64}", r"[+(]?[0-9][0-9 ().,/_-]{5,40}[0-9]")

_FEATURES = (
    "length", "digits", "letters", "at", "dots", "blanks", "dashes", "brackets", "plus",
    "personal_word", "other_word", "letter_before", "letter_after", "commas", "groups", "first_group", "last_group", "year",
    "book_number", "leading_zero",
)
_PERSONAL_WORDS = r"(?i)(phone|tel|call|fax|mobile|mail|contact|card|visa|account|iban|ssn|passport|address|ip)\W*$"
_OTHER_WORDS = r"(?i)(token|key|hash|order|invoice|version|isbn|doi|price|total|page|section|[$€£#=/])\W*$"

# Numbers that look alike, with # for any digit: first phone numbers as people write them at home, then
# dates, ranges, amounts, measurements, versions and book numbers.
_PHONE_EXAMPLES = (
    "(###) ###-####", "(###) ### ####", "###-###-####", "### ### ####", "###.###.####", "0## ### ####", "0### ######",
    "0## #### ####", "0# ## ## ## ##", "(0##) ######", "1-###-###-####", "0##/#######",
)
_OTHER_EXAMPLES = (
    "19##-0#-1#", "20##-1#-2#", "20##-0#-0#", "1#/0#/20##", "0#.1#.19##", "19##-19##", "20##-20##", "19##, 19##, 20##",
    "978-#-##-######-#", "978-#-####-####-#", "979-##-####-###-#", "978##########", "#,###,###,###", "###,###,###", "#,###,###",
    "#,###.##", "## ### ###", "##.# ##.# ##.# ##.#", "#.## #.## #.##", "##.####, ##.####", "#.##.###.##", "#.########",
    "########", "##########", "1#-1#-2#-3#", "##, ##, ##, ##", "###, ###, ###", "20##0#1#", "####-####",
)
_PHONE_LEADS = ("call", "phone:", "tel.", "mobile", "contact us:", "ring", "or", "at", "is", "")
_OTHER_LEADS = ("ISBN", "on", "population", "from", "total", "between", "of", "version", "is", "or", "at", "")

_SPANS = "array<struct<start:int,kind_no:int,end:int,value:string>>"


def _found(text: Column, pattern: str, kind_no: int) -> Column:
    """All matches with their places, from the lengths of the matches and of the gaps between them."""
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.char_length(gap).alias("gap"), value.alias("value")),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(acc: Column, piece: Column) -> Column:
        begin = acc["at"] + piece["gap"]
        end = begin + F.char_length(piece["value"])
        span = F.struct(begin.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"), piece["value"])
        return F.when(piece["value"].isNull(), acc).otherwise(
            F.struct(end.alias("at"), F.array_append(acc["spans"], span).alias("spans"))
        )

    return F.reduce(pieces, start, step, lambda acc: acc["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def exact_spans(text: Column) -> Column:
    """Emails, IP addresses, cards that pass the Luhn check and international phone numbers."""
    nothing = F.array().cast(_SPANS)
    digits = {kind: lambda v: F.length(_digits(v)) for kind in ("phone",)}
    valid = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(_OCTETS),
        "card": lambda s: F.call_function("luhn_check", _digits(s["value"])),
        "phone": lambda s: digits["phone"](s["value"]).between(10, 15),
    }
    present = {
        "email": F.contains(text, F.lit("@")),
        "ip": text.rlike("[0-9]"),
        "card": text.rlike("[0-9]"),
        "phone": F.contains(text, F.lit("+")),
    }
    each = [
        F.when(present[k], F.filter(_found(text, _FORMATS[k], n), valid[k])).otherwise(nothing)
        for n, k in enumerate(KINDS)
    ]
    return F.array_sort(F.concat(*each))


def _candidates(text: Column) -> Column:
    """Spans that may be personal data, each with its features; they may overlap."""
    likely = text.rlike("[0-9@]")
    spans = F.concat(*[_found(text, p, n) for n, p in enumerate(_CANDIDATES)])

    def count(value: Column, chars: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{chars}]", ""))

    def describe(s: Column) -> Column:
        value = s["value"]
        first = F.greatest(s["start"] - 24, F.lit(0))
        before = F.substring(text, first + 1, s["start"] - first)
        flags = {
            "length": F.char_length(value),
            "digits": count(value, "0-9"),
            "letters": count(value, "A-Za-z"),
            "at": count(value, "@"),
            "dots": count(value, "."),
            "blanks": count(value, " "),
            "dashes": count(value, r"\-"),
            "brackets": count(value, "()"),
            "plus": count(value, "+"),
            "personal_word": before.rlike(_PERSONAL_WORDS),
            "other_word": before.rlike(_OTHER_WORDS),
            "letter_before": before.rlike(r"\p{L}$"),
            "letter_after": F.substring(text, s["end"] + 1, F.lit(1)).rlike(r"\p{L}"),
            "commas": count(value, ","),
            "groups": F.size(F.split(value, "[^0-9]+", -1)),
            "first_group": F.length(F.regexp_extract(value, "[0-9]+", 0)),
            "last_group": F.length(F.regexp_extract(value, "[0-9]+$", 0)),
            "year": value.rlike(r"(^|[^0-9])(19|20)[0-9]{2}([^0-9]|$)"),
            "book_number": value.rlike("^97[89]"),
            "leading_zero": value.rlike(r"^\(?0"),
        }
        return F.struct(s["start"], s["end"], value, *[flags[f].cast("double").alias(f) for f in _FEATURES])

    described = F.transform(spans, describe)
    return F.when(likely, described)


@dataclass
class SpanModel:
    """Boosted trees as (weight, tree); a tree is a value or (feature, threshold, left, right)."""

    trees: list[tuple[float, object]] = field(default_factory=list)
    threshold: float = 1.0

    def probability(self, span: Column) -> Column:
        def value(tree: object) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            feature, threshold, left, right = tree
            return F.when(span[_FEATURES[feature]] <= threshold, value(left)).otherwise(value(right))

        total = reduce(lambda a, b: a + b, [F.lit(w) * value(t) for w, t in self.trees])
        return 1 / (1 + F.exp(-2 * total))


def _read_tree(lines: list[str]) -> object:
    """Turn the printed form of a decision tree into nested tuples, consuming its lines."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return float(line.split(":")[1])
    feature, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    left = _read_tree(lines)
    lines.pop(0)
    return int(feature), float(threshold), left, _read_tree(lines)


def _examples(n: int = 60) -> list[tuple[str, float]]:
    """``n`` made-up texts for each number format, and whether the number is a phone number."""
    rng = random.Random(5)
    digits = lambda form: re.sub("#", lambda _: str(rng.randint(0, 9)), form)
    return [
        (f"some words {rng.choice(leads)} {digits(form)}{rng.choice((' and more', '.', ', then', ''))}", label)
        for forms, leads, label in ((_PHONE_EXAMPLES, _PHONE_LEADS, 1.0), (_OTHER_EXAMPLES, _OTHER_LEADS, 0.0))
        for form in forms
        for _ in range(n)
    ]


def fit_span_model(
    docs: DataFrame, precision: float = 0.98, text_col: str = "text"
) -> SpanModel:
    """Train the trees that judge proposed spans, and set the probability from which they count.

    Every different text supplies its candidates; copies of a text count once. Only spans are shuffled, and
    texts without a candidate not at all. A candidate is an
    example of personal data if an exact span covers most of it; the features don't contain the
    exact rules' checks, so the trees learn what such data looks like and where it stands. Made-up phone
    numbers without a country code, and dates, amounts and other numbers that look like them, are added, as exact
    spans show neither. The threshold is the lowest at which a held-out quarter reaches ``precision``. Without examples of
    both classes the model is empty and proposes nothing.
    """
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    text = F.col("text")
    likely = texts.select(F.xxhash64("text").alias("text_hash"), exact_spans(text).alias("exact"), _candidates(text).alias("all"))
    spans = likely.where(F.size("all") > 0).dropDuplicates(["text_hash"]).select("text_hash", "exact", F.explode("all").alias("span"))
    shared = lambda e: F.least(e["end"], F.col("span.end")) - F.greatest(e["start"], F.col("span.start"))
    label = F.exists("exact", lambda e: shared(e) >= 0.8 * F.col("span.length")).cast("double")
    held_out = F.pmod(F.xxhash64("text_hash"), F.lit(4)) == 0
    rows = spans.select("span.*", label.alias("label"), held_out.alias("held_out"))
    made = docs.sparkSession.createDataFrame(_examples(), "text string, label double")
    made = made.select("label", F.xxhash64("text").alias("text_hash"), F.explode(_candidates(text)).alias("span"))
    rows = stored(rows.unionByName(made.select("span.*", "label", held_out.alias("held_out"))), "span_examples")
    if rows.where("not held_out").select("label").distinct().count() < 2:
        return SpanModel()
    vectors = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=12, maxDepth=4, maxBins=32, seed=7, labelCol="label")
    fitted = trees.fit(vectors.transform(rows.where("not held_out")).select("features", "label"))
    model = SpanModel(
        [
            (float(w), _read_tree(t.toDebugString.strip().split("\n")[1:]))
            for w, t in zip(fitted.treeWeights, fitted.trees, strict=True)
        ]
    )
    span = F.struct(*[F.col(f) for f in _FEATURES])
    scored = rows.where("held_out").select("label", F.floor(100 * model.probability(span)).alias("bin"))
    bins = scored.groupBy("bin").agg(F.count("*").alias("n"), F.sum("label").alias("right")).orderBy(F.desc("bin"))
    n = right = 0.0
    for b in bins.collect():  # at most 101 rows
        n, right = n + b.n, right + b.right
        if b.bin >= 50 and right >= precision * n:
            model.threshold = b.bin / 100
    return model


def find_personal_data(docs: DataFrame, model: SpanModel | None = None, text_col: str = "text") -> DataFrame:
    """Add ``exact`` and ``spans`` to every row: arrays of ``start``, ``kind_no``, ``end`` and ``value``.

    Places count characters from 0; the end is exclusive. ``kind_no`` is the place in ``KINDS``.
    ``spans`` holds the exact spans and those that the model adds where no exact span lies. A null
    text has none. Columns of these names are replaced, all others kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = docs.drop("exact", "spans")
    found = kept.withColumn("exact", exact_spans(text))
    if model is None or not model.trees:
        return found.withColumn("spans", F.col("exact"))
    nothing = F.array().cast(_SPANS)
    likely = F.filter(
        _candidates(text),
        lambda s: (model.probability(s) >= model.threshold)
        & ~F.exists("exact", lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"])),
    )
    kind = lambda s: (
        F.when(s["at"] > 0, 0).when((s["dots"] == 3) & (s["digits"] <= 12), 1).when(s["digits"] >= 14, 2).otherwise(3)
    )
    more = F.transform(
        likely, lambda s: F.struct(s["start"].alias("start"), kind(s).alias("kind_no"), s["end"].alias("end"), s["value"])
    )
    return found.withColumn("spans", F.array_sort(F.concat("exact", F.coalesce(more.cast(_SPANS), nothing))))


def listed(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind_no"]], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def redact(docs: DataFrame, model: SpanModel | None = None, text_col: str = "text") -> DataFrame:
    """Replace personal data by its kind in angle brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.when(s["start"] < acc["at"], F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["text"])).otherwise(
            F.struct(s["end"].alias("at"), F.concat(acc["text"], gap, names[s["kind_no"]]).alias("text"))
        )

    rest = lambda acc: F.concat(acc["text"], F.substring(text, acc["at"] + 1, F.char_length(text)))
    clean = F.when(F.size("spans") > 0, F.reduce("spans", start, step, rest)).otherwise(text)
    found = find_personal_data(docs, model, text_col)
    return found.select(*[clean.alias(c) if c == text_col else F.col(c) for c in docs.columns])
