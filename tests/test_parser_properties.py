"""Property tests: Spark parsers against plain-Python statements of the same rules, on money and
figure texts generated from the styles found in ledgers and filings (made up for the tests)."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tickerlake.functions import numbers

digits = st.integers(min_value=0, max_value=9_999_999)
frac = st.one_of(st.just(""), st.integers(min_value=0, max_value=999).map(lambda f: f".{f}"))


def _with_commas(n: int) -> str:
    return f"{n:,}"


number_text = st.builds(
    lambda n, f, comma, neg: ("-" if neg else "") + (_with_commas(n) if comma else str(n)) + f,
    digits, frac, st.booleans(), st.booleans(),
)
money_text = st.one_of(
    st.builds(lambda pre, num, m, post: f"{pre}{num}{m}{post}",
              st.sampled_from(["", "$", "¥", "€", "USD ", "usd "]), number_text, st.sampled_from(["", "M"]),
              st.sampled_from(["", " SGD", " EUR", " JPY", " "])),
    st.sampled_from(["n/a", "", "M", "$", "1.2.3", "12d", " 5", "5 ", "--1"]),
)


def revenue_rule(t: str | None) -> float | None:
    if t is None:
        return None
    body = re.sub(r"[$,M]", "", t)
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", body):
        return None
    return float(body) * (1_000_000.0 if "M" in t else 1.0)


def money_rule(t: str | None) -> tuple[str | None, Decimal | None]:
    if t is None:
        return None, None
    if "$" in t or re.search(r"\busd\b", t, re.I):
        cur = "USD"
    elif "¥" in t or re.search(r"\bjpy\b", t, re.I):
        cur = "JPY"
    elif "€" in t or re.search(r"\beur\b", t, re.I):
        cur = "EUR"
    elif re.search(r"\bsgd\b", t, re.I):
        cur = "SGD"
    else:
        cur = None
    body = re.sub(r"[$¥€]|\b(usd|jpy|eur|sgd)\b", "", t, flags=re.I).replace(",", "").strip(" ")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?M?", body):
        return cur, None
    scale = Decimal(1_000_000) if body.endswith("M") else Decimal(1)
    amount = (Decimal(body.rstrip("M")) * scale).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return cur, amount


@settings(max_examples=1, deadline=None)
@given(st.lists(money_text, min_size=300, max_size=300))
def test_revenue_and_money_rules(spark, texts):
    texts = texts + [None]
    df = spark.createDataFrame([(t,) for t in texts], "v string").select(
        "v", numbers.revenue_amount("v").alias("r"), numbers.money_currency("v").alias("c"), numbers.money_amount("v").alias("a")
    )
    for row in df.collect():
        assert row.r == revenue_rule(row.v), row.v
        assert (row.c, row.a) == money_rule(row.v), row.v


figure_text = st.one_of(
    st.builds(lambda pre, num, unit, paren: (f"({pre}{num}{unit})" if paren else f"{pre}{num}{unit}"),
              st.sampled_from(["", "$", "USD "]),
              st.builds(lambda n, f: _with_commas(n) + f, digits, frac),
              st.sampled_from(["", " million", " billion", " Million"]), st.booleans()),
    st.sampled_from(["n/a", "N/A", "", "about 5", "5 5"]),
)


def figure_rule(t: str) -> float | None:
    low = t.lower()
    neg = "(" in low and ")" in low
    scale = 1000.0 if "billion" in low else 1.0
    body = re.sub(r"billion|million|usd|[$,()\s]", "", low)
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", body):
        return None
    v = float(body) * scale
    return -v if neg else v


@settings(max_examples=1, deadline=None)
@given(st.lists(figure_text, min_size=300, max_size=300))
def test_filing_figure_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string").select("v", numbers.filing_value("v").alias("x"))
    for row in df.collect():
        assert row.x == figure_rule(row.v), row.v
