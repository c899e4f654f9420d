"""Lenient parsing of numbers written as text. Every parser returns null instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlake.functions.text import col_of

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
PLAIN_INTEGER = r"^-?[0-9]+\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def plain_double(text: str | Column) -> Column:
    """A double when the text is an optional '-', digits and an optional fraction; else null."""
    c = col_of(text)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def plain_bigint(text: str | Column) -> Column:
    """A bigint when the text is only digits with an optional leading '-', and in range; else null."""
    c = col_of(text)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("bigint"))


def strict_timestamp(text: str | Column) -> Column:
    """A timestamp when the text is exactly 'yyyy-MM-dd HH:mm:ss' and a valid time; else null."""
    c = col_of(text)
    return F.when(
        c.rlike(TIMESTAMP_TEXT),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"),
    )


def revenue_amount(revenue: str | Column) -> Column:
    """The silver layer's simple rule: drop every '$', ',' and 'M', read a plain decimal, and
    multiply by one million when the text holds an upper-case 'M'. Anything else is null."""
    r = col_of(revenue)
    stripped = F.regexp_replace(r, "[$,M]", "")
    scale = F.when(r.contains("M"), F.lit(1_000_000.0)).otherwise(F.lit(1.0))
    return plain_double(stripped) * scale


# Currency of a money text: symbol or ISO code (codes case-insensitive), checked in this order.
CURRENCY_RULES = [
    ("USD", r"\$|(?i:\busd\b)"),
    ("JPY", r"¥|(?i:\bjpy\b)"),
    ("EUR", r"€|(?i:\beur\b)"),
    ("SGD", r"(?i:\bsgd\b)"),
]
_CURRENCY_MARKS = r"[$¥€]|(?i:\b(usd|jpy|eur|sgd)\b)"
_MONEY_BODY = r"^-?[0-9]+(\.[0-9]+)?M?\z"


def money_currency(text: str | Column) -> Column:
    c = col_of(text)
    out = F.lit(None).cast("string")
    for code, pattern in reversed(CURRENCY_RULES):
        out = F.when(c.rlike(pattern), F.lit(code)).otherwise(out)
    return out


def money_amount(text: str | Column) -> Column:
    """Two-decimal amount of a money text: symbol or code, commas and surrounding spaces removed,
    an optional 'M' suffix scaling by one million before rounding half up."""
    c = col_of(text)
    body = F.trim(F.regexp_replace(F.regexp_replace(c, _CURRENCY_MARKS, ""), ",", ""))
    number = F.regexp_replace(body, "M$", "").try_cast("decimal(38,10)")
    # Scale first, then round half up, each branch on its own so no intermediate rounding occurs.
    amount = F.when(
        body.endswith("M"), F.round(number * F.lit(1_000_000), 2)
    ).otherwise(F.round(number, 2))
    return F.when(body.rlike(_MONEY_BODY), amount.try_cast("decimal(20,2)"))


def filing_value(text: str | Column) -> Column:
    """A filing figure in USD millions: '$', 'USD', commas and spaces dropped, parentheses mean
    negative, 'billion' multiplies by 1000 and 'million' by 1; the rest must be a decimal number."""
    c = F.lower(col_of(text))
    negative = c.contains("(") & c.contains(")")
    scale = F.when(c.contains("billion"), F.lit(1000.0)).otherwise(F.lit(1.0))
    body = F.regexp_replace(c, r"billion|million|usd|[$,()\s]", "")
    value = plain_double(body) * scale
    return F.when(negative, -value).otherwise(value)


def filing_whole_number(text: str | Column) -> Column:
    """A whole count such as employees: same cleaning as filing_value, null unless an integer."""
    c = F.lower(col_of(text))
    negative = c.contains("(") & c.contains(")")
    body = F.regexp_replace(c, r"usd|[$,()\s]", "")
    value = plain_bigint(body)
    return F.when(negative, -value).otherwise(value)
