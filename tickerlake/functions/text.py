"""Tokenising and counting expressions over text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of the whitespace characters space, tab, newline, carriage return and form feed.
WHITESPACE_RUN = r"[ \t\n\r\f]+"
# Anything that is not a Unicode letter or digit.
NON_ALNUM_RUN = r"[^\p{L}\p{N}]+"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(text: str | Column) -> Column:
    """Pieces after splitting on whitespace runs, without trimming: '' gives 1, ' a b ' gives 4."""
    return F.size(F.split(col_of(text), WHITESPACE_RUN, -1)).cast("int")


def char_count(text: str | Column) -> Column:
    return F.length(col_of(text)).cast("int")


def whitespace_tokens(text: str | Column) -> Column:
    """Non-empty pieces of text split on whitespace runs."""
    return F.filter(F.split(col_of(text), WHITESPACE_RUN, -1), lambda t: t != "")


def alnum_tokens(text: str | Column, lower: bool = True) -> Column:
    """Non-empty pieces split on anything that is not a letter or digit, lower-cased by default."""
    c = col_of(text)
    if lower:
        c = F.lower(c)
    return F.filter(F.split(c, NON_ALNUM_RUN, -1), lambda t: t != "")


def token_set(text: str | Column) -> Column:
    """Distinct lower-case letter-or-digit tokens; an empty array for null text."""
    return F.coalesce(F.array_distinct(alnum_tokens(text)), F.array().cast("array<string>"))


def squash_spaces(text: str | Column) -> Column:
    """Trimmed, lower case, inner whitespace runs as one space."""
    return F.regexp_replace(F.lower(F.trim(col_of(text))), r"\s+", " ")
