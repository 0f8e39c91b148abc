"""Column expressions the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, the only thing that parts words.
BREAK = r"[ \t-\r]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, also where the body uses it inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    return F.coalesce(F.array_remove(F.split(text, BREAK + "+"), ""), F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    """How many such runs there are, as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")
