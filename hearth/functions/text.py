"""Text clean-up of place names and keys, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix the value and rent series append to every metro name.
STATE_SUFFIX = ", CA"
# Characters stripped from both ends of county names: space and tab.
BLANKS = " \t"


def strip_state(c: Column, suffix: str = STATE_SUFFIX) -> Column:
    """Remove every occurrence of the state suffix from a metro name."""
    return F.replace(c, F.lit(suffix), F.lit(""))


def trim_blanks(c: Column) -> Column:
    """Strip surrounding spaces and tabs (``F.trim`` strips spaces only)."""
    return F.btrim(c, F.lit(BLANKS))


def zip_text(c: Column) -> Column:
    """A numeric ZIP as digit text, e.g. 90012 -> '90012'."""
    return c.cast("bigint").cast("string")
