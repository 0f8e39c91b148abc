"""Date parsing and calendar parts, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

_YMD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_ymd(c: Column) -> Column:
    """Text in the form YYYY-MM-DD to a date; any other text or an impossible date gives null."""
    return F.when(c.rlike(_YMD), c.try_cast("date"))


def month_number(period: Column, strict: bool = True) -> Column:
    """Month abbreviation (case ignored) to 1..12.

    With ``strict`` a non-null text that is not an abbreviation fails the job
    instead of quietly producing a null month.
    """
    lookup = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(m), F.lit(i + 1))])
    month = F.try_element_at(lookup, F.lower(period))
    if not strict:
        return month
    bad = period.isNotNull() & month.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("not a month abbreviation: "), period))).otherwise(month)


def month_start(c: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(c, "month")


def epoch_seconds(day: Column) -> Column:
    """Midnight UTC of a date as seconds since 1970, independent of the session time zone."""
    return F.unix_date(day).cast("bigint") * F.lit(86400)


def month_label(day: Column) -> Column:
    """A date's month as 'YYYY-MM'."""
    return F.date_format(day, "yyyy-MM")
