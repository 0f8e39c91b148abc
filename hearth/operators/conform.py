"""Conform raw source tables to the panel's keys and units."""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.dates import month_number
from hearth.functions.text import strip_state, trim_blanks
from hearth.presets import METRO_RULES

DAY_COLUMNS = (
    "good_days", "moderate_days", "sensitive_days", "unhealthy_days", "very_unhealthy_days",
    "hazardous_days",
)
SHARE_COLUMNS = (
    "good_share", "moderate_share", "sensitive_share", "unhealthy_share", "very_unhealthy_share",
    "hazardous_share",
)


def recoded_metro(rules=METRO_RULES, metro: str = "metro", city: str = "city", county: str = "county") -> Column:
    """The first matching rule's metro name, else the metro itself.

    Conditions compare exactly; a null city or county matches no rule that
    names one, and a null metro with no matching rule stays null.
    """
    names = {"metro": metro, "city": city, "county": county}
    expr = None
    for conditions, target in rules:
        cond = reduce(and_, [F.col(names[c]).isin(list(values)) for c, values in conditions])
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(F.col(metro)) if expr is not None else F.col(metro)


def recode_metros(df: DataFrame, rules=METRO_RULES, out: str = "metro") -> DataFrame:
    """Recode the ``metro`` column by the ordered rules, using ``city`` and ``county``."""
    return df.withColumn(out, recoded_metro(rules))


def metro_recode_table(home_values: DataFrame, rules=METRO_RULES) -> DataFrame:
    """Distinct (metro, city, county) of the value series with the metro each recodes to."""
    combos = home_values.select(
        strip_state(F.col("metro")).alias("metro"), F.col("city"), trim_blanks(F.col("county")).alias("county")
    ).distinct()
    return combos.select("metro", "city", "county", recoded_metro(rules).alias("recoded_metro"))


_WAGE_COLUMN = re.compile(r"^wage_([0-9]+)$")


def wage_unpivot(wages: DataFrame, key: str = "metro") -> DataFrame:
    """Wide wage sheet (one ``wage_YYYY`` column per year) to (metro, year, housing_wage) rows.

    Year columns are taken from the sheet's schema; null cells keep their row.
    """
    year_columns = [c for c in wages.columns if c != key]
    years = {}
    for c in year_columns:
        m = _WAGE_COLUMN.match(c)
        if not m:
            raise ValueError(f"wage sheet column {c!r} is not named wage_<year>")
        years[c] = int(m.group(1))
    if not year_columns:
        raise ValueError("wage sheet has no year columns")
    long = wages.unpivot([key], year_columns, "wage_column", "housing_wage")
    year_of = F.create_map(*[x for c, y in years.items() for x in (F.lit(c), F.lit(y))])
    return long.select(
        F.col(key).alias("metro"),
        F.element_at(year_of, F.col("wage_column")).cast("int").alias("year"),
        F.col("housing_wage").cast("double").alias("housing_wage"),
    )


def air_quality_shares(air: DataFrame) -> DataFrame:
    """Day counts per category over monitored days; every share is null when no day was monitored."""
    shares = [
        F.try_divide(F.col(d).cast("double"), F.col("aqi_days").cast("double")).alias(s)
        for d, s in zip(DAY_COLUMNS, SHARE_COLUMNS)
    ]
    return air.select("metro", "year", *shares)


def unemployment_monthly(unemployment: DataFrame) -> DataFrame:
    """Month-name periods to month numbers; an unknown month name fails the job."""
    return unemployment.select(
        "county", "year", month_number(F.col("period")).alias("month"), "unemployment_rate"
    )


def facility_counts(facilities: DataFrame) -> DataFrame:
    """Licensed facilities per ZIP text as stored, repeated rows counted, null ZIPs skipped."""
    return (
        facilities.where(F.col("zip").isNotNull())
        .groupBy("zip")
        .agg(F.count(F.lit(1)).alias("facility_count"))
    )
