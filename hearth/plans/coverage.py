"""How well the panel's sources meet: rows of each source that no value row finds, and value rows that find nothing.

Every source row becomes its join key, and every value row its key for each source.  Counting both by key in one
grouping reads each table once, and a frequent key is added up inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.dates import month_number, parse_ymd
from hearth.functions.text import strip_state, trim_blanks, zip_text
from hearth.presets import RECENT_FROM_YEAR
from hearth.sources.readers import PANEL_SOURCES, load_sources
from hearth.sources.schemas import SERIES_KEYS


def _key(*parts: Column, when: Column | None = None) -> Column:
    """The parts as text; null, which meets nothing, if a part is null or ``when`` does not hold."""
    usable = reduce(Column.__and__, [p.isNotNull() for p in parts])
    return F.when(usable if when is None else usable & when, F.array(*[p.cast("string") for p in parts]))


def _source_keys() -> dict[str, Column]:
    c = F.col
    return {
        # In the rent series' key null meets null.
        "rents": F.array(*[c(k).cast("string") for k in SERIES_KEYS]),
        "income": _key(zip_text(c("zipcode")), c("year")),
        "crimes": _key(trim_blanks(c("county")), c("year")),
        "mortgage_rates": _key(parse_ymd(c("date"))),
        "unemployment": _key(c("county"), c("year"), month_number(c("period"))),
        "census": _key(c("zip")),
        "facilities": _key(c("zip")),
        "air_quality": _key(c("metro"), c("year"), when=c("year") >= RECENT_FROM_YEAR),
        "property_tax": _key(c("city"), c("fiscal_year"), when=c("fiscal_year") >= RECENT_FROM_YEAR),
    }


def _value_keys() -> dict[str, Column]:
    c, date = F.col, parse_ymd(F.col("date"))
    year, recent = F.year(date), F.year(date) >= RECENT_FROM_YEAR
    county = trim_blanks(c("county"))
    return {
        "rents": F.array(*[c(k).cast("string") for k in SERIES_KEYS]),
        "income": _key(c("zip"), year), "crimes": _key(county, year), "mortgage_rates": _key(date),
        "unemployment": _key(county, year, F.month(date)), "census": _key(c("zip")), "facilities": _key(c("zip")),
        "air_quality": _key(strip_state(c("metro")), year, when=recent), "property_tax": _key(c("city"), year, when=recent),
    }


def join_coverage(src: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each source joined to the value series: its rows and unused rows, value rows and unmatched ones."""
    values = src["home_values"].select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("source"), key.alias("key")) for name, key in _value_keys().items()])).alias("k")).select(
        "k.*", F.lit(0).alias("given"), F.lit(1).alias("asked"))
    given = [src[name].select(F.lit(name).alias("source"), key.alias("key"), F.lit(1).alias("given"), F.lit(0).alias("asked"))
             for name, key in _source_keys().items()]
    by_key = reduce(DataFrame.unionByName, given, values).groupBy("source", "key").agg(F.sum("given").alias("given"), F.sum("asked").alias("asked"))
    met = F.col("key").isNotNull() & (F.col("given") > 0) & (F.col("asked") > 0)

    def total(column: str, which: Column = F.lit(True)) -> Column:
        return F.sum(F.when(which, F.col(column)).otherwise(0))

    counts = by_key.groupBy("source").agg(
        total("given").alias("source_rows"), total("given", ~met).alias("unused_rows"),
        total("asked").alias("panel_rows"), total("asked", ~met).alias("unmatched_rows"))
    names = src["home_values"].sparkSession.createDataFrame([(n,) for n in _source_keys()], "source string")
    return names.join(counts, "source", "left").fillna(0)  # a source is listed also if there is nothing to count


def source_join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of every join that builds the panel."""
    return join_coverage(load_sources(spark, folder, PANEL_SOURCES))
