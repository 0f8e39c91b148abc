"""Reads, audits and profiles of the raw series and the panel.

Every profile is a single aggregation over its table (one pass, combined
inside each task before any shuffle); wide results are turned long with
``unpivot`` afterwards, on the one-row aggregate.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.dates import parse_ymd
from hearth.operators.conform import air_quality_shares as shares_of
from hearth.operators.conform import facility_counts, unemployment_monthly as monthly
from hearth.plans.panel import PANEL_COLUMNS, build_panel, clean_panel, clean_panel_median, join_panel
from hearth.presets import HELD_OUT_FROM_YEAR
from hearth.sources.readers import PANEL_SOURCES, load_sources, read_source

NUMERIC_TYPES = {"int": "int", "bigint": "bigint", "double": "double"}


LOG = logging.getLogger(__name__)


def typed_values(home_values: DataFrame, observation: Observation | None = None) -> DataFrame:
    """The value series with its month-end text read as a date and a flag for unreadable dates.

    With ``observation`` the number of bad dates is published as the
    observed metric ``bad_dates`` when the result is computed.
    """
    date = parse_ymd(F.col("date"))
    out = home_values.select(
        "region_id", "zip", "region_type", "state", "city", "metro", "county", date.alias("date"), "home_value",
        (F.col("date").isNotNull() & date.isNull()).alias("bad_date"),
    )
    if observation is not None:
        out = out.observe(observation, F.count_if(F.col("bad_date")).alias("bad_dates"))
    return out


def duplicate_keys(home_values: DataFrame) -> DataFrame:
    """(zip, date text) keys that occur more than once, with their row and distinct-value counts."""
    grouped = home_values.groupBy("zip", "date").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("home_value").alias("value_count")
    )
    return grouped.where(F.col("row_count") >= 2).withColumn("revised", F.col("value_count") > 1)


def observation_counts(home_values: DataFrame) -> DataFrame:
    """Per ZIP: all rows, rows with a value, and the first and last readable month with a value."""
    dated = F.when(F.col("home_value").isNotNull(), parse_ymd(F.col("date")))
    return home_values.groupBy("zip").agg(
        F.count(F.lit(1)).alias("row_count"), F.count("home_value").alias("value_count"),
        F.min(dated).alias("first_date"), F.max(dated).alias("last_date"),
    )


def null_counts(df: DataFrame, stage: str) -> DataFrame:
    """One row per column: the table's row count and the column's null count."""
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )
    long = wide.unpivot(["_rows"], list(df.columns), "column", "null_count")
    return long.select(F.lit(stage).alias("stage"), "column", F.col("_rows").alias("rows"), "null_count")


def numeric_profile(df: DataFrame) -> DataFrame:
    """One row per numeric column: type, rows, non-null count, minimum and maximum as double."""
    numeric = [(f.name, f.dataType.simpleString()) for f in df.schema.fields
               if f.dataType.simpleString() in NUMERIC_TYPES]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c, _ in numeric:
        aggs.append(F.struct(
            F.count(c).alias("non_null"), F.min(c).cast("double").alias("min_value"),
            F.max(c).cast("double").alias("max_value"),
        ).alias(c))
    wide = df.agg(*aggs)
    long = wide.unpivot(["_rows"], [c for c, _ in numeric], "column", "_stats")
    types = F.create_map(*[x for c, t in numeric for x in (F.lit(c), F.lit(NUMERIC_TYPES[t]))])
    return long.select(
        "column", F.element_at(types, F.col("column")).alias("type"), F.col("_rows").alias("rows"),
        F.col("_stats.non_null").alias("non_null"), F.col("_stats.min_value").alias("min_value"),
        F.col("_stats.max_value").alias("max_value"),
    )


def pearson(x: str, y: str):
    """Pearson correlation; null for fewer than two pairs or a constant side, clamped to [-1, 1]."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(F.count(F.lit(1)) >= 2, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def value_rent_pairs(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("home_value").isNotNull() & F.col("rent").isNotNull())


def correlation_table(panel: DataFrame) -> DataFrame:
    """Value-rent correlation over all pairs and per metro."""
    pairs = value_rent_pairs(panel)
    overall = pairs.agg(F.count(F.lit(1)).alias("pairs"), pearson("home_value", "rent").alias("correlation"))
    overall = overall.select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("metro"), "pairs", "correlation")
    per_metro = pairs.where(F.col("metro").isNotNull()).groupBy("metro").agg(
        F.count(F.lit(1)).alias("pairs"), pearson("home_value", "rent").alias("correlation")
    )
    return overall.unionByName(per_metro.select(F.lit("metro").alias("scope"), "metro", "pairs", "correlation"))


def trend_line(panel: DataFrame) -> DataFrame:
    """Least-squares line of rent on home value."""
    pairs = value_rent_pairs(panel)
    slope = F.try_divide(F.covar_pop("home_value", "rent"), F.var_pop("home_value"))
    line = pairs.agg(F.count(F.lit(1)).alias("pairs"), slope.alias("_slope"),
                     F.avg("rent").alias("_my"), F.avg("home_value").alias("_mx"))
    slope_ok = F.when(F.col("pairs") >= 2, F.col("_slope"))
    return line.select("pairs", slope_ok.alias("slope"), (F.col("_my") - slope_ok * F.col("_mx")).alias("intercept"))


def date_at_fraction(rows: DataFrame, fraction: float = 0.8) -> DataFrame:
    """The date of the 0-based row floor(fraction * n) of rows ordered by date (nulls excluded).

    Counts per date are aggregated first; the running total then runs over
    one row per date, never over the rows themselves.
    """
    per_date = rows.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = per_date.withColumn("_upto", F.sum("_n").over(upto)).withColumn(
        "rows", F.sum("_n").over(Window.partitionBy())
    )
    counted = counted.withColumn("position", F.floor(F.col("rows") * F.lit(fraction)).cast("bigint"))
    return counted.groupBy("rows", "position").agg(
        F.min(F.when(F.col("_upto") > F.col("position"), F.col("date"))).alias("split_date")
    )


# Jobs over a folder of source tables.

def home_values_typed_read(spark: SparkSession, folder: str) -> DataFrame:
    """The value series with parsed dates; how many dates are unreadable goes to the log."""
    values = typed_values(read_source(spark, folder, "home_values"))
    LOG.info("home_values in %s: %d unreadable dates", folder, values.where("bad_date").count())
    return values


def unemployment_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """County unemployment keyed by month number; an unknown month name fails the job."""
    return monthly(read_source(spark, folder, "unemployment"))


def air_quality_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Air-quality day shares per metro and year."""
    return shares_of(read_source(spark, folder, "air_quality"))


def facility_count(spark: SparkSession, folder: str) -> DataFrame:
    """Licensed facilities per ZIP text."""
    return facility_counts(read_source(spark, folder, "facilities"))


def panel_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (zip, date) keys of the value series."""
    return duplicate_keys(read_source(spark, folder, "home_values"))


def region_observation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Observation counts and date range per ZIP of the value series."""
    return observation_counts(read_source(spark, folder, "home_values"))


def distinct_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (zip, city, county, metro) of the value series with their row counts."""
    return read_source(spark, folder, "home_values").groupBy("zip", "city", "county", "metro").agg(
        F.count(F.lit(1)).alias("rows")
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of every panel column, joined and after default cleaning."""
    return null_counts(build_panel(spark, folder), "joined").unionByName(
        null_counts(clean_panel(spark, folder), "clean")
    )


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row, non-null, minimum and maximum of each numeric panel column."""
    return numeric_profile(build_panel(spark, folder).select(*PANEL_COLUMNS))


def value_rent_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Home value against rent: Pearson correlation overall and per metro."""
    return correlation_table(build_panel(spark, folder))


def rent_value_trend_line(spark: SparkSession, folder: str) -> DataFrame:
    """Slope and intercept of rent on home value."""
    return trend_line(build_panel(spark, folder))


def split_point(spark: SparkSession, folder: str) -> DataFrame:
    """The date at the 80 percent row of the modelling study's clean panel."""
    return date_at_fraction(clean_panel_median(spark, folder))


def region_series(spark: SparkSession, folder: str, zip_code: str | None = None) -> DataFrame:
    """Value and rent history of one ZIP (default: the smallest ZIP text of the value series)."""
    sources = load_sources(spark, folder, PANEL_SOURCES)
    if zip_code is None:
        zip_code = sources["home_values"].agg(F.min("zip")).first()[0]
    # Only this ZIP's values and rents go into the joins.
    own = {name: sources[name].where(F.col("zip") == zip_code) for name in ("home_values", "rents")}
    rows = join_panel({**sources, **own}).where(F.col("date").isNotNull())
    return rows.select("zip", "date", "home_value", "rent")


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Clean panel rows labelled history (before 2023) or held out."""
    rows = clean_panel(spark, folder).where(F.col("year").isNotNull())
    side = F.when(F.col("year") < HELD_OUT_FROM_YEAR, F.lit("history")).otherwise(F.lit("held_out"))
    return rows.select("zip", "date", "year", side.alias("split"))

