"""Approximate summaries that stay cheap at any scale.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) and
distinct counts its HyperLogLog++ sketch (``approx_count_distinct``): both
keep a fixed-size state per group, merge across tasks before the shuffle,
and never hold a group's values in memory, so a metro holding a third of
all rows costs what any other does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.dates import parse_ymd
from hearth.functions.text import strip_state
from hearth.plans.panel import CRIME_COLUMNS, TAX_COLUMNS, build_panel
from hearth.presets import RECENT_FROM_YEAR
from hearth.sources.readers import read_source

# Quantile sketch accuracy: rank error at most 1/ACCURACY of the group's rows.
ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def dated_values(home_values: DataFrame) -> DataFrame:
    """Value rows with a readable date and a value; metro without the state suffix, plus the year."""
    date = parse_ymd(F.col("date"))
    return home_values.where(F.col("home_value").isNotNull() & date.isNotNull()).select(
        "zip", strip_state(F.col("metro")).alias("metro"), F.year(date).alias("year"), "home_value"
    )


def metro_year_medians(home_values: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Exact row counts and approximate median home value per metro and year."""
    rows = dated_values(home_values).where(F.col("metro").isNotNull())
    return rows.groupBy("metro", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("home_value", 0.5, accuracy).alias("median_value")
    )


def fill_medians(panel: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate medians behind the fills: crime counts per county, tax figures per year from 2021."""

    def long(df: DataFrame, scope: str, key: str, columns) -> DataFrame:
        wide = df.groupBy(F.col(key).cast("string").alias("group_key")).agg(
            *[F.struct(F.count(c).alias("known"), F.percentile_approx(c, 0.5, accuracy).alias("median_value")).alias(c)
              for c in columns]
        )
        out = wide.unpivot(["group_key"], list(columns), "column", "_m")
        return out.select("column", F.lit(scope).alias("scope"), "group_key", F.col("_m.known").alias("known"),
                          F.col("_m.median_value").alias("median_value"))

    counties = long(panel.where(F.col("county").isNotNull()), "county", "county", CRIME_COLUMNS)
    years = long(panel.where(F.col("year") >= RECENT_FROM_YEAR), "year", "year", TAX_COLUMNS)
    return counties.unionByName(years).where(F.col("known") > 0)


def metro_year_zip_counts(home_values: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct ZIPs with a value per metro (null metro its own group) and year."""
    return dated_values(home_values).groupBy("metro", "year").agg(
        F.approx_count_distinct("zip", rsd).alias("zips")
    )


def metro_value_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median home value per metro and year."""
    return metro_year_medians(read_source(spark, folder, "home_values"))


def approx_fill_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate group medians of crime counts per county and tax figures per year."""
    return fill_medians(build_panel(spark, folder))


def distinct_zip_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct ZIPs with a value per metro and year."""
    return metro_year_zip_counts(read_source(spark, folder, "home_values"))
