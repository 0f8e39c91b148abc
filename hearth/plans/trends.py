"""Housing costs over time: against income by metro and year, and monthly rents forecast past the known series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.operators import linear
from hearth.operators.joins import left_lookup
from hearth.operators.scale import fit_standard
from hearth.plans.models import prepare
from hearth.plans.panel import build_panel, clean_panel
from hearth.presets import HELD_OUT_FROM_YEAR

RENT_FEATURES = ("log_value", "log_income", "log_density", "years")


def affordability(panel: DataFrame) -> DataFrame:
    """Mean value, rent and income of each metro and year, their ratios, and their change from the year before.

    Income is published late, so a year without any takes the metro's latest earlier year that has some.
    """
    means = panel.where(F.col("metro").isNotNull() & F.col("year").isNotNull()).groupBy("metro", "year").agg(
        F.avg("home_value").alias("mean_value"), F.avg("rent").alias("mean_rent"), F.avg("agi").alias("own_income"))
    by_year = Window.partitionBy("metro").orderBy("year")  # one row for each year of a metro
    latest = F.last(F.when(F.col("own_income").isNotNull(), F.struct("year", "own_income")), ignorenulls=True).over(by_year)

    def change(column: str):
        return F.try_divide(column, F.first(column).over(by_year.rangeBetween(-1, -1)))

    income = F.col("latest.own_income")
    return means.select(
        "*", latest.alias("latest"), change("mean_value").alias("value_change"), change("mean_rent").alias("rent_change"),
        change("own_income").alias("income_change"),
    ).select(
        "metro", "year", "mean_value", "mean_rent", F.col("latest.year").alias("income_year"), income.alias("mean_income"),
        F.try_divide("mean_value", income).alias("value_to_income"), F.try_divide(12 * F.col("mean_rent"), income).alias("rent_to_income"),
        "value_change", "rent_change", "income_change")


def _rent_features(clean: DataFrame) -> DataFrame:
    """Panel rows with the inputs of the rent line; a figure that is missing or not positive gives null."""
    def log(column: str):
        return F.when(F.col(column) > 0, F.ln(column))

    return clean.select(
        "zip", "date", "year", "rent", log("home_value").alias("log_value"), log("agi").alias("log_income"), log("density").alias("log_density"),
        (F.months_between("date", F.lit("2000-01-01").cast("date")) / 12).alias("years"))


def forecast_rents(clean: DataFrame, from_year: int = HELD_OUT_FROM_YEAR) -> DataFrame:
    """Forecast the rent of every row from ``from_year`` on, learning from the rents before it only.

    A line gives the logarithm of rent by home value, income, density and time, so a ZIP without a rent series gets a
    forecast too.  A ZIP that has one keeps its own distance from the line, as it was in its last known year.  A
    missing feature counts as its mean.
    """
    rows = _rent_features(clean)
    known = rows.where((F.col("year") < from_year) & (F.col("rent") > 0)).withColumn("log_rent", F.ln("rent"))
    stats = fit_standard(known, RENT_FEATURES)
    known = prepare(known, stats, RENT_FEATURES)
    moments = linear.collect_moments(known, RENT_FEATURES, "log_rent")
    if not moments.n:
        raise ValueError(f"no rent before {from_year} to learn from")
    line = linear.prediction(RENT_FEATURES, *linear.ridge(moments, 1.0))
    yearly = known.groupBy("zip", "year").agg(F.avg(F.col("log_rent") - line).alias("own"))
    own = yearly.groupBy("zip").agg(F.max_by("own", "year").alias("own"))
    ahead = left_lookup(prepare(rows.where(F.col("year") >= from_year), stats, RENT_FEATURES), own, ["zip"])
    return ahead.select("zip", "date", F.col("rent").alias("actual"), F.exp(line + F.coalesce("own", F.lit(0.0))).alias("predicted"))


# Jobs over a folder of source tables.

def affordability_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Where housing costs outpace income, by metro and year."""
    return affordability(build_panel(spark, folder))


def rent_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rents forecast for the held-out years, beside those observed."""
    return forecast_rents(clean_panel(spark, folder))
