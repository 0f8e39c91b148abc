"""Metro-by-year tables: recode, roll up, attach wages and scale the candidates.

The rollup is one ``groupBy(metro, year)``, combined inside each map task,
so a metro holding a large share of the panel costs no more than any other.
The year-level fills before it aggregate by year and join back as a small
lookup instead of a window over a whole year.  The outputs are small
(metros x years) and are broadcast, after a size check, wherever they meet
household-sized tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.conform import metro_recode_table, recoded_metro, wage_unpivot
from hearth.operators.impute import fill_from, group_statistics
from hearth.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast
from hearth.operators.scale import apply_minmax, fit_minmax
from hearth.plans.panel import SHARE_COLUMNS, TAX_COLUMNS, build_panel, clean_panel
from hearth.presets import DEFAULT_YEAR, METRO_RULES, RECENT_FROM_YEAR
from hearth.sources.readers import read_source
from hearth.sources.store import TableStore, folder_signature

MEAN_COLUMNS = ("agi", "unemployment_rate", "density", "rate_30y", "rate_15y", *SHARE_COLUMNS)
SUM_COLUMNS = ("arson", "property_crimes", "violent_crimes", *TAX_COLUMNS, "population", "land_area")
METRO_YEAR_COLUMNS = (
    "metro", "year", "agi", "unemployment_rate", "density", "arson", "property_crimes", "violent_crimes",
    "rate_30y", "rate_15y", *SHARE_COLUMNS, *TAX_COLUMNS, "population", "land_area", "facility_count",
    "housing_wage",
)
# Metrics scaled to [0, 1] for the rent objective.
SCALED_COLUMNS = (
    "unemployment_rate", "density", "arson", "property_crimes", "violent_crimes", *SHARE_COLUMNS,
    "facility_count",
)
CANDIDATE_COLUMNS = ("metro", "year", "housing_wage", *SCALED_COLUMNS)
# Default metros for a side-by-side comparison: the wage sheet names the recode produces.
COMPARED_METROS = tuple(sorted({target for _, target in METRO_RULES}))


def rollup_metro_years(
    clean: DataFrame, wages: DataFrame, rules=METRO_RULES, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Clean panel rows from 2021 to one row per wage-sheet metro and year.

    Null shares take the year's mean and null tax figures the year's median;
    then means of known values, and sums that are 0 when all values are null.
    Sums count county and city figures once per ZIP-month, as the panel
    repeats them.  Every wage row is kept (with null figures when no panel
    metro matches); metros without a wage row are dropped.
    """
    n = max_broadcast_rows
    recent = clean.where(F.col("year") >= RECENT_FROM_YEAR).withColumn("metro", recoded_metro(rules))
    share_means = group_statistics(recent, SHARE_COLUMNS, ["year"], "mean")
    tax_medians = group_statistics(recent, TAX_COLUMNS, ["year"], "median")
    filled = fill_from(recent, share_means, SHARE_COLUMNS, ["year"], n)
    filled = fill_from(filled, tax_medians, TAX_COLUMNS, ["year"], n)
    grouped = (
        filled.where(F.col("metro").isNotNull())
        .groupBy("metro", "year")
        .agg(
            *[F.avg(c).alias(c) for c in MEAN_COLUMNS],
            *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in SUM_COLUMNS],
            F.coalesce(F.sum("facility_count"), F.lit(0).cast("bigint")).alias("facility_count"),
        )
    )
    # Every wage row survives: the wage table drives a left join to the (small) rollup.
    joined = wage_unpivot(wages).join(bounded_broadcast(grouped, n), ["metro", "year"], "left")
    return joined.select(*METRO_YEAR_COLUMNS)


def unmatched_wage_metros(recent_panel: DataFrame, wages: DataFrame, rules=METRO_RULES) -> DataFrame:
    """Wage-sheet metros no panel row carries, before ('raw') and after ('recoded') the recode."""
    wage_metros = wages.select("metro").where(F.col("metro").isNotNull()).distinct()
    raw = recent_panel.select("metro").where(F.col("metro").isNotNull()).distinct()
    recoded = recent_panel.select(recoded_metro(rules).alias("metro")).where(F.col("metro").isNotNull()).distinct()
    missing_raw = wage_metros.join(raw, "metro", "left_anti").withColumn("stage", F.lit("raw"))
    missing_recoded = wage_metros.join(recoded, "metro", "left_anti").withColumn("stage", F.lit("recoded"))
    return missing_raw.unionByName(missing_recoded)


def scale_candidates(metro_years: DataFrame) -> DataFrame:
    """Min-max scale the twelve metrics over all rows and years; metro, year and wage stay as they are."""
    stats = fit_minmax(metro_years, SCALED_COLUMNS)
    return apply_minmax(metro_years.select(*CANDIDATE_COLUMNS), stats)


# Jobs over a folder of source tables.

def metro_recode(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct (metro, city, county) of the value series with its recoded metro."""
    return metro_recode_table(read_source(spark, folder, "home_values"))


def housing_wage_long(spark: SparkSession, folder: str) -> DataFrame:
    """The wage sheet as (metro, year, housing_wage) rows."""
    return wage_unpivot(read_source(spark, folder, "housing_wage"))


def metro_year_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the panel, roll it up by recoded metro and year, attach wages; save ``metro_year``."""
    def build() -> DataFrame:
        return rollup_metro_years(clean_panel(spark, folder), read_source(spark, folder, "housing_wage"))

    return TableStore.for_folder(spark, folder).stage("metro_year", folder_signature(spark, folder), build)


def candidate_table(spark: SparkSession, folder: str) -> DataFrame:
    """The scaled candidate table the rent recommendations read; saved as ``candidates``."""
    def build() -> DataFrame:
        return scale_candidates(metro_year_dataset(spark, folder))

    return TableStore.for_folder(spark, folder).stage("candidates", folder_signature(spark, folder), build)


def metro_comparison(
    spark: SparkSession, folder: str, metros: Sequence[str] = COMPARED_METROS, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Scaled metrics and wage of the named metros in one year."""
    names = sorted(set(metros))
    return candidate_table(spark, folder).where((F.col("year") == year) & F.col("metro").isin(names))


def unmatched_metros(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage audit: wage metros missing from the 2021+ panel before and after recoding."""
    panel = build_panel(spark, folder).where(F.col("year") >= RECENT_FROM_YEAR)
    return unmatched_wage_metros(panel, read_source(spark, folder, "housing_wage"))

