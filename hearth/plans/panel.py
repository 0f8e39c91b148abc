"""The ZIP-by-month panel: join the ten sources, then clean it three ways.

Plan shape: values and rents are dealt to tasks by ZIP, once, and meet there on
their eight shared columns.  Every other source is a lookup that is broadcast
when its size check passes; larger ones go by ZIP to where the panel's rows are.
Income is interpolated in the same tasks, so the panel is never shuffled.  It is
written as a table, and the cleaning jobs only read that table row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.dates import parse_ymd
from hearth.functions.text import strip_state, trim_blanks, zip_text
from hearth.operators.conform import air_quality_shares, facility_counts, unemployment_monthly
from hearth.operators.impute import fill_from, group_statistics, interpolate_by_position
from hearth.operators.joins import BROADCAST_MAX_ROWS, deal, left_lookup, row_counts
from hearth.presets import RECENT_FROM_YEAR
from hearth.sources.readers import PANEL_SOURCES, load_sources
from hearth.sources.schemas import SERIES_KEYS
from hearth.sources.store import TableStore, folder_signature, setting

CRIME_COLUMNS = ("arson", "property_crimes", "violent_crimes")
TAX_COLUMNS = ("secured_value", "unsecured_value", "taxes_levied")
SHARE_COLUMNS = (
    "good_share", "moderate_share", "sensitive_share", "unhealthy_share", "very_unhealthy_share",
    "hazardous_share",
)
PANEL_COLUMNS = (
    "region_id", "zip", "region_type", "state", "city", "metro", "county", "date", "home_value", "rent",
    "year", "month", "agi", *CRIME_COLUMNS, "rate_30y", "rate_15y", "unemployment_rate",
    "population", "land_area", "density", "facility_count", *SHARE_COLUMNS, *TAX_COLUMNS,
)
#: Spark's setting to deal rows anew for a join on more columns than they are dealt by.
DEAL_ANEW = "spark.sql.requireAllClusterKeysForCoPartition"
_USABLE = "metro IS NOT NULL AND population IS NOT NULL"


def _dealt(df: DataFrame, rows: int) -> DataFrame:
    """Rows of a ZIP in one task, by the column ``_zip``, which is never null."""
    return deal(df.withColumn("_zip", F.coalesce("zip", F.lit(""))), "_zip", rows)


def _tax_of_places(tax: DataFrame, series: DataFrame) -> DataFrame:
    """Each city's tax figures for every ZIP in it, so that they can be joined where the ZIP's rows are."""
    return series.select("zip", "city").where("zip IS NOT NULL AND city IS NOT NULL").distinct().join(tax, "city")


def _joined(src: Mapping[str, DataFrame], max_broadcast_rows: int) -> DataFrame:
    """The panel's columns and ``_zip``, by which the rows are dealt to tasks."""
    income = src["income"].select(zip_text(F.col("zipcode")).alias("zip"), "year", "agi")
    crimes = src["crimes"].select(trim_blanks(F.col("county")).alias("county"), "year", *CRIME_COLUMNS)
    rates = src["mortgage_rates"].select(parse_ymd(F.col("date")).alias("date"), "rate_30y", "rate_15y")
    unemployment = unemployment_monthly(src["unemployment"])
    census = src["census"].select("zip", "population", "land_area", "density")
    facilities = facility_counts(src["facilities"])
    air = air_quality_shares(src["air_quality"].where(F.col("year") >= RECENT_FROM_YEAR))
    tax = src["property_tax"].where(F.col("fiscal_year") >= RECENT_FROM_YEAR).select(
        "city", F.col("fiscal_year").alias("year"), *TAX_COLUMNS
    )
    lookups = {
        "income": (income, ["zip", "year"]), "census": (census, ["zip"]), "facilities": (facilities, ["zip"]),
        "tax": (tax, ["city", "year"]), "crimes": (crimes, ["county", "year"]), "rates": (rates, ["date"]),
        "unemployment": (unemployment, ["county", "year", "month"]), "air": (air, ["metro", "year"]),
    }
    sizes = row_counts({"values": src["home_values"]} | {name: lookup for name, (lookup, _) in lookups.items()})
    hv, rents = _dealt(src["home_values"], sizes["values"]), _dealt(src["rents"], sizes["values"])
    # Within a ZIP the date tells most rows apart, so it is compared first.
    keys = sorted(SERIES_KEYS, key=lambda k: k != "date")
    same_series = reduce(and_, [hv[k].eqNullSafe(rents[k]) for k in keys], hv["_zip"] == rents["_zip"])
    # Both series grow with the data: a sort-merge join spills instead of holding either side in memory.
    series = hv.join(rents.hint("merge"), same_series, "left").select(hv["_zip"], *[hv[k] for k in SERIES_KEYS], hv["home_value"], rents["rent"])

    date = parse_ymd(F.col("date"))
    panel = series.select(
        "_zip", "region_id", "zip", "region_type", "state", "city",
        strip_state(F.col("metro")).alias("metro"),
        trim_blanks(F.col("county")).alias("county"),
        date.alias("date"), "home_value", "rent",
    ).withColumns({"year": F.year("date"), "month": F.month("date")})
    for name, (lookup, keys) in lookups.items():
        if sizes[name] <= max_broadcast_rows:
            panel = left_lookup(panel, F.broadcast(lookup), keys, None)
            continue
        if name == "tax":
            lookup, keys = _tax_of_places(lookup, src["home_values"]), ["zip", *keys]
        if "zip" in keys:
            # Few rows of such a lookup meet in a task, so they are hashed, and the panel is neither moved nor sorted.
            lookup, keys = _dealt(lookup, sizes["values"]).hint("shuffle_hash"), ["_zip", *keys]
        panel = left_lookup(panel, lookup, keys, None)
    panel = panel.withColumn("facility_count", F.coalesce(F.col("facility_count"), F.lit(0).cast("bigint")))
    return panel.select("_zip", *PANEL_COLUMNS)


def join_panel(src: Mapping[str, DataFrame], max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """One row per value-series row, carrying every source's figures for its ZIP and month.

    Repeated rows are kept and repeated lookup keys multiply rows, as a left
    join does.  Rents match on the eight raw leading columns with null
    matching null; every other lookup matches on non-null keys only.
    """
    return _joined(src, max_broadcast_rows).select(*PANEL_COLUMNS)


def with_income_filled(panel: DataFrame, series: Sequence[str] = ("zip",)) -> DataFrame:
    """Add ``agi_filled``, income interpolated over the usable rows of each ZIP, and the year of the last known one.

    Usable rows have a metro and a population.  They are ordered by date (nulls last), then by every other column, so
    tied dates still get a stable position.
    """
    order = [F.col(c).asc_nulls_last() for c in ("date", *[c for c in PANEL_COLUMNS if c not in ("date", "zip")])]
    usable = panel.withColumn("_usable", F.expr(_USABLE))
    return interpolate_by_position(usable, "agi", [*series, "_usable"], order, into="agi_filled", since="year").drop("_usable")


def clean_default(panel: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS, from_year: int | None = None) -> DataFrame:
    """The default cleaning recipe, over all rows or those from ``from_year`` on.

    Drop rows with no metro or population; interpolate income by position
    within each ZIP (ordered by date), then fill what is left with the
    county-year mean of the interpolated income; fill each crime count with
    its county median, then with the date median of the county-filled column.
    Known values never change; null group keys fill nothing.

    ``panel`` may bring the columns of ``with_income_filled``.
    """
    n = max_broadcast_rows
    kept = (panel if "agi_filled" in panel.columns else with_income_filled(panel)).where(_USABLE)
    income = F.col("agi_filled")
    if from_year is not None:
        # Later rows follow each other in a ZIP's order, so only fills that rest on an earlier row differ.
        kept, income = kept.where(F.col("year") >= from_year), F.when(F.col("agi_filled_since") >= from_year, income)
    kept = kept.withColumn("agi", income).select(*PANEL_COLUMNS)
    crime_county = group_statistics(kept, CRIME_COLUMNS, ["county"], "median")
    county_filled = fill_from(kept, crime_county, CRIME_COLUMNS, ["county"], n)
    crime_date = group_statistics(county_filled, CRIME_COLUMNS, ["date"], "median")
    agi_county_year = group_statistics(kept, ["agi"], ["county", "year"], "amount_mean")
    out = fill_from(county_filled, agi_county_year, ["agi"], ["county", "year"], n)
    return fill_from(out, crime_date, CRIME_COLUMNS, ["date"], n).select(*PANEL_COLUMNS)


def clean_median(panel: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The modelling study's recipe.

    Drop rows with no home value; fill income with its county median (all
    years together); fill crime counts by county median, then date median of
    the filled column; finally drop rows with no population.  Rows with a
    null metro stay.
    """
    n = max_broadcast_rows
    kept = panel.where(F.col("home_value").isNotNull())
    agi_county = group_statistics(kept, ["agi"], ["county"], "median")
    crime_county = group_statistics(kept, CRIME_COLUMNS, ["county"], "median")
    out = fill_from(kept, agi_county, ["agi"], ["county"], n)
    out = fill_from(out, crime_county, CRIME_COLUMNS, ["county"], n)
    crime_date = group_statistics(out, CRIME_COLUMNS, ["date"], "median")
    out = fill_from(out, crime_date, CRIME_COLUMNS, ["date"], n)
    return out.where(F.col("population").isNotNull()).select(*PANEL_COLUMNS)


def clean_recent(panel: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The scenario study's recipe: keep years from 2021 first, then clean as the default recipe."""
    return clean_default(panel, max_broadcast_rows, RECENT_FROM_YEAR)


def _stage(spark: SparkSession, folder: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    return TableStore.for_folder(spark, folder).stage(name, folder_signature(spark, folder), build)


def panel_with_income(src: Mapping[str, DataFrame], max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``join_panel`` with the columns of ``with_income_filled``, found while the rows of a ZIP are still together."""
    return with_income_filled(_joined(src, max_broadcast_rows), ("_zip", "zip")).drop("_zip")


def _panel_table(spark: SparkSession, folder: str) -> DataFrame:
    """Table ``panel``, written as ``panel_with_income`` makes it."""
    with setting(spark, DEAL_ANEW, "false"):
        return _stage(spark, folder, "panel", lambda: panel_with_income(load_sources(spark, folder, PANEL_SOURCES)))


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Join the ten raw sources in ``folder`` into the panel and save it as table ``panel``."""
    return _panel_table(spark, folder).select(*PANEL_COLUMNS)


def clean_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the panel, clean it with the default recipe and save table ``clean_panel``."""
    return _stage(spark, folder, "clean_panel", lambda: clean_default(_panel_table(spark, folder)))


def clean_panel_median(spark: SparkSession, folder: str) -> DataFrame:
    """Build the panel and clean it with the modelling study's median recipe."""
    return _stage(spark, folder, "clean_panel_median", lambda: clean_median(build_panel(spark, folder)))


def clean_panel_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Build the panel, keep 2021 on, then clean with the default recipe over those rows alone."""
    return _stage(spark, folder, "clean_panel_recent", lambda: clean_recent(_panel_table(spark, folder)))
