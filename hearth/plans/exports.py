"""Exports and ordered views: the panel as headed CSV, sorted and top rows, saved recommendation runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans.panel import build_panel, clean_panel
from hearth.plans.scenarios import RECOMMENDATION_COLUMNS, saved_recommendations
from hearth.sources.csv_files import write_csv
from hearth.sources.readers import read_csv, read_source
from hearth.sources.store import TableStore, new_version


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Export the joined panel as headed CSV under ``panel_csv`` and read it back by column name."""
    panel = build_panel(spark, folder)
    path = new_version(TableStore.for_folder(spark, folder).path("panel_csv"))
    write_csv(panel, path)
    return read_csv(spark, path, panel.schema)


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The clean panel sorted by metro, then ZIP, then newest month first; nulls last throughout."""
    return clean_panel(spark, folder).orderBy(
        F.col("metro").asc_nulls_last(), F.col("zip").asc_nulls_last(), F.col("date").desc_nulls_last()
    )


def head_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` value-series rows by ZIP and month text (a top-n, merged from per-task tops)."""
    values = read_source(spark, folder, "home_values")
    return values.orderBy(F.col("zip").asc_nulls_last(), F.col("date").asc_nulls_last(),
                          F.col("home_value").asc_nulls_last()).limit(n)


def scenario_report(spark: SparkSession, folder: str, run: str = "latest") -> DataFrame:
    """Every saved recommendation run, tagged by run, after saving this one as ``run``."""
    runs = saved_recommendations(spark, folder, run)
    return runs.select("run", *RECOMMENDATION_COLUMNS)
