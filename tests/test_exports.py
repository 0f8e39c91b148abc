"""Exports and ordered views."""

from __future__ import annotations

from pyspark.sql import functions as F

from hearth.plans import exports, panel, scenarios
from hearth.sources import csv_files, readers


def test_csv_export_round_trips_the_panel_exactly(spark, odd):
    back = exports.csv_sink(spark, odd)
    whole = panel.build_panel(spark, odd)
    assert back.schema == whole.schema
    assert back.exceptAll(whole).count() == 0 and whole.exceptAll(back).count() == 0


def test_sort_and_head(spark, small):
    rows = exports.sort_rows(spark, small).select("metro", "zip", "date").collect()
    keys = [(r.metro is None, r.metro or "", r.zip, -(r.date.toordinal() if r.date else -10**9)) for r in rows]
    assert keys == sorted(keys)
    head = exports.head_rows(spark, small).collect()
    values = spark.read.parquet(f"{small}/home_values.parquet").orderBy("zip", "date", "home_value").limit(5).collect()
    assert [tuple(r) for r in head] == [tuple(r) for r in values]


def test_report_keeps_each_run_once(spark, small):
    exports.scenario_report(spark, small, run="first")
    report = exports.scenario_report(spark, small, run="second")
    per_run = {r.run: r["count"] for r in report.groupBy("run").count().collect()}
    valid = scenarios.scenario_table(spark.read.parquet(f"{small}/households.parquet")).count()
    assert per_run["first"] == per_run["second"] == valid
    assert report.where(F.col("run") == "second").select("household_id").distinct().count() == valid


def test_exported_csv_is_compressed(spark, tmp_path):
    rows = spark.range(20000).selectExpr("id", "'Los Angeles County' AS county", "DATE '2024-01-31' AS date")
    csv_files.write_csv(rows, f"{tmp_path}/rows.csv")
    written = sum(f.stat().st_size for f in (tmp_path / "rows.csv").iterdir())
    assert written < 20000 * len("Los Angeles County") / 2
    assert readers.read_csv(spark, f"{tmp_path}/rows.csv", rows.schema).exceptAll(rows).count() == 0
