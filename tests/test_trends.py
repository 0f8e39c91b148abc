"""Housing costs over time, coverage of the panel's joins, and choices under other incomes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearth.operators.choose import BUY_HOURLY
from hearth.plans import coverage, pricing, scenarios, trends, trends_sql
from hearth.sources import csv_files, readers
from tests.frames import assert_same_rows, duck


@pytest.mark.parametrize("which", ["small", "odd"])
def test_affordability_and_coverage(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    assert_same_rows(trends.affordability_trend(spark, folder).toPandas(), con.sql(trends_sql.AFFORDABILITY_SQL).df())
    assert_same_rows(coverage.source_join_coverage(spark, folder).toPandas(), con.sql(trends_sql.JOIN_COVERAGE_SQL).df())


def test_rents_are_forecast_for_every_row_and_from_the_past_only(spark, small):
    clean = trends.clean_panel(spark, small)
    got = trends.forecast_rents(clean)
    assert got.count() == clean.where("year >= 2023").count()
    assert got.where("predicted IS NULL OR isnan(predicted) OR predicted <= 0 OR predicted > 1e6").count() == 0
    mean = clean.where("year < 2023").agg(F.avg("rent")).first()[0]
    errors = got.where("actual IS NOT NULL").agg(F.avg((F.col("predicted") - F.col("actual")) ** 2), F.avg((F.col("actual") - mean) ** 2)).first()
    assert errors[0] < errors[1] / 2
    later = clean.withColumn("rent", F.when(F.col("year") < 2023, F.col("rent")))
    assert_same_rows(trends.forecast_rents(later).drop("actual").toPandas(), got.drop("actual").toPandas(), rel=1e-6)


def test_income_shifts(spark, small):
    rows = scenarios.income_shift_recommendations(spark, small).collect()
    counts = {(r.factor, r.year, r.metro): r.households for r in rows}
    assert len(counts) == len(rows)
    plain = scenarios.scenario_recommendations(spark, small).groupBy("year", "metro").count().collect()
    assert {(r.year, r.metro): r["count"] for r in plain} == {k[1:]: n for k, n in counts.items() if k[0] == 1.0}
    for year in {r.year for r in plain}:
        unserved = [counts.get((factor, year, None), 0) for factor in scenarios.INCOME_FACTORS]
        assert unserved == sorted(unserved, reverse=True)


def test_buying_by_hand(spark):
    """Two made-up metros: the cheap one can be bought from 500,000 / (0.25 * 480) dollars a month."""
    predictions = spark.createDataFrame([("a", 2024, 900_000.0), ("b", 2024, 500_000.0), ("c", 2023, None)], "metro string, year int, predicted_value double")
    homes = spark.createDataFrame([(1, 2024, 0.25), (2, 2024, 0.0), (3, 2023, 0.25), (4, 2020, None)], "household_id bigint, decision_year int, ratio double")
    got = {r.household_id: tuple(r)[1:] for r in pricing.least_incomes(homes, predictions).collect()}
    assert got == {1: (2024, "b", 500_000.0, 500_000 / 120), 2: (2024, "b", 500_000.0, None), 3: (2023, None, None, None), 4: (2020, None, None, None)}
    # 24.04 dollars an hour are 4,166.93 a month, just enough; 24.03 are not.
    incomes = spark.createDataFrame([(24.04, 0.25), (24.03, 0.25)], "income double, ratio double")
    assert [r.able for r in incomes.select((F.lit(500_000.0) <= BUY_HOURLY.cap()).alias("able")).collect()] == [True, False]


def test_csv_delivery_in_any_column_order(spark, odd, tmp_path):
    for name in ("home_values", "facilities"):
        table = readers.read_source(spark, odd, name)
        csv_files.write_csv(table.select(*reversed(table.columns)), f"{tmp_path}/{name}.csv")
        back = readers.read_source(spark, str(tmp_path), name, "csv")
        assert back.schema == table.schema and back.exceptAll(table).count() == table.exceptAll(back).count() == 0
    report = csv_files.load_csv_tables(spark, str(tmp_path), ("home_values", "facilities"))
    assert report.where("source = 'facilities' AND column = 'zip'").first().rows == readers.read_source(spark, odd, "facilities").count()
