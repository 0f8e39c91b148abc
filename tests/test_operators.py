"""Hand-worked cases for the operators' edge semantics, on rows built here."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearth.functions.dates import month_number, parse_ymd
from hearth.functions.text import strip_state, trim_blanks
from hearth.operators.conform import air_quality_shares, facility_counts, recoded_metro, wage_unpivot
from hearth.operators.impute import cascade_fill, fill_by_groups, group_statistics, interpolate_by_position
from hearth.operators.scale import apply_minmax, apply_standard, fit_minmax, fit_standard


def _values(df, col, order="i"):
    return [r[col] for r in df.orderBy(order).collect()]


def test_interpolation_by_position(spark):
    df = spark.createDataFrame(
        [("z", i, v) for i, v in enumerate([None, 10.0, None, None, 40.0, None])], "zip string, i int, v double"
    )
    out = interpolate_by_position(df, "v", ["zip"], [F.col("i")])
    assert _values(out, "v") == [None, 10.0, 20.0, 30.0, 40.0, 40.0]


def test_interpolation_counts_positions_not_time(spark):
    rows = [("z", datetime.date(2021, 1, 31), 10.0), ("z", datetime.date(2021, 2, 28), None),
            ("z", datetime.date(2021, 12, 31), 40.0)]
    df = spark.createDataFrame(rows, "zip string, i date, v double")
    out = interpolate_by_position(df, "v", ["zip"], [F.col("i")])
    assert _values(out, "v") == [10.0, 25.0, 40.0]


def test_interpolation_stays_within_each_series(spark):
    rows = [("a", 1, 1.0), ("a", 2, None), ("b", 1, None), ("b", 2, 5.0), ("b", 3, None)]
    df = spark.createDataFrame(rows, "zip string, i int, v double")
    out = interpolate_by_position(df, "v", ["zip"], [F.col("i")])
    assert _values(out, "v", ["zip", "i"]) == [1.0, 1.0, None, 5.0, 5.0]


def test_group_median_fills_only_nulls(spark):
    df = spark.createDataFrame([(1, "g", 1.0), (2, "g", 2.0), (3, "g", None), (4, None, None)],
                               "i int, k string, v double")
    out = fill_by_groups(df, ["v"], ["k"], "median")
    assert _values(out, "v") == [1.0, 2.0, 1.5, None]


def test_medians_read_equal_rows_once(spark):
    rows = [("a", 1.0, None)] * 5 + [("a", 2.0, 7.0), ("a", 4.0, None)] + [("b", 3.0, None), ("b", 6.0, None), (None, 1.0, 1.0)]
    stats = group_statistics(spark.createDataFrame(rows, "k string, v double, w double"), ["v", "w"], ["k"], "median")
    assert {(r.k, r._fill_v, r._fill_w) for r in stats.collect()} == {("a", 1.0, 7.0), ("b", 4.5, None)}
    plan = stats._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [k" in plan.split("percentile", 1)[1]


def test_cascade_uses_the_already_filled_column(spark):
    rows = [("A", 1, 10.0), ("A", 2, None), ("B", 1, 30.0), ("B", 2, 50.0), ("C", 1, None), ("C", 2, None)]
    df = spark.createDataFrame(rows, "county string, d int, v double")
    out = cascade_fill(df, ["v"], [["county"], ["d"]], "median")
    got = {(r.county, r.d): r.v for r in out.collect()}
    assert got[("A", 2)] == 10.0
    assert got[("C", 1)] == 20.0 and got[("C", 2)] == 30.0


def test_text_and_date_functions(spark):
    # Place names and dates below are made up for the test.
    df = spark.createDataFrame(
        [("Napa, CA", "\tVarden County ", "2021-01-31", "Feb"), ("A, CA, CA", "X", "2019-02-30", "dec"),
         (None, None, "31/01/2020", None)],
        "metro string, county string, d string, p string",
    )
    out = df.select(strip_state(F.col("metro")).alias("m"), trim_blanks(F.col("county")).alias("c"),
                    parse_ymd(F.col("d")).alias("d"), month_number(F.col("p")).alias("p")).collect()
    assert [r.m for r in out] == ["Napa", "A", None]
    assert [r.c for r in out] == ["Varden County", "X", None]
    assert [r.d for r in out] == [datetime.date(2021, 1, 31), None, None]
    assert [r.p for r in out] == [2, 12, None]


def test_only_whole_dates_are_read(spark):
    """Texts made up for the test: what surrounds a date, or is missing in it, makes it unreadable."""
    texts = ["2024-02-29", "2024-02-29\n", " 2024-02-29", "2024-02-29 ", "2024-2-29", "2024-02", "2023-02-29", "+2024-02-29", "2024-02-29T00", ""]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, d string").withColumn("read", parse_ymd(F.col("d")))
    assert _values(df, "read") == [datetime.date(2024, 2, 29)] + [None] * 9


def test_unknown_month_name_fails(spark):
    df = spark.createDataFrame([("Annual",)], "p string")
    with pytest.raises(PySparkException):
        df.select(month_number(F.col("p"))).collect()


def test_air_shares_null_without_monitored_days(spark):
    df = spark.createDataFrame([("m", 2021, 0, 0, 0, 0, 0, 0, 0), ("m", 2022, 4, 1, 1, 1, 1, 0, 0)],
                               "metro string, year int, aqi_days int, good_days int, moderate_days int, "
                               "sensitive_days int, unhealthy_days int, very_unhealthy_days int, hazardous_days int")
    rows = air_quality_shares(df).orderBy("year").collect()
    assert rows[0].good_share is None
    assert rows[1].good_share == 0.25 and sum(rows[1][2:]) == 1.0


def test_facility_counts_keep_zip_text_as_stored(spark):
    df = spark.createDataFrame([("a",), ("a",), (" a",), ("a-1",), (None,)], "zip string")
    got = {r.zip: r.facility_count for r in facility_counts(df).collect()}
    assert got == {"a": 2, " a": 1, "a-1": 1}


# Geography rows made up for the test, one per recode rule.
@pytest.mark.parametrize("metro,city,county,expected", [
    ("Sacramento-Roseville-Folsom", None, "X", "Sacramento-Roseville-Arden-Arcade"),
    ("Anything", "Irvine", "San Benito County", "San Benito County"),
    ("Sacramento-Roseville-Folsom", "Yolo", "X", "Yolo"),
    ("Los Angeles-Long Beach-Anaheim", "Anaheim", "X", "Santa Ana-Anaheim-Irvine"),
    (None, None, None, None),
    ("Napa", "napa", "x", "Napa"),
])
def test_metro_recode_rules(spark, metro, city, county, expected):
    df = spark.createDataFrame([(metro, city, county)], "metro string, city string, county string")
    assert df.select(recoded_metro().alias("r")).first().r == expected


def test_wage_unpivot_keeps_null_cells_and_reads_years_from_names(spark):
    df = spark.createDataFrame([("m", 1.0, None, 3.0)], "metro string, wage_2019 double, wage_2030 double, wage_7 double")
    got = {(r.year, r.housing_wage) for r in wage_unpivot(df).collect()}
    assert got == {(2019, 1.0), (2030, None), (7, 3.0)}


def test_standard_scale_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "v double")
    out = _values(apply_standard(df, fit_standard(df, ["v"])).withColumn("i", F.monotonically_increasing_id()), "v")
    assert out[0] is None or out[-1] is None
    vals = sorted(v for v in out if v is not None)
    assert vals == pytest.approx([-1.224744871, 0.0, 1.224744871])


def test_minmax_scale_constant_and_nulls(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, None), (None, 5.0)], "a double, b double")
    out = apply_minmax(df, fit_minmax(df, ["a", "b"])).collect()
    assert sorted((r.a is None, r.a) for r in out) == [(False, 0.0), (False, 0.5), (False, 1.0), (True, None)]
    assert sorted((r.b is None, r.b) for r in out) == [(False, 0.0), (False, 0.0), (False, 0.0), (True, None)]


def test_interpolation_is_independent_of_partitioning(spark):
    rows = [("z%d" % (i % 7), i, None if i % 3 else float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "zip string, i int, v double")
    a = interpolate_by_position(df, "v", ["zip"], [F.col("i")])
    b = interpolate_by_position(df.repartition(13), "v", ["zip"], [F.col("i")])
    assert sorted(a.collect()) == sorted(b.collect())
    w = Window.partitionBy("zip")
    assert a.select(F.count("v").over(w)).count() == 200


def test_interpolation_collapses_copies_without_changing_results(spark):
    # A series where one row is repeated many times, next to distinct rows.
    rows = [("z", 1, 10.0)] + [("z", 2, None)] * 50 + [("z", 3, None), ("z", 4, 62.0), ("z", 5, None)]
    df = spark.createDataFrame(rows, "zip string, i int, v double")
    out = sorted(r.v for r in interpolate_by_position(df, "v", ["zip"], [F.col("i"), F.col("v")]).collect())
    # Positions 1..55: the copies take 2..51, then 52 (null), 53 (62.0), 54 (trailing).
    expected = sorted([10.0] + [10.0 + 52.0 * (p - 1) / 52 for p in range(2, 52)] + [10.0 + 52.0 * 51 / 52, 62.0, 62.0])
    assert out == pytest.approx(expected)
