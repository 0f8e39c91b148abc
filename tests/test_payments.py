"""Mortgage payments, capped rents, turning points of prices and repairs of place names."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from hearth.plans import place_names, turning_points
from tests.frames import assert_same_rows, duck


def _cost(t, y, ends, penalty):
    total = 0.0
    for a, b in zip([0, *ends], ends):
        line = np.polyfit(t[a:b], y[a:b], 1)
        total += float(((np.polyval(line, t[a:b]) - y[a:b]) ** 2).sum()) + penalty
    return total


def test_cuts_are_the_best_of_all(spark):
    """Made-up series with gaps, noise and up to three bends, against every possible cutting."""
    rng = np.random.default_rng(3)
    for n in (5, 12, 23, 24, 40, 50):
        t = np.sort(rng.choice(80, size=n, replace=False)).astype(float)
        y = np.interp(t, [0, 20, 45, 80], rng.normal(size=4)) + rng.normal(scale=0.02, size=n)
        found = turning_points.best_cuts(t, y)
        options = [[*cuts, n] for k in range(n // 12) for cuts in combinations(range(12, n - 11), k) if all(b - a >= 12 for a, b in zip([0, *cuts], [*cuts, n]))]
        assert found == (min(options, key=lambda ends: _cost(t, y, ends, 0.01)) if n >= 12 else [n])


def test_series_cut_side_by_side_keep_their_own_cuts():
    """Made-up series of uneven lengths, some flat or straight, so that many cuttings tie."""
    rng = np.random.default_rng(5)
    series = []
    for n in (1, 11, 24, 36, 60, 90):
        t = np.sort(rng.choice(120, size=n, replace=False)).astype(float)
        series += [(t, np.full(n, 2.0)), (t, np.abs(t - 60) / 50), (t, np.where(t < 60, 1.0, 2.0)), (t, rng.normal(size=n).cumsum() / 10)]
    found = turning_points.cuts_of_series(series)
    assert found == [turning_points.best_cuts(t, y) for t, y in series]
    assert all(cuts == [len(t)] for cuts, (t, _) in zip(found[::4], series[::4]))


def test_stretches_cover_each_series_and_ignore_scale(spark, odd):
    values = spark.read.parquet(f"{odd}/home_values.parquet")
    got = turning_points.trend_stretches(values).orderBy("zip", "stretch").toPandas()
    scaled = turning_points.trend_stretches(values.selectExpr("zip", "date", "home_value * 7 AS home_value")).orderBy("zip", "stretch").toPandas()
    assert got.drop(columns="monthly_growth").equals(scaled.drop(columns="monthly_growth"))
    assert np.allclose(got["monthly_growth"].astype(float), scaled["monthly_growth"].astype(float), equal_nan=True)
    months = duck(odd).sql("""SELECT zip, count(DISTINCT date_trunc('month', try_strptime(date, '%Y-%m-%d'))) AS n FROM home_values
        WHERE home_value > 0 AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY zip HAVING n > 0""").df().set_index("zip")["n"]
    assert got.groupby("zip")["months"].sum().to_dict() == months.to_dict()


def test_place_names(spark, odd):
    """Made-up misspellings, and every unknown name of the tables against a plain comparison with all panel names."""
    known = spark.createDataFrame([("city", n) for n in ("San Pedro", "Santa Rosa", "Ojai", "LA")], "kind string, name string")
    unknown = spark.createDataFrame([("s", "city", n) for n in (" SAN  pedro\t", "Sta Rosa", "la", "Qqq")], "source string, kind string, name string")
    got = {r.name: (r.suggestion, r.similarity) for r in place_names.suggest_names(unknown, known).collect()}
    assert got == {" SAN  pedro\t": ("San Pedro", 1.0), "Sta Rosa": ("Santa Rosa", pytest.approx(5 / 9)), "la": ("LA", 1.0), "Qqq": (None, None)}

    pieces = lambda name: {p[i : i + 3] for p in [" ".join(name.lower().split())] for i in range(max(1, len(p) - 2))}
    con = duck(odd)
    for source, (column, kind) in place_names.NAMED.items():
        clean = {"county": r"trim(county, ' ' || chr(9))", "metro": "replace(metro, ', CA', '')", "city": "city"}[kind]
        panel = [r[0] for r in con.sql(f"SELECT DISTINCT {clean} FROM home_values WHERE {kind} IS NOT NULL").fetchall()]
        names = {r[0] for r in con.sql(f"SELECT {clean if source == 'crimes' else column} FROM {source} WHERE {column} IS NOT NULL").fetchall()} - set(panel)
        rows = {r.name: r for r in place_names.place_name_repairs(spark, odd).where(f"source = '{source}'").collect()}
        assert set(rows) == names
        for name in names:
            score, best = min((-len(pieces(name) & pieces(p)) / len(pieces(name) | pieces(p)), p) for p in panel)
            assert (rows[name].suggestion, rows[name].similarity) == ((best, pytest.approx(-score)) if -score >= 0.3 else (None, None))


def test_names_are_taken_apart_once_each(spark):
    """However often a made-up panel repeats a name, its pieces are found after the repeats are gone."""
    panel = spark.range(1000).selectExpr("'city' AS kind", "concat('San Pedro ', id % 3) AS name")
    unknown = spark.createDataFrame([("s", "city", "San Pedro 7")], "source string, kind string, name string")
    got = place_names.suggest_names(unknown, panel.distinct())
    assert [tuple(r) for r in got.collect()] == [("s", "San Pedro 7", "San Pedro 0", pytest.approx(8 / 10))]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_replace" in line]
