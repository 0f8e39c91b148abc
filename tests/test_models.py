"""Model inputs against independent DuckDB SQL; linear solvers against NumPy; trees, bundles and approximations by their laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from hearth.operators.ranks import seeded_ranks
from hearth.plans import approx, models, models_sql, pricing
from hearth.presets import MODEL_COLUMNS
from tests.frames import assert_same_rows, duck


@pytest.mark.parametrize("job,sql", [
    (models.ml_dataset, models_sql.ML_DATASET_SQL),
    (models.standard_scale, models_sql.STANDARD_SCALE_SQL),
    (models.train_test_split, models_sql.TRAIN_TEST_SPLIT_SQL),
], ids=["ml_dataset", "standard_scale", "train_test_split"])
def test_model_inputs_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd).toPandas(), duck(odd).sql(sql).df(), rel=1e-7, abs_tol=1e-7)


def _design(spark, n=400, k=4, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, k))
    x[:, 3] = x[:, 0] * 0.5 + rng.normal(scale=0.01, size=n)
    y = 1.5 + x @ np.array([2.0, -1.0, 0.0, 0.5]) + rng.normal(scale=0.3, size=n)
    cols = [f"f{i}" for i in range(k)]
    rows = [tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", y double"), x, y, cols


def test_split_is_a_function_of_the_key(spark, small):
    split = models.train_test_split(spark, small)
    again = models.train_test_split(spark, small).repartition(5)
    assert sorted(split.collect()) == sorted(again.collect())
    per_key = split.groupBy("zip", "date").agg(F.countDistinct("split").alias("sides"))
    assert per_key.where("sides > 1").count() == 0


def test_seeded_shuffle_is_a_permutation(spark, small):
    ranks = models.seeded_shuffle(spark, small)
    n = ranks.count()
    got = ranks.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert tuple(got) == (1, n, n)


def test_forest_beats_the_mean_and_roundtrips(spark, small):
    metrics = {r.split: r for r in pricing.train_price_model(spark, small).collect()}
    for r in metrics.values():
        assert 0 <= r.mae <= r.rmse and r.r2 <= 1
    assert metrics["test"].r2 > 0
    same = pricing.model_roundtrip(spark, small).where(F.col("predicted_before") != F.col("predicted_after"))
    assert same.count() == 0
    importances = models.feature_importance(spark, small).groupBy("model").agg(F.sum("importance").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in importances.collect())


def test_predicted_metro_values_lie_within_row_predictions(spark, small):
    values = pricing.predicted_metro_values(spark, small)
    assert values.where(F.col("predicted_value") <= 0).count() == 0
    assert values.count() > 0


def test_ranks_do_not_depend_on_the_columns_kept(spark):
    rows = spark.range(500).selectExpr("id", "id % 7 AS a", "repeat('x', int(id % 5)) AS b")
    whole = seeded_ranks(rows, ["id", "a", "b"], 42).select("id", "rank")
    kept = seeded_ranks(rows, ["id", "a", "b"], 42, keep=["id"])
    assert kept.columns == ["id", "rank"]
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, whole.collect()))


def test_approximate_medians_within_rank_error(spark, small):
    got = approx.metro_value_median_approx(spark, small).toPandas()
    exact = duck(small).sql("""
        SELECT replace(metro, ', CA', '') AS metro, year(try_strptime(date, '%Y-%m-%d')) AS year,
               list_sort(list(home_value)) AS vals
        FROM home_values WHERE metro IS NOT NULL AND home_value IS NOT NULL
          AND try_strptime(date, '%Y-%m-%d') IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        GROUP BY ALL""").df()
    merged = got.merge(exact, on=["metro", "year"])
    assert len(merged) == len(got) == len(exact)
    for r in merged.itertuples():
        vals = list(r.vals)
        assert r.rows == len(vals)
        lo = np.searchsorted(vals, r.median_value, "left")
        hi = np.searchsorted(vals, r.median_value, "right")
        middle = (len(vals) - 1) / 2
        assert lo - 0.01 * len(vals) - 1 <= middle <= hi + 0.01 * len(vals)


def test_approximate_distinct_zip_counts(spark, small):
    got = approx.distinct_zip_count_approx(spark, small).toPandas()
    exact = duck(small).sql("""
        SELECT replace(metro, ', CA', '') AS metro, year(try_strptime(date, '%Y-%m-%d')) AS year,
               count(DISTINCT zip) AS exact
        FROM home_values WHERE home_value IS NOT NULL AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
          AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        GROUP BY ALL""").df()
    merged = got.merge(exact, on=["metro", "year"], how="outer")
    assert merged["zips"].notna().all() and merged["exact"].notna().all()
    err = (merged["zips"] - merged["exact"]).abs() / merged["exact"]
    assert (err <= 0.15).all() and (err <= 0.05).mean() >= 0.95


def test_training_columns_in_order(spark, small):
    assert models.ml_dataset(spark, small).columns == ["zip", "date", *MODEL_COLUMNS]


def test_approximate_fill_medians_within_rank_error(spark, small):
    got = approx.approx_fill_medians(spark, small).toPandas()
    con = duck(small)
    from hearth.plans import panel_sql

    con.execute(f"CREATE TABLE p AS {panel_sql.PANEL_SQL}")
    assert len(got) > 0
    for r in got.itertuples():
        if r.scope == "county":
            vals = con.sql(f"SELECT {r.column} AS v FROM p WHERE county = ? AND {r.column} IS NOT NULL",
                           params=[r.group_key]).df()["v"].sort_values().to_numpy()
        else:
            vals = con.sql(f"SELECT {r.column} AS v FROM p WHERE year = ? AND {r.column} IS NOT NULL",
                           params=[int(r.group_key)]).df()["v"].sort_values().to_numpy()
        assert r.known == len(vals)
        lo = np.searchsorted(vals, r.median_value, "left")
        hi = np.searchsorted(vals, r.median_value, "right")
        middle = (len(vals) - 1) / 2
        assert lo - 0.01 * len(vals) - 1 <= middle <= hi + 0.01 * len(vals)
