"""Jobs over several input folders in one process: each folder keeps its own tables and models."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from hearth.operators.choose import RENT, best_sampled, candidate_lists, sampled_by_join, with_candidates
from hearth.plans import models, panel, pricing, scenarios
from hearth.sources import csv_files, readers
from hearth.sources.store import TableStore, folder_signature


def test_going_back_to_a_folder_gives_the_same_answer(spark, small, odd):
    first = models.linear_regression(spark, small).collect()
    whole = panel.build_panel(spark, small)
    rows = whole.count()
    other = models.linear_regression(spark, odd).collect()
    assert models.linear_regression(spark, small).collect() == first != other
    assert whole.count() == rows


def test_a_saved_model_is_loaded_as_it_is(spark, small, odd):
    """A shallow forest is enough to tell a loaded model from a newly fitted one."""
    path = tempfile.mkdtemp(prefix="run-") + "/model"
    trained = pricing.train_price_model(spark, small, model_path=path, max_depth=3)
    before = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}
    loaded = pricing.train_price_model(spark, small, train=False, model_path=path)
    for a, b in zip(trained.orderBy("split").collect(), loaded.orderBy("split").collect()):
        assert a.rows == b.rows and a.rmse == pytest.approx(b.rmse)
    choice = pricing.recommend_end_to_end(spark, odd, train=False, model_path=path, weights=(1, 0, 0, 0, 0, 0)).collect()
    assert [r.method for r in choice] == ["exact", "sampled"]
    assert before == {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}


def test_changed_inputs_are_noticed(spark, small):
    folder = tempfile.mkdtemp(prefix="run-")
    values = pq.read_table(f"{small}/home_values.parquet")
    pq.write_table(values.slice(0, 10), f"{folder}/home_values.parquet")
    before = folder_signature(spark, f"file://{folder}")
    pq.write_table(values.slice(0, 20), f"{folder}/home_values.parquet")
    assert folder_signature(spark, f"file://{folder}") != before


def test_csv_keeps_white_space_empty_text_and_line_breaks(spark):
    """The texts are made up for the test."""
    rows = [(1, " a "), (2, ""), (3, None), (4, "two\nlines"), (5, 'a "quoted", text'), (6, "back\\slash")]
    df = spark.createDataFrame(rows, "id int, text string")
    path = tempfile.mkdtemp(prefix="run-") + "/csv"
    csv_files.write_csv(df, path)
    assert sorted(map(tuple, readers.read_csv(spark, path, df.schema).collect())) == rows


def test_an_empty_run_replaces_an_earlier_one(spark, small):
    store = TableStore.for_folder(spark, small)
    rows = spark.createDataFrame([(1,), (2,)], "household_id int")
    store.replace_run(rows, "runs", "007")
    store.replace_run(rows, "runs", "8")
    left = store.replace_run(rows.limit(0), "runs", "8")
    assert {r.run for r in left.collect()} == {"007"}


def test_sampled_choice_over_a_join_makes_the_same_draws(spark, small):
    households, candidates = scenarios.scenarios_and_candidates(spark, small)
    arrays = best_sampled(with_candidates(households, candidate_lists(candidates)), RENT).select("household_id", "_best")
    joined = sampled_by_join(households, candidates, RENT).select("household_id", "_best")
    assert sorted(arrays.collect(), key=lambda r: r[0]) == sorted(joined.collect(), key=lambda r: r[0])
    assert scenarios.compare_methods(households, candidates, max_rows=0).count() == households.count()
