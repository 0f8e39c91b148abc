"""What was returned or saved stays valid whatever runs later, and predictions follow the model in use."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearth.plans import metro, models, panel, pricing
from hearth.presets import LABEL
from hearth.sources.store import TableStore, drop_old_versions


def test_old_versions_go_only_when_asked(spark, small):
    store = TableStore.for_folder(spark, small)
    first = store.write(spark.range(3).toDF("n"), "numbers")
    second = store.write(spark.range(5).toDF("n"), "numbers")
    assert (first.count(), second.count(), store.read("numbers").count()) == (3, 5, 5)
    assert drop_old_versions(spark) >= 1
    assert second.count() == store.read("numbers").count() == 5
    with pytest.raises(Exception, match="FILE_NOT_EXIST|does not exist"):
        first.count()


@pytest.fixture
def quick_trees(monkeypatch):
    """A few trees are enough to tell models apart."""
    fit = models.fit_forest
    monkeypatch.setattr(models, "fit_forest", lambda inputs, **settings: fit(inputs, trees=5, **settings))
    models.forget_models()
    yield
    models.forget_models()


def test_predictions_follow_the_model_in_use(spark, small, quick_trees):
    def metro_mean():
        return pricing.predicted_metro_values(spark, small).agg(F.avg("predicted_value")).first()[0]

    def row_mean():
        return pricing.batch_predict(spark, small).agg(F.avg("predicted")).first()[0]

    pricing.train_price_model(spark, small, max_depth=1)
    shallow, objective = (metro_mean(), row_mean()), pricing.buy_objective(spark, small)
    pairs = objective.count()
    pricing.train_price_model(spark, small, target="agi", max_depth=2)
    assert (metro_mean(), row_mean()) == pytest.approx(shallow)  # a model of something else prices no home
    choice = pricing.recommend_end_to_end(spark, small, target="agi").collect()
    assert (metro_mean(), row_mean()) == pytest.approx(shallow) and len(choice) == 2
    pricing.train_price_model(spark, small)
    deep = metro_mean(), row_mean()
    assert all(abs(a - b) > 1 for a, b in zip(deep, shallow))
    pricing.best_metro_buy(spark, small)
    assert objective.count() == pairs


def test_no_preset_depth_ends_a_branch(spark, small, quick_trees):
    assert models.forest_model(spark, small).model.getMaxDepth() == 30  # as deep as Spark grows trees
    deepest = max(tree.depth for tree in models.forest_model(spark, small).model.trees)
    assert deepest > 10


def test_importance_is_the_share_of_all_reduction(spark, small, quick_trees):
    """Recomputed from each tree: its own importances, weighted by how much its splits took off the squared error."""
    saved = models.forest_model(spark, small)
    got = {f: v for _, f, v, _ in models.importance_rows(spark, "forest", models.features_for(), saved)}
    nodes = spark.read.parquet(f"{saved.path}/data").select("treeID", "nodeData.*").where("leftChild >= 0").collect()
    weights = [sum(n.gain * n.impurityStats[0] for n in nodes if n.treeID == i) for i in range(5)]
    shares = [sum(w * tree.featureImportances[i] for w, tree in zip(weights, saved.model.trees)) / sum(weights) for i in range(len(got))]
    assert list(got.values()) == pytest.approx(shares) and sum(shares) == pytest.approx(1)


def test_later_years_are_scored_like_the_test_rows(spark, small, quick_trees, monkeypatch):
    boost = models.fit_boosted
    monkeypatch.setattr(models, "fit_boosted", lambda inputs: boost(inputs, trees=3))
    scores = {(r.model, r.split): r for r in models.holdout_evaluation(spark, small).collect()}
    assert {m for m, _ in scores} == {"linear_regression", "random_forest", "gradient_boosting"} and len(scores) == 6
    clean = panel.clean_panel(spark, small)
    held = clean.where((F.col("year") >= 2023) & F.col(LABEL).isNotNull())
    price = pricing.PriceModel(models.forest_model(spark, small).model, models.training_inputs(spark, small).stats, LABEL)
    error = F.col("predicted") - F.col(LABEL)
    expected = price.predict(held).agg(F.count(error), F.avg(F.abs(error)), F.sqrt(F.avg(error * error))).first()
    scale, row = price.stats[LABEL][1], scores["random_forest", "held_out"]
    assert (row.rows, row.mae * scale, row.rmse * scale) == pytest.approx(tuple(expected))
    boosted = {r.split: r for r in models.gradient_boosting(spark, small).collect()}
    assert boosted["test"].rmse == pytest.approx(scores["gradient_boosting", "test"].rmse) and boosted["test"].r2 > 0
    study = pricing.model_comparison_study(spark, small).toPandas()
    assert study.groupby("split").size().to_dict() == {"test": 5, "held_out": 5, "importance": 22}
    assert ((study["mae"] <= study["rmse"]) | study["mae"].isna()).all()
