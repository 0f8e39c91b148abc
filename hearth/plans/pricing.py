"""The packaged price model: train, save as one bundle, load, predict in dollars, and buy-side selection.

The bundle is one folder holding the fitted forest, the scaling statistics
of the training rows (features and label) and the target's name, so a
loaded bundle predicts exactly as the fitted model did.  Every target has
bundles of its own, each training adds a version, and what is computed from a
bundle belongs to that version.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.dates import epoch_seconds, month_label, month_start
from hearth.operators import linear
from hearth.operators.choose import BUY, BUY_HOURLY
from hearth.operators.conform import recoded_metro
from hearth.operators.joins import left_lookup
from hearth.operators.scale import stats_frame, stats_from_frame, unscale
from hearth.plans import models
from hearth.plans.metro import SCALED_COLUMNS, metro_year_dataset
from hearth.plans.panel import clean_panel, clean_panel_median
from hearth.plans.scenarios import (
    RECOMMENDATION_COLUMNS,
    default_scenario,
    pair_scores,
    recommend,
    sampled_recommend,
    scenario_table,
    single_choice,
)
from hearth.presets import (
    BUY_MONTHS,
    BUY_YEARS,
    DEFAULT_WEIGHTS,
    FOREST_MAX_BINS,
    FOREST_MAX_DEPTH,
    LABEL,
    METRO_RULES,
    RECENT_FROM_YEAR,
)
from hearth.sources.readers import read_source
from hearth.sources.store import TableStore, folder_signature, latest_version, new_version

BUNDLE = "price_model"
# The default buyer's income: the buy budget is ratio * income * 12 * 40.
DEFAULT_BUY_INCOME = 8000.0


@dataclass
class PriceModel:
    model: RandomForestRegressionModel
    stats: dict
    target: str
    version: str | None = None  # where it is saved

    @property
    def features(self) -> list[str]:
        return models.features_for(self.target)

    def predict(self, rows: DataFrame, out: str = "predicted") -> DataFrame:
        """``rows`` (raw panel columns) plus ``out``: the prediction in the target's own units.

        Features are z-scored with the training statistics into a vector, a
        missing feature counting as the training mean; the rows' own columns
        are left as they are.
        """
        scaled = []
        for c in self.features:
            mean, std = self.stats[c]
            z = F.lit(0.0) if mean is None else F.coalesce((F.col(c).cast("double") - F.lit(mean)) / F.lit(std), F.lit(0.0))
            scaled.append(z.alias(f"_z_{c}"))
        names = [f"_z_{c}" for c in self.features]
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows.select("*", *scaled))
        predicted = self.model.transform(vectors).drop("features", *names)
        mean, std = self.stats[self.target]
        return predicted.withColumn(out, unscale(F.col("prediction"), mean, std)).drop("prediction")


def save_bundle(spark: SparkSession, path: str, price: PriceModel) -> PriceModel:
    """Save model, scaling statistics and target as a new version in ``path``; earlier ones stay as they are."""
    version = new_version(path)
    price.model.save(f"{version}/forest")
    stats_frame(spark, price.stats).write.parquet(f"{version}/scaling")
    spark.createDataFrame([(price.target,)], "target string").write.parquet(f"{version}/target")
    return replace(price, version=version)


def load_bundle(spark: SparkSession, path: str) -> PriceModel:
    """The newest bundle saved in ``path``."""
    version = latest_version(spark, path, "target")
    if version is None:
        raise FileNotFoundError(f"no price model in {path}")
    target = spark.read.parquet(f"{version}/target").first()["target"]
    return PriceModel(RandomForestRegressionModel.load(f"{version}/forest"), stats_from_frame(spark.read.parquet(f"{version}/scaling")), target, version)


def bundle_path(spark: SparkSession, folder: str, target: str = LABEL) -> str:
    """Where this folder's models for ``target`` are saved unless the caller names another path."""
    return TableStore.for_folder(spark, folder).path(f"{BUNDLE}_{target}")


def fit_price_model(spark: SparkSession, folder: str, target: str = LABEL, model_path: str | None = None,
                    max_depth: int = FOREST_MAX_DEPTH, max_bins: int = FOREST_MAX_BINS) -> PriceModel:
    """Fit the forest on this folder's training rows (once per process) and save it with its scaling."""
    inputs = models.training_inputs(spark, folder, target)
    price = PriceModel(models.forest_model(spark, folder, target, max_depth, max_bins).model, inputs.stats, target)
    return save_bundle(spark, model_path or bundle_path(spark, folder, target), price)


def home_value_model(spark: SparkSession, folder: str) -> PriceModel:
    """The newest saved home-value model of this folder; one is trained first only where none was saved yet."""
    path = bundle_path(spark, folder)
    return load_bundle(spark, path) if latest_version(spark, path, "target") else fit_price_model(spark, folder)


def train_price_model(spark: SparkSession, folder: str, train: bool = True, target: str = LABEL, model_path: str | None = None,
                      max_depth: int = FOREST_MAX_DEPTH, max_bins: int = FOREST_MAX_BINS) -> DataFrame:
    """The packaged training job: clean panel, training table, split, scaling, forest, metrics, bundle.

    With ``train`` False the saved bundle (at ``model_path``, else this folder's own) is loaded and scored: nothing is
    fitted or written over, and rows are scaled as they were when it was trained.
    """
    if train:
        models.ml_dataset(spark, folder, target)
        price = fit_price_model(spark, folder, target, model_path, max_depth, max_bins)
    else:
        price = load_bundle(spark, model_path or bundle_path(spark, folder, target))
    rows = models.split_rows(clean_panel(spark, folder), price.target)
    parts = {side: models.predict_tree(price.model, models.prepare(df, price.stats, price.features), price.features)
             for side, df in rows.items()}
    std = price.stats[price.target][1]
    metrics = models.split_metrics("random_forest", parts, price.target)
    return metrics.withColumn("mae_dollars", F.col("mae") * F.lit(std)).withColumn(
        "rmse_dollars", F.col("rmse") * F.lit(std)
    )


def _held_out_raw(spark: SparkSession, folder: str) -> DataFrame:
    return models.held_out_rows(clean_panel(spark, folder))


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the fitted model and of the bundle loaded back from storage, side by side."""
    fitted = fit_price_model(spark, folder)
    loaded = load_bundle(spark, bundle_path(spark, folder))
    both = loaded.predict(fitted.predict(_held_out_raw(spark, folder), "predicted_before"), "predicted_after")
    return both.select("zip", "date", "predicted_before", "predicted_after")


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Dollar predictions of the saved bundle for every held-out panel row."""
    rows = _held_out_raw(spark, folder)
    out = home_value_model(spark, folder).predict(rows, "predicted")
    return out.select("zip", "date", F.col(LABEL).alias("actual"), "predicted")


def diagnostics(predictions: DataFrame) -> DataFrame:
    """Per month: pairs, mean actual and predicted dollars, and their correlation."""
    month = month_start(F.col("date"))
    corr = F.try_divide(F.covar_pop("actual", "predicted"), F.stddev_pop("actual") * F.stddev_pop("predicted"))
    grouped = predictions.where(F.col("date").isNotNull()).groupBy(month.alias("year_month")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("actual").alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"), corr.alias("_corr"),
    )
    return grouped.select(
        "year_month", month_label(F.col("year_month")).alias("month_label"),
        epoch_seconds(F.col("year_month")).alias("epoch_seconds"), "pairs", "mean_actual", "mean_predicted",
        F.when(F.col("pairs") >= 2, F.col("_corr")).alias("correlation"),
    )


def prediction_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out actual against predicted dollars, month by month."""
    return diagnostics(batch_predict(spark, folder))


def metro_predictions(clean: DataFrame, price: PriceModel, rules=METRO_RULES) -> DataFrame:
    """Mean per-row predicted home value by recoded metro and year, from 2021 on."""
    rows = clean.where(F.col("year") >= RECENT_FROM_YEAR).withColumn("metro", recoded_metro(rules))
    rows = rows.where(F.col("metro").isNotNull())
    predicted = price.predict(rows, "_predicted")
    return predicted.groupBy("metro", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("_predicted").alias("predicted_value")
    )


def predicted_metro_values(spark: SparkSession, folder: str) -> DataFrame:
    """The buy objective's input: mean predicted home value per recoded metro and year."""
    price = home_value_model(spark, folder)
    return TableStore.for_folder(spark, folder).stage(
        "metro_predictions", (folder_signature(spark, folder), price.version), lambda: metro_predictions(clean_panel(spark, folder), price))


BUY_CANDIDATE_COLUMNS = ("metro", "year", "housing_wage", "predicted_value", *SCALED_COLUMNS)


def buy_candidates(metro_years: DataFrame, predictions: DataFrame) -> DataFrame:
    """Unscaled metro-year metrics with the predicted value (null when no panel row predicts it)."""
    joined = metro_years.join(predictions.select("metro", "year", "predicted_value"), ["metro", "year"], "left")
    return joined.select(*BUY_CANDIDATE_COLUMNS)


def check_buy_candidates(candidates: DataFrame) -> DataFrame:
    """Add ``scorable``, whether the buy objective can score the row; repeated keys and impossible values fail the job."""
    per_key = candidates.groupBy("metro", "year").agg(F.count(F.lit(1)).alias("rows"), F.min("predicted_value").alias("least"))
    bad = per_key.where((F.col("rows") > 1) | (F.col("least") <= 0)).first()
    if bad:
        raise ValueError(f"{bad['rows']} rows for {bad['metro']} in {bad['year']}, lowest predicted value {bad['least']}")
    known = reduce(and_, [F.col(c).isNotNull() for c in candidates.columns])
    return candidates.withColumn("scorable", known & (F.col("housing_wage") != 0))


def metro_year_buy_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The table the buy objective reads: unscaled metro-year metrics with predicted values; saved as ``buy_candidates``."""
    joined = buy_candidates(metro_year_dataset(spark, folder), predicted_metro_values(spark, folder))
    columns = [c for c in BUY_CANDIDATE_COLUMNS if c != "predicted_value"] + ["predicted_value"]
    return TableStore.for_folder(spark, folder).write(check_buy_candidates(joined.select(*columns)), "buy_candidates")


def _buy_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return metro_year_buy_candidates(spark, folder).drop("scorable")


def least_incomes(households: DataFrame, predictions: DataFrame) -> DataFrame:
    """For each household, the cheapest metro of its decision year and the monthly income from which it can buy there."""
    cheapest = predictions.where(F.col("predicted_value").isNotNull()).groupBy(F.col("year").alias("decision_year")).agg(
        F.min(F.struct("predicted_value", "metro")).alias("best"))
    value, ratio = F.col("best.predicted_value"), F.col("ratio")
    return left_lookup(households, cheapest, ["decision_year"]).select(
        "household_id", F.col("decision_year").alias("year"), "best.metro", "best.predicted_value",
        F.when(ratio > 0, value / (ratio * BUY_MONTHS * BUY_YEARS)).alias("monthly_income"))


def buy_affordability_by_income(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest monthly income at which each household could buy anywhere."""
    return least_incomes(read_source(spark, folder, "households"), predicted_metro_values(spark, folder))


def buy_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Buy objective and affordability of every candidate of each household's decision year."""
    scenarios = scenario_table(read_source(spark, folder, "households"))
    pairs = pair_scores(scenarios, _buy_candidates(spark, folder), BUY)
    return pairs.select("household_id", "metro", "year", "predicted_value", "objective", "affordable")


def best_metro_buy(spark: SparkSession, folder: str, income: float = DEFAULT_BUY_INCOME) -> DataFrame:
    """The default buyer's best affordable metro in 2024, or 'no_solution'."""
    return single_choice(recommend(default_scenario(spark, income), _buy_candidates(spark, folder), BUY))


def scenario_recommendations_buy(spark: SparkSession, folder: str) -> DataFrame:
    """Every household's best affordable metro by the buy objective, from its hourly income; saved as ``recommendations_buy``."""
    scenarios = scenario_table(read_source(spark, folder, "households"))
    result = recommend(scenarios, _buy_candidates(spark, folder), BUY_HOURLY, method="exact_buy")
    return TableStore.for_folder(spark, folder).write(result, "recommendations_buy").select(*RECOMMENDATION_COLUMNS)


def recommend_end_to_end(
    spark: SparkSession, folder: str, income: float = DEFAULT_BUY_INCOME, train: bool = True, target: str = LABEL,
    weights: Sequence[float] = DEFAULT_WEIGHTS, model_path: str | None = None,
) -> DataFrame:
    """The command-line job: ETL, train or load the model, roll up metros, predict metro values,
    then choose a metro for the default buyer exactly and by sampling.

    Homes are priced by a home-value model: for any other ``target`` the model is trained or loaded as asked, and the
    prices come from this folder's home-value model.
    """
    if train:
        price = fit_price_model(spark, folder, target, model_path)
    else:
        price = load_bundle(spark, model_path or bundle_path(spark, folder, target))
    if price.target != LABEL:
        price = home_value_model(spark, folder)
    candidates = buy_candidates(metro_year_dataset(spark, folder), metro_predictions(clean_panel(spark, folder), price))
    candidates = TableStore.for_folder(spark, folder).write(candidates, "buyer_candidates")
    buyer = default_scenario(spark, income, weights=weights)
    exact = recommend(buyer, candidates, BUY, method="exact")
    sampled = sampled_recommend(buyer, candidates, BUY)
    return exact.unionByName(sampled).select("method", "year", "metro", "objective", "status")


def model_comparison_study(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling study: median-cleaned panel, five model families with penalty search,
    scored on the test rows and the held-out years.

    Rows with ``split`` "importance" rank the features of the two tree models instead of scoring them.
    """
    clean = clean_panel_median(spark, folder)
    inputs = models.model_inputs(clean, LABEL)
    held = models.prepare(models.held_out_rows(clean), inputs.stats, inputs.features)
    parts = {"test": inputs.test, "held_out": held}
    cv_rows, refits = models.cross_validate(inputs)
    fits = {"linear_regression": (0.0, *models.fit_linear(inputs, "ols", 0.0))}
    for name, (alpha, b, w) in refits.items():
        fits[f"{name}_regression"] = (alpha, b, w)
    out = None
    for name, (alpha, b, w) in fits.items():
        line = linear.prediction(inputs.features, b, w)
        scored = models.split_metrics(name, {s: df.withColumn("prediction", line) for s, df in parts.items()},
                                      inputs.target).withColumn("alpha", F.lit(float(alpha)))
        out = scored if out is None else out.unionByName(scored)
    ranks = []
    for name, fit in (("random_forest", models.fit_forest), ("gradient_boosting", models.fit_boosted)):
        saved = models.save_model(fit(inputs), TableStore.for_folder(spark, folder).path(f"study_{name}"))
        ranks += models.importance_rows(spark, name, inputs.features, saved)
        preds = {s: models.predict_tree(saved.model, df, inputs.features) for s, df in parts.items()}
        out = out.unionByName(models.split_metrics(name, preds, inputs.target).withColumn("alpha", F.lit(None).cast("double")))
    importance = spark.createDataFrame(ranks, models.IMPORTANCE_SCHEMA).withColumn("split", F.lit("importance"))
    out = out.unionByName(importance, allowMissingColumns=True)
    # The study's results are small; keep them and release the cached training rows.
    result = TableStore.for_folder(spark, folder).write(
        out.select("model", "alpha", "split", "rows", "mae", "rmse", "r2", "feature", "importance", "rank"), "model_comparison"
    )
    inputs.train.unpersist()
    return result
