"""Home-value models: training table, scaling, splits, linear and tree models, evaluation.

Linear models (least squares, ridge, lasso and their cross-validated
penalty search) are solved from sufficient statistics gathered in one pass
(``operators.linear``).  Tree ensembles use MLlib.  Features and label are
z-scored with statistics fitted on the training rows; a missing feature
becomes 0, the training mean.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from hearth.operators import linear
from hearth.operators.metrics import regression_metrics
from hearth.operators.ranks import seeded_ranks
from hearth.operators.scale import apply_standard, fit_standard, stats_frame
from hearth.plans.panel import clean_panel
from hearth.presets import (
    BOOSTED_MAX_DEPTH,
    BOOSTED_STEP,
    BOOSTED_TREES,
    CV_FOLDS,
    FOREST_LEAF_SHARE,
    FOREST_MAX_BINS,
    FOREST_MAX_DEPTH,
    FOREST_TREES,
    HELD_OUT_FROM_YEAR,
    LABEL,
    LASSO_ALPHAS,
    MODEL_COLUMNS,
    RIDGE_ALPHAS,
    SEED,
    TEST_FRACTION,
    TREE_MEMORY_MB,
    TREE_MEMORY_SETTING,
)
from hearth.sources.store import TableStore, folder_signature, new_version

TRAINING_COLUMNS = ("zip", "date", *MODEL_COLUMNS)


def features_for(target: str = LABEL) -> list[str]:
    """The eleven model columns other than the target, in their fixed order."""
    if target not in MODEL_COLUMNS:
        raise ValueError(f"target must be one of {MODEL_COLUMNS}")
    return [c for c in MODEL_COLUMNS if c != target]


def training_rows(clean: DataFrame, target: str = LABEL) -> DataFrame:
    """Clean panel rows before the held-out years with a known target: zip, date and the twelve columns."""
    rows = clean.where((F.col("year") < HELD_OUT_FROM_YEAR) & F.col(target).isNotNull())
    return rows.select("zip", "date", *[F.col(c).cast("double").alias(c) for c in MODEL_COLUMNS])


def held_out_rows(clean: DataFrame, target: str = LABEL) -> DataFrame:
    """Clean panel rows of the held-out years with a known target, in the training table's shape."""
    rows = clean.where((F.col("year") >= HELD_OUT_FROM_YEAR) & F.col(target).isNotNull())
    return rows.select("zip", "date", *[F.col(c).cast("double").alias(c) for c in MODEL_COLUMNS])


def _unit_hash(seed: int, salt: str) -> Column:
    """A number in [0, 2^32) from md5 of the seed, a salt, the ZIP and the date: equal keys, equal numbers."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(salt), F.col("zip"), F.date_format("date", "yyyy-MM-dd"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_side(seed: int = SEED, test_fraction: float = TEST_FRACTION) -> Column:
    """'test' for about ``test_fraction`` of the (zip, date) keys, else 'train'; a function of seed and key only."""
    bound = int(test_fraction * 2**32)
    return F.when(_unit_hash(seed, "split") < F.lit(bound), F.lit("test")).otherwise(F.lit("train"))


def fold_of(folds: int = CV_FOLDS, seed: int = SEED) -> Column:
    """Cross-validation fold 0..folds-1 of a (zip, date) key."""
    return F.pmod(_unit_hash(seed, "fold"), F.lit(folds)).cast("int")


def prepare(df: DataFrame, stats: dict, features: Sequence[str]) -> DataFrame:
    """Z-score with fitted statistics, then set missing features to 0 (the training mean)."""
    return apply_standard(df, stats).fillna(0.0, subset=list(features))


@dataclass
class ModelInputs:
    """The scaled train and test rows of one target, and the training statistics."""

    target: str
    features: list[str]
    stats: dict
    train: DataFrame
    test: DataFrame


def split_rows(clean: DataFrame, target: str = LABEL, seed: int = SEED) -> dict[str, DataFrame]:
    """The unscaled train and test rows."""
    rows = training_rows(clean, target).withColumn("split", split_side(seed))
    return {side: rows.where(F.col("split") == side).drop("split") for side in ("train", "test")}


def model_inputs(clean: DataFrame, target: str = LABEL, seed: int = SEED) -> ModelInputs:
    """Split the training table, fit the scaling on the train rows and apply it to both sides."""
    features = features_for(target)
    train_raw, test_raw = split_rows(clean, target, seed).values()
    stats = fit_standard(train_raw, MODEL_COLUMNS)
    train = prepare(train_raw, stats, features).persist()
    test = prepare(test_raw, stats, features)
    return ModelInputs(target, features, stats, train, test)


TERM_SCHEMA = StructType(
    [StructField("term", StringType(), False), StructField("alpha", DoubleType(), False),
     StructField("coefficient", DoubleType(), True)]
)


def coefficient_table(spark: SparkSession, features: Sequence[str], alpha: float, b: float, w) -> DataFrame:
    rows = [("intercept", float(alpha), float(b))] + [(f, float(alpha), float(c)) for f, c in zip(features, w)]
    return spark.createDataFrame(rows, TERM_SCHEMA)


def fit_linear(inputs: ModelInputs, kind: str, alpha: float) -> tuple[float, list[float]]:
    """Fit 'ols', 'ridge' or 'lasso' on the train rows from one pass of sufficient statistics."""
    m = linear.collect_moments(inputs.train, inputs.features, inputs.target)
    if kind == "lasso":
        return linear.lasso(m, alpha)
    return linear.ridge(m, 0.0 if kind == "ols" else alpha)


CV_SCHEMA = StructType(
    [StructField("model", StringType(), False), StructField("alpha", DoubleType(), False),
     StructField("mean_r2", DoubleType(), True), StructField("chosen", BooleanType(), False)]
)


def cross_validate(inputs: ModelInputs, folds: int = CV_FOLDS, ridge_alphas=RIDGE_ALPHAS,
                   lasso_alphas=LASSO_ALPHAS, seed: int = SEED) -> tuple[list[tuple], dict]:
    """Mean fold R-squared of every penalty from one grouped aggregation; refit the best on all rows.

    Returns (model, alpha, mean_r2, chosen) rows and the refitted
    {model: (alpha, intercept, coefficients)}.
    """
    by_fold = linear.collect_group_moments(
        inputs.train.withColumn("_fold", fold_of(folds, seed)), inputs.features, inputs.target, "_fold"
    )
    total = None
    for m in by_fold.values():
        total = m if total is None else total + m
    solvers = {"ridge": (linear.ridge, ridge_alphas), "lasso": (linear.lasso, lasso_alphas)}
    rows, refits = [], {}
    for model, (solve, alphas) in solvers.items():
        scores = []
        for alpha in alphas:
            r2s = []
            for fold, held in by_fold.items():
                b, w = solve(total - held, alpha)
                r2s.append(linear.r_squared(held, b, w))
            known = [r for r in r2s if r is not None]
            scores.append((alpha, sum(known) / len(known) if known else None))
        best = min((a for a, s in scores if s is not None), key=lambda a: (-dict(scores)[a], a), default=None)
        for alpha, score in scores:
            rows.append((model, float(alpha), score, alpha == best))
        if best is not None:
            refits[model] = (best, *solve(total, best))
    return rows, refits


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _tree_memory(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TREE_MEMORY_SETTING, str(TREE_MEMORY_MB)))


def fit_forest(inputs: ModelInputs, trees: int = FOREST_TREES, max_depth: int = FOREST_MAX_DEPTH, seed: int = SEED,
               max_bins: int = FOREST_MAX_BINS, leaf_share: float = FOREST_LEAF_SHARE) -> RandomForestRegressionModel:
    """Bootstrapped regression trees on all features, variance splits.

    A split must leave ``leaf_share`` of the training rows on both sides; depth is bounded by Spark alone (30).
    """
    forest = RandomForestRegressor(
        featuresCol="features", labelCol=inputs.target, numTrees=trees, maxDepth=max_depth,
        maxBins=max_bins, featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True, seed=seed,
        maxMemoryInMB=_tree_memory(inputs.train), cacheNodeIds=True, checkpointInterval=10, minWeightFractionPerNode=leaf_share,
    )
    return forest.fit(assemble(inputs.train, inputs.features))


def fit_boosted(inputs: ModelInputs, trees: int = BOOSTED_TREES, seed: int = SEED) -> GBTRegressionModel:
    """Squared-loss gradient boosting: ``trees`` depth-5 trees with learning rate 0.1."""
    boosted = GBTRegressor(
        featuresCol="features", labelCol=inputs.target, maxIter=trees, stepSize=BOOSTED_STEP,
        maxDepth=BOOSTED_MAX_DEPTH, lossType="squared", featureSubsetStrategy="all", subsamplingRate=1.0,
        seed=seed, checkpointInterval=10, maxMemoryInMB=_tree_memory(inputs.train),
    )
    return boosted.fit(assemble(inputs.train, inputs.features))


def predict_tree(model, df: DataFrame, features: Sequence[str], out: str = "prediction") -> DataFrame:
    return model.transform(assemble(df, features)).withColumnRenamed("prediction", out).drop("features")


def split_metrics(model_name: str, parts: dict[str, DataFrame], label: str, prediction: str = "prediction") -> DataFrame:
    """Metrics of one model on several named row sets, from one aggregation."""
    tagged = None
    for split, df in parts.items():
        part = df.select(F.lit(split).alias("split"), F.col(label).alias("_y"), F.col(prediction).alias("_p"))
        tagged = part if tagged is None else tagged.unionByName(part)
    out = regression_metrics(tagged, "_y", "_p", by=["split"])
    return out.select(F.lit(model_name).alias("model"), "split", "rows", "mae", "rmse", "r2")


@dataclass
class SavedModel:
    """A fitted tree ensemble and the folder it was saved in."""

    model: RandomForestRegressionModel | GBTRegressionModel
    path: str


def save_model(model, folder: str) -> SavedModel:
    """Save ``model`` as a new version in ``folder``."""
    path = new_version(folder)
    model.save(path)
    return SavedModel(model, path)


# Fitted models are kept per process and input, so the jobs that share one reuse it.
_FITTED: dict[tuple, object] = {}


def cached_fit(key: tuple, fit):
    if key not in _FITTED:
        _FITTED[key] = fit()
    return _FITTED[key]


def forget_models() -> None:
    _FITTED.clear()


# Jobs over a folder of source tables.

def training_inputs(spark: SparkSession, folder: str, target: str = LABEL) -> ModelInputs:
    store = TableStore.for_folder(spark, folder)
    return cached_fit((store.root, folder_signature(spark, folder), "inputs", target),
                   lambda: model_inputs(clean_panel(spark, folder), target))


def ml_dataset(spark: SparkSession, folder: str, target: str = LABEL) -> DataFrame:
    """The training table: clean panel rows before 2023 with a known target; saved as ``training``."""
    store = TableStore.for_folder(spark, folder)
    return store.stage(f"training_{target}", folder_signature(spark, folder),
                       lambda: training_rows(clean_panel(spark, folder), target))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """The training table z-scored with statistics of all its rows; the statistics are saved beside it."""
    rows = ml_dataset(spark, folder)
    stats = fit_standard(rows, MODEL_COLUMNS)
    TableStore.for_folder(spark, folder).write(stats_frame(spark, stats), "training_scaling")
    return apply_standard(rows, stats)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row's side of the seeded 80/20 split."""
    return ml_dataset(spark, folder).select("zip", "date", split_side().alias("split"))


def seeded_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable random order (rank 1..n) of the training rows."""
    rows = ml_dataset(spark, folder)
    return seeded_ranks(rows, list(TRAINING_COLUMNS), SEED, keep=("zip", "date", "home_value"))


def _linear_job(spark: SparkSession, folder: str, kind: str, alpha: float) -> DataFrame:
    inputs = training_inputs(spark, folder)
    b, w = fit_linear(inputs, kind, alpha)
    return coefficient_table(spark, inputs.features, 0.0 if kind == "ols" else alpha, b, w)


def linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients of scaled home value on the scaled features."""
    return _linear_job(spark, folder, "ols", 0.0)


def ridge_regression(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients for penalty ``alpha``."""
    return _linear_job(spark, folder, "ridge", alpha)


def lasso_regression(spark: SparkSession, folder: str, alpha: float = 0.1) -> DataFrame:
    """Lasso coefficients for penalty ``alpha``."""
    return _linear_job(spark, folder, "lasso", alpha)


def grid_search_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold penalty search for ridge and lasso; the chosen fits are refitted and saved."""
    inputs = training_inputs(spark, folder)
    rows, refits = cross_validate(inputs)
    store = TableStore.for_folder(spark, folder)
    for model, (alpha, b, w) in refits.items():
        store.write(coefficient_table(spark, inputs.features, alpha, b, w), f"{model}_model")
    return spark.createDataFrame(rows, CV_SCHEMA)


def forest_model(spark: SparkSession, folder: str, target: str = LABEL, max_depth: int = FOREST_MAX_DEPTH,
                 max_bins: int = FOREST_MAX_BINS) -> SavedModel:
    """The 100-tree forest of this folder's training rows, fitted once per process and saved."""
    store = TableStore.for_folder(spark, folder)
    key = (store.root, folder_signature(spark, folder), "forest", target, max_depth, max_bins)
    return cached_fit(key, lambda: save_model(
        fit_forest(training_inputs(spark, folder, target), max_depth=max_depth, max_bins=max_bins), store.path("forest_model")))


def boosted_model(spark: SparkSession, folder: str) -> SavedModel:
    """The 200-tree boosted model of this folder's training rows, fitted once per process and saved."""
    store = TableStore.for_folder(spark, folder)
    key = (store.root, folder_signature(spark, folder), "boosted")
    return cached_fit(key, lambda: save_model(fit_boosted(training_inputs(spark, folder)), store.path("boosted_model")))


def random_forest(spark: SparkSession, folder: str, max_depth: int = FOREST_MAX_DEPTH,
                  max_bins: int = FOREST_MAX_BINS) -> DataFrame:
    """Fit (and save) the 100-tree forest; score it on the train and test rows."""
    inputs, model = training_inputs(spark, folder), forest_model(spark, folder, max_depth=max_depth, max_bins=max_bins).model
    parts = {s: predict_tree(model, df, inputs.features) for s, df in (("train", inputs.train), ("test", inputs.test))}
    return split_metrics("random_forest", parts, inputs.target)


def gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Fit (and save) the 200-tree boosted model; score it on the train and test rows."""
    inputs, model = training_inputs(spark, folder), boosted_model(spark, folder).model
    parts = {s: predict_tree(model, df, inputs.features) for s, df in (("train", inputs.train), ("test", inputs.test))}
    return split_metrics("gradient_boosting", parts, inputs.target)


def _held_out(spark: SparkSession, folder: str, inputs: ModelInputs) -> DataFrame:
    return prepare(held_out_rows(clean_panel(spark, folder), inputs.target), inputs.stats, inputs.features)


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Linear, forest and boosted models on the random test rows and on the held-out years."""
    inputs = training_inputs(spark, folder)
    held = _held_out(spark, folder, inputs)
    b, w = fit_linear(inputs, "ols", 0.0)
    line = linear.prediction(inputs.features, b, w)
    linear_parts = {s: df.withColumn("prediction", line) for s, df in (("test", inputs.test), ("held_out", held))}
    out = split_metrics("linear_regression", linear_parts, inputs.target)
    for name, model in (("random_forest", forest_model(spark, folder)), ("gradient_boosting", boosted_model(spark, folder))):
        parts = {s: predict_tree(model.model, df, inputs.features) for s, df in (("test", inputs.test), ("held_out", held))}
        out = out.unionByName(split_metrics(name, parts, inputs.target))
    return out


IMPORTANCE_SCHEMA = StructType(
    [StructField("model", StringType(), False), StructField("feature", StringType(), False),
     StructField("importance", DoubleType(), False), StructField("rank", IntegerType(), False)]
)


def importance_rows(spark: SparkSession, model_name: str, features: Sequence[str], saved: SavedModel) -> list[tuple]:
    """Each feature's share of what all splits of all trees took off the summed squared error, ranked.

    The splits are read from the saved model, a table with one row for each node.
    """
    node = F.col("nodeData")
    reduction = F.sum(node["gain"] * node["impurityStats"][0])  # the first statistic of a node is the weight of its rows
    splits = spark.read.parquet(f"{saved.path}/data").where(node["leftChild"] >= 0).groupBy(node["split"]["featureIndex"].alias("i")).agg(reduction.alias("r"))
    found = {row["i"]: row["r"] for row in splits.collect()}
    total = sum(found.values()) or 1.0
    values = [found.get(i, 0.0) / total for i in range(len(features))]
    order = sorted(range(len(features)), key=lambda i: (-values[i], i))
    ranks = {i: r + 1 for r, i in enumerate(order)}
    return [(model_name, f, values[i], ranks[i]) for i, f in enumerate(features)]


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importance of each feature in the forest and the boosted model, ranked."""
    features = features_for()
    rows = importance_rows(spark, "random_forest", features, forest_model(spark, folder))
    rows += importance_rows(spark, "gradient_boosting", features, boosted_model(spark, folder))
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA)
