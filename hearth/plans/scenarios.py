"""Household scenarios: validation, per-candidate scores and metro recommendations.

A household row carries its own income, budget ratio, decision year and
three weight vectors.  Per-pair outputs (every household with every
candidate of its year) come from a broadcast hash join; per-household
choices come from the broadcast candidate arrays of ``operators.choose``.
Either way the household table is never shuffled, so the work grows
linearly with the number of households.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from hearth.functions.scores import AIR_WEIGHT_NAMES, CRIME_WEIGHT_NAMES, WEIGHT_NAMES
from hearth.operators.choose import (
    RENT,
    Objective,
    best_by_join,
    best_exact,
    best_sampled,
    candidate_lists,
    count_candidates,
    fits_in_arrays,
    sampled_by_join,
    with_candidates,
)
from hearth.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast, spread
from hearth.plans.metro import candidate_table
from hearth.presets import (
    DEFAULT_AIR_WEIGHTS,
    DEFAULT_CRIME_WEIGHTS,
    DEFAULT_INCOME,
    DEFAULT_RATIO,
    DEFAULT_WEIGHTS,
    DEFAULT_YEAR,
    UNAFFORDABLE_PENALTY,
)
from hearth.sources.readers import read_source
from hearth.sources.store import TableStore

# (array column, expected length, names of its elements in order)
WEIGHT_VECTORS = (
    ("weights", 6, WEIGHT_NAMES),
    ("air_weights", 6, AIR_WEIGHT_NAMES),
    ("crime_weights", 3, CRIME_WEIGHT_NAMES),
)
# Incomes are multiplied by these to see how recommendations shift.
INCOME_FACTORS = (0.8, 1.0, 1.2)
RECOMMENDATION_COLUMNS = ("household_id", "label", "income", "year", "method", "metro", "objective", "status")


def _bad_vector(c: Column, length: int) -> Column:
    return c.isNull() | (F.size(c) != length) | F.exists(c, lambda x: x.isNull())


def check_households(households: DataFrame) -> DataFrame:
    """Households with ``reason``: the first failing check, or null when the row is usable."""
    reason = F.when(F.col("income").isNull(), F.lit("income")).when(F.col("ratio").isNull(), F.lit("ratio"))
    for name, length, _ in WEIGHT_VECTORS:
        reason = reason.when(_bad_vector(F.col(name), length), F.lit(name))
    return households.withColumn("reason", reason)


def expand_weights(valid: DataFrame) -> DataFrame:
    """Valid households with their three weight arrays spread into fifteen named columns."""
    named = [F.col(arr)[i].alias(n) for arr, _, names in WEIGHT_VECTORS for i, n in enumerate(names)]
    return valid.select("household_id", "label", "income", "ratio", "decision_year", *named)


def scenario_table(households: DataFrame) -> DataFrame:
    """Valid households, weights expanded: the input every selection reads."""
    return expand_weights(check_households(spread(households)).where(F.col("reason").isNull()))


def pair_scores(
    scenarios: DataFrame, candidates: DataFrame, obj: Objective = RENT, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Every household with every candidate of its decision year, scored and checked against its budget."""
    cands = bounded_broadcast(candidates.withColumnRenamed("year", "decision_year"), max_rows)
    joined = scenarios.join(cands, "decision_year")
    return joined.select(
        "household_id", "metro", F.col("decision_year").alias("year"),
        obj.score().alias("objective"), obj.affordable().alias("affordable"),
        obj.priced(F.col).alias("priced"), obj.cap().alias("cap"),
        *[c for c in candidates.columns if c not in ("metro", "year")],
    )


def recommend(scenarios: DataFrame, candidates: DataFrame, obj: Objective = RENT, method: str = "exact",
              max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """One row per household: its best affordable metro by ``obj``, or status 'no_solution'.

    Small candidate tables (the usual metros x years) are broadcast as
    per-year arrays and the choice is made in each household's row; beyond
    ``max_rows`` candidates the choice is a join and a per-household aggregate.
    """
    if not fits_in_arrays(candidates, max_rows):
        return report_choices(best_by_join(scenarios, candidates, obj), method)
    rows = with_candidates(scenarios, candidate_lists(candidates))
    return report_choices(best_exact(rows, obj), method)


def sampled_recommend(scenarios: DataFrame, candidates: DataFrame, obj: Objective = RENT,
                      max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """One row per household: the best affordable metro among its random draws.

    Beyond ``max_rows`` candidates the same draws are made over a join.
    """
    if not fits_in_arrays(candidates, max_rows):
        return report_choices(sampled_by_join(scenarios, candidates, obj), "sampled")
    rows = with_candidates(scenarios, candidate_lists(candidates))
    return report_choices(best_sampled(rows, obj), "sampled")


def report_choices(rows: DataFrame, method: str) -> DataFrame:
    best = F.col("_best")
    return rows.select(
        "household_id", "label", "income", F.col("decision_year").alias("year"),
        F.lit(method).alias("method"), best["metro"].alias("metro"), best["objective"].alias("objective"),
        F.when(best.isNull(), F.lit("no_solution")).otherwise(F.lit("ok")).alias("status"),
    )


def compare_methods(scenarios: DataFrame, candidates: DataFrame, obj: Objective = RENT,
                    max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Exact and sampled choices side by side, with an agreement flag and the objective gap.

    Up to ``max_rows`` candidates both choices are made in the same household
    row, so the comparison needs no join and no shuffle.
    """
    if fits_in_arrays(candidates, max_rows):
        rows = with_candidates(scenarios, candidate_lists(candidates))
        both = best_sampled(best_exact(rows, obj, out="_exact"), obj, out="_sampled")
    else:
        both = sampled_by_join(best_by_join(scenarios, candidates, obj, out="_exact"), candidates, obj, out="_sampled")
    e, s = F.col("_exact"), F.col("_sampled")
    return both.select(
        "household_id", e["metro"].alias("exact_metro"), s["metro"].alias("sampled_metro"),
        e["objective"].alias("exact_objective"), s["objective"].alias("sampled_objective"),
        e["metro"].eqNullSafe(s["metro"]).alias("same"), (s["objective"] - e["objective"]).alias("gap"),
    )


DEFAULT_SCENARIO_SCHEMA = StructType([
    StructField("household_id", LongType()), StructField("label", StringType()),
    StructField("income", DoubleType()), StructField("ratio", DoubleType()),
    StructField("decision_year", IntegerType()), StructField("weights", ArrayType(DoubleType())),
    StructField("air_weights", ArrayType(DoubleType())), StructField("crime_weights", ArrayType(DoubleType())),
])


def default_scenario(spark: SparkSession, income: float = DEFAULT_INCOME, ratio: float = DEFAULT_RATIO,
                     year: int = DEFAULT_YEAR, weights: Sequence[float] = DEFAULT_WEIGHTS) -> DataFrame:
    """The default renter or buyer as a one-row scenario table."""
    row = [(0, "default", float(income), float(ratio), int(year), [float(w) for w in weights], list(DEFAULT_AIR_WEIGHTS),
            list(DEFAULT_CRIME_WEIGHTS))]
    return scenario_table(spark.createDataFrame(row, DEFAULT_SCENARIO_SCHEMA))


def single_choice(choice: DataFrame) -> DataFrame:
    """The one-row result of a fixed scenario: year, metro, objective, status."""
    return choice.select("year", "metro", "objective", "status")


# Jobs over a folder of source tables.

def scenario_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check every household; save valid ones as ``scenarios`` and the rest, with a reason, as ``quarantine``."""
    store = TableStore.for_folder(spark, folder)
    checked = check_households(read_source(spark, folder, "households"))
    store.write(checked.where(F.col("reason").isNull()).drop("reason"), "scenarios")
    store.write(checked.where(F.col("reason").isNotNull()), "quarantine")
    return checked.select("household_id", F.col("reason").isNull().alias("valid"), "reason")


def scenario_weight_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Valid households with fifteen named weight columns."""
    table = scenario_table(read_source(spark, folder, "households"))
    return table.select("household_id", *[n for _, _, names in WEIGHT_VECTORS for n in names])


def scenarios_and_candidates(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return scenario_table(read_source(spark, folder, "households")), candidate_table(spark, folder)


def rent_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Rent objective and affordability of every candidate of each household's decision year."""
    scenarios, candidates = scenarios_and_candidates(spark, folder)
    return pair_scores(scenarios, candidates).select("household_id", "metro", "year", "objective", "affordable")


def affordable_metros(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates of each household's decision year whose housing wage fits its budget."""
    scenarios, candidates = scenarios_and_candidates(spark, folder)
    pairs = pair_scores(scenarios, candidates)
    return pairs.where(F.col("affordable")).select("household_id", "metro", "year", "housing_wage", "cap")


def penalized_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Rent objective plus a one-million penalty when unaffordable, for every scorable pair."""
    scenarios, candidates = scenarios_and_candidates(spark, folder)
    pairs = pair_scores(scenarios, candidates).where(
        F.col("objective").isNotNull() & F.col("affordable").isNotNull()
    )
    penalized = F.when(F.col("affordable"), F.col("objective")).otherwise(
        F.col("objective") + F.lit(UNAFFORDABLE_PENALTY)
    )
    return pairs.select("household_id", "metro", "year", penalized.alias("penalized"))


def scenario_recommendations(spark: SparkSession, folder: str, run: str = "latest") -> DataFrame:
    """The best affordable metro for every household by the rent objective."""
    return saved_recommendations(spark, folder, run).where(F.col("run") == run).select(*RECOMMENDATION_COLUMNS)


def saved_recommendations(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """Recommend to every household, save that as ``run`` of table ``recommendations``, and return all runs.

    Invalid households are quarantined; only this run is replaced.
    """
    store = TableStore.for_folder(spark, folder)
    checked = check_households(spread(read_source(spark, folder, "households")))
    store.write(checked.where(F.col("reason").isNotNull()), "quarantine")
    result = recommend(expand_weights(checked.where(F.col("reason").isNull())), candidate_table(spark, folder))
    return store.replace_run(result, "recommendations", run)


def shifted_choices(scenarios: DataFrame, candidates: DataFrame, factors: Sequence[float] = INCOME_FACTORS) -> DataFrame:
    """Recommend with every income multiplied by each factor, and count the households of each year that get a metro.

    Households without an affordable metro are counted under a null metro.
    """
    shifted = [
        recommend(scenarios.withColumn("income", F.col("income") * F.lit(float(factor))), candidates).withColumn("factor", F.lit(float(factor)))
        for factor in factors]
    return reduce(DataFrame.unionByName, shifted).groupBy("factor", "year", "metro").agg(F.count(F.lit(1)).alias("households"))


def income_shift_recommendations(spark: SparkSession, folder: str, factors: Sequence[float] = INCOME_FACTORS) -> DataFrame:
    """How recommendations move between metros when all incomes fall or rise."""
    return shifted_choices(*scenarios_and_candidates(spark, folder), factors)


def affordable_metro_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For every household: candidates of its year with a wage, and how many of those it can afford."""
    scenarios, candidates = scenarios_and_candidates(spark, folder)
    pairs = pair_scores(scenarios, candidates)
    if not fits_in_arrays(candidates):
        counts = pairs.groupBy("household_id").agg(
            F.count("priced").alias("candidate_count"), F.count_if(F.col("affordable")).alias("affordable_count")
        )
        return scenarios.select("household_id").join(counts, "household_id", "left").select(
            "household_id", F.coalesce("candidate_count", F.lit(0)).alias("candidate_count"),
            F.coalesce("affordable_count", F.lit(0)).alias("affordable_count"),
        )
    rows = with_candidates(scenarios, candidate_lists(candidates))
    priced, affordable = count_candidates(RENT)
    return rows.select("household_id", priced.alias("candidate_count"), affordable.alias("affordable_count"))


def sampled_search(spark: SparkSession, folder: str) -> DataFrame:
    """The sampled stand-in for exact selection: best affordable metro among 271 random draws."""
    scenarios, candidates = scenarios_and_candidates(spark, folder)
    return sampled_recommend(scenarios, candidates).select(
        "household_id", "year", "method", "metro", "objective", "status"
    )


def method_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Exact against sampled recommendations per household."""
    scenarios, candidates = scenarios_and_candidates(spark, folder)
    return compare_methods(scenarios, candidates)


def best_metro_rent(spark: SparkSession, folder: str) -> DataFrame:
    """The default renter's best affordable metro in 2024, or 'no_solution'."""
    return single_choice(recommend(default_scenario(spark), candidate_table(spark, folder)))
