"""How strongly a household must weigh housing cost before another metro becomes its best choice.

With all else as given, a candidate's objective is a straight line over the weight of housing cost.  The lowest lines
from weight 0 to 1 are the household's choices, and the points where they cross are where it would switch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.choose import RENT, candidate_lists, fits_in_arrays, with_candidates
from hearth.operators.envelope import lowest_stretches
from hearth.operators.joins import BROADCAST_MAX_ROWS
from hearth.plans.scenarios import scenarios_and_candidates


def _line(metric) -> Column:
    """A candidate's objective over the weight of housing cost, for rows whose own weight is set to 0."""
    return F.struct(RENT.burden(metric).alias("slope"), RENT.score(metric).alias("height"), metric("metro").alias("name"), metric("housing_wage").alias("wage"))


def cost_weight_stretches(scenarios: DataFrame, candidates: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """One row for each household and stretch of weights with one best affordable metro.

    A household without an affordable metro that can be scored has one stretch without a metro.  Up to ``max_rows``
    candidates are broadcast and each household is worked out in its own row; more are joined to the households, and a
    household then gathers the affordable ones of its year.
    """
    rows = scenarios.withColumn("own_weight", F.col("w_burden")).withColumn("w_burden", F.lit(0.0))
    if fits_in_arrays(candidates, max_rows):
        rows = with_candidates(rows, candidate_lists(candidates))
        affordable = F.filter("candidates", lambda c: RENT.affordable(lambda n: c[n]))
        rows = rows.withColumn("lines", F.transform(affordable, lambda c: _line(lambda n: c[n])))
    else:
        pairs = rows.join(candidates.withColumnRenamed("year", "decision_year"), "decision_year").where(RENT.affordable())
        rows = rows.join(pairs.groupBy("household_id").agg(F.collect_list(_line(F.col)).alias("lines")), "household_id", "left")
    rows = rows.withColumn("lines", F.filter("lines", lambda x: x["height"].isNotNull()))
    found = rows.select("household_id", "own_weight", F.posexplode_outer(lowest_stretches(F.col("lines"))).alias("i", "part"))
    return found.select(
        "household_id", (F.coalesce("i", F.lit(0)) + 1).alias("stretch"),
        F.coalesce("part.start", F.lit(0.0)).alias("from_weight"), F.coalesce("part.end", F.lit(1.0)).alias("to_weight"),
        F.col("part.line.name").alias("metro"), F.col("part.line.wage").alias("housing_wage"), "own_weight")


def recommendation_switch_points(spark: SparkSession, folder: str) -> DataFrame:
    """For every household, the weights of housing cost at which its best affordable metro changes."""
    return cost_weight_stretches(*scenarios_and_candidates(spark, folder))
