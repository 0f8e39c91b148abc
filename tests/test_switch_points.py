"""Stretches of the weight of housing cost: against scores at many weights, and their laws."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hearth.operators.envelope import lowest_stretches
from hearth.plans import scenarios, switch_points


def test_lowest_lines_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, [(float(rnd.randint(0, 6)), float(rnd.randint(-5, 5)), f"m{j}") for j in range(rnd.randint(1, 9))]) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, lines array<struct<slope: double, height: double, name: string>>")
    for (_, lines), row in zip(rows, df.select("id", lowest_stretches(F.col("lines")).alias("parts")).orderBy("id").collect()):
        assert row.parts[0].start == 0 and row.parts[-1].end == 1
        assert all(a.end == b.start for a, b in zip(row.parts, row.parts[1:]))
        for part in row.parts:
            middle = (part.start + part.end) / 2
            assert part.line.name == min((slope * middle + height, name) for slope, height, name in lines)[1]


@pytest.mark.parametrize("max_rows", [10**6, 0])
def test_stretches_of_households(spark, odd, max_rows):
    households, candidates = scenarios.scenarios_and_candidates(spark, odd)
    found = switch_points.cost_weight_stretches(households, candidates, max_rows).cache()
    sums = found.groupBy("household_id").agg(F.sum(F.col("to_weight") - F.col("from_weight")).alias("covered"))
    assert sums.where("abs(covered - 1) > 1e-6").isEmpty()
    assert sums.count() == households.select("household_id").distinct().count()
    for weight in (0.013, 0.31, 0.77):
        pairs = scenarios.pair_scores(households.withColumn("w_burden", F.lit(weight)), candidates).where("affordable AND objective IS NOT NULL")
        best = pairs.groupBy("household_id").agg(F.min("objective").alias("least"))
        chosen = found.where((F.col("from_weight") <= weight) & (F.col("to_weight") > weight)).select("household_id", "metro")
        assert chosen.where("metro IS NOT NULL").count() == best.count() > 0
        scored = chosen.join(pairs, ["household_id", "metro"]).join(best, "household_id")
        assert scored.count() == best.count() and scored.where("objective > least + 1e-6").isEmpty()
