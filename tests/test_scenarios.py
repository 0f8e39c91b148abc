"""Metro tables and household selection against independent DuckDB SQL, plus the laws of the sampled search."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearth.plans import metro, metro_sql, scenarios, scenarios_sql
from tests.frames import assert_same_rows, duck

CASES = [
    (metro.metro_recode, metro_sql.METRO_RECODE_SQL),
    (metro.housing_wage_long, metro_sql.WAGE_UNPIVOT_SQL),
    (metro.metro_year_dataset, metro_sql.METRO_YEAR_SQL),
    (metro.candidate_table, metro_sql.CANDIDATE_TABLE_SQL),
    (metro.unmatched_metros, metro_sql.UNMATCHED_METROS_SQL),
    (scenarios.scenario_validation, scenarios_sql.SCENARIO_VALIDATION_SQL),
    (scenarios.scenario_weight_columns, scenarios_sql.SCENARIO_WEIGHT_COLUMNS_SQL),
    (scenarios.rent_objective, scenarios_sql.RENT_OBJECTIVE_SQL),
    (scenarios.penalized_objective, scenarios_sql.PENALIZED_OBJECTIVE_SQL),
    (scenarios.scenario_recommendations, scenarios_sql.SCENARIO_RECOMMENDATIONS_SQL),
    (scenarios.affordable_metro_counts, scenarios_sql.AFFORDABLE_METRO_COUNTS_SQL),
    (scenarios.best_metro_rent, scenarios_sql.BEST_METRO_RENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd).toPandas(), duck(odd).sql(sql).df())


def test_sampled_search_laws(spark, small):
    agreement = scenarios.method_agreement(spark, small).toPandas()
    exact = scenarios.scenario_recommendations(spark, small).toPandas().set_index("household_id")
    assert len(agreement) == len(exact)
    for r in agreement.itertuples():
        if r.exact_metro is None:
            assert r.sampled_metro is None
        if r.sampled_metro is not None:
            assert r.gap >= -1e-9
    # Every sampled choice is affordable for its household.
    pairs = scenarios.affordable_metros(spark, small).select("household_id", "metro")
    chosen = scenarios.sampled_search(spark, small).where(F.col("metro").isNotNull()).select("household_id", "metro")
    assert chosen.join(pairs, ["household_id", "metro"], "left_anti").count() == 0


def test_sampled_search_is_repeatable_across_partitionings(spark, small):
    households, candidates = scenarios.scenarios_and_candidates(spark, small)
    a = scenarios.sampled_recommend(households, candidates).collect()
    b = scenarios.sampled_recommend(households.repartition(7), candidates).collect()
    assert sorted(a) == sorted(b)


def test_selection_hand_worked_case(spark):
    # Four made-up metros with already-scaled metrics; the default renter's cap is 28.
    cols = ["metro", "year", "housing_wage", "unemployment_rate", "density", "arson", "property_crimes",
            "violent_crimes", "good_share", "moderate_share", "sensitive_share", "unhealthy_share",
            "very_unhealthy_share", "hazardous_share", "facility_count"]
    rows = [
        ("A", 2024, 21.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("B", 2024, 28.0, 0.5, 1.0, 0.2, 0.4, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0),
        ("C", 2024, 35.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0),
        ("D", 2024, 20.0, None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    schema = ", ".join(f"{c} {'string' if c == 'metro' else 'int' if c == 'year' else 'double'}" for c in cols)
    candidates = spark.createDataFrame(rows, schema)
    default = scenarios.default_scenario(spark)
    best = scenarios.recommend(default, candidates).first()
    assert best.metro == "B" and best.objective == pytest.approx(0.01)
    only_c = scenarios.recommend(default, candidates.where("metro = 'C'")).first()
    assert only_c.status == "no_solution" and only_c.metro is None
    sampled = scenarios.sampled_recommend(default, candidates.where("metro = 'C'")).first()
    assert sampled.status == "no_solution"


def test_join_path_matches_array_path(spark, small):
    # Forcing a zero-row bound sends exact selection through the join and per-household aggregate.
    households, candidates = scenarios.scenarios_and_candidates(spark, small)
    by_arrays = scenarios.recommend(households, candidates).collect()
    by_join = scenarios.recommend(households, candidates, max_rows=0).collect()
    assert sorted(by_arrays) == sorted(by_join)


def test_validation_reasons_in_order(spark):
    # Households made up for the test, each failing a different check first.
    six, three = [0.1] * 6, [1.0] * 3
    rows = [
        (1, "ok", 50.0, 0.4, 2024, six, six, three),
        (2, "no income", None, None, 2024, six, six, three),
        (3, "no ratio", 50.0, None, 2024, [0.1] * 5, six, three),
        (4, "short weights", 50.0, 0.4, 2024, [0.1] * 5, six, three),
        (5, "null air weight", 50.0, 0.4, 2024, six, [0.1, None, 0.1, 0.1, 0.1, 0.1], three),
        (6, "four crime weights", 50.0, 0.4, 2024, six, six, [1.0] * 4),
        (7, "missing air weights", 50.0, 0.4, 2024, six, None, three),
    ]
    schema = ("household_id bigint, label string, income double, ratio double, decision_year int, "
              "weights array<double>, air_weights array<double>, crime_weights array<double>")
    checked = {r.household_id: r.reason for r in scenarios.check_households(spark.createDataFrame(rows, schema)).collect()}
    assert checked == {1: None, 2: "income", 3: "ratio", 4: "weights", 5: "air_weights", 6: "crime_weights",
                       7: "air_weights"}
