"""The panel build and its three cleaning recipes against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from hearth.plans import panel, panel_sql
from tests.frames import assert_same_rows, duck

CASES = [
    (panel.build_panel, panel_sql.PANEL_SQL),
    (panel.clean_panel, panel_sql.CLEAN_PANEL_SQL),
    (panel.clean_panel_median, panel_sql.CLEAN_PANEL_MEDIAN_SQL),
    (panel.clean_panel_recent, panel_sql.CLEAN_PANEL_RECENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_panel_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd).toPandas(), duck(odd).sql(sql).df())


def test_panel_keeps_every_value_row_at_least_once(spark, small):
    src = spark.read.parquet(f"{small}/home_values.parquet")
    built = panel.build_panel(spark, small)
    assert built.count() >= src.count()
    assert built.columns == list(panel.PANEL_COLUMNS)


def test_panel_is_the_same_when_no_lookup_may_be_broadcast(spark, odd):
    # A zero-row bound sends every lookup through a shuffled join instead of a broadcast.
    from hearth.sources.readers import PANEL_SOURCES, load_sources

    src = load_sources(spark, odd, PANEL_SOURCES)
    broadcast = panel.join_panel(src)
    shuffled = panel.join_panel(src, max_broadcast_rows=0)
    assert broadcast.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(broadcast).count() == 0
    cleaned = panel.clean_default(shuffled, max_broadcast_rows=0)
    assert cleaned.exceptAll(panel.clean_default(broadcast)).count() == 0


def test_rows_of_the_panel_are_shuffled_once(spark, odd):
    from hearth.sources.readers import PANEL_SOURCES, load_sources
    from hearth.sources.store import setting

    with setting(spark, panel.DEAL_ANEW, "false"), setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = panel.panel_with_income(load_sources(spark, odd, PANEL_SOURCES))._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Values, rents, and the count of facilities by ZIP.
    assert len(dealt) == 3 and sum("hashpartitioning(_zip" in line for line in dealt) == 2
