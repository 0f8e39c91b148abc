"""Reads, audits and profiles against independent DuckDB SQL on the odd rows."""

from __future__ import annotations

import pytest

from hearth.plans import audits, audits_sql
from tests.frames import assert_same_rows, duck

CASES = [
    (audits.home_values_typed_read, audits_sql.HOME_VALUES_TYPED_READ_SQL),
    (audits.unemployment_monthly, audits_sql.UNEMPLOYMENT_MONTHLY_SQL),
    (audits.air_quality_shares, audits_sql.AIR_QUALITY_SHARES_SQL),
    (audits.facility_count, audits_sql.FACILITY_COUNT_SQL),
    (audits.panel_key_audit, audits_sql.PANEL_KEY_AUDIT_SQL),
    (audits.region_observation_counts, audits_sql.REGION_OBSERVATION_COUNTS_SQL),
    (audits.distinct_geography, audits_sql.DISTINCT_GEOGRAPHY_SQL),
    (audits.null_profile, audits_sql.NULL_PROFILE_SQL),
    (audits.table_profile, audits_sql.TABLE_PROFILE_SQL),
    (audits.value_rent_correlation, audits_sql.VALUE_RENT_CORRELATION_SQL),
    (audits.rent_value_trend_line, audits_sql.RENT_VALUE_TREND_LINE_SQL),
    (audits.split_point, audits_sql.SPLIT_POINT_SQL),
    (audits.region_series, audits_sql.REGION_SERIES_SQL),
    (audits.temporal_split, audits_sql.TEMPORAL_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audits_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd).toPandas(), duck(odd).sql(sql).df(), rel=1e-7, abs_tol=1e-9)


def test_bad_dates_are_observed(spark, odd):
    from pyspark.sql import Observation

    from hearth.sources.readers import read_source

    seen = Observation("bad")
    rows = audits.typed_values(read_source(spark, odd, "home_values"), seen)
    flagged = rows.where("bad_date").count()
    assert seen.get["bad_dates"] == flagged
