"""Independent SQL (DuckDB dialect) stating what the reads, audits and profiles return, used by the tests."""

from __future__ import annotations

from hearth.plans.panel_sql import CLEAN_PANEL_MEDIAN_SQL, CLEAN_PANEL_SQL, PANEL_COLUMNS, PANEL_SQL

_YMD = "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END"
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_DAYS = ("good_days", "moderate_days", "sensitive_days", "unhealthy_days", "very_unhealthy_days", "hazardous_days")
_SHARES = ("good_share", "moderate_share", "sensitive_share", "unhealthy_share", "very_unhealthy_share",
           "hazardous_share")

# The value series with parsed dates.
HOME_VALUES_TYPED_READ_SQL = f"""
SELECT region_id, zip, region_type, state, city, metro, county, {_YMD} AS date, home_value,
       date IS NOT NULL AND ({_YMD}) IS NULL AS bad_date
FROM home_values
"""

# Unemployment keyed by month number.
UNEMPLOYMENT_MONTHLY_SQL = f"""
SELECT county, year, CAST(list_position({_MONTHS}, lower(period)) AS INTEGER) AS month, unemployment_rate
FROM unemployment
"""

# Air-quality day shares.
AIR_QUALITY_SHARES_SQL = "SELECT metro, year, " + ", ".join(
    f"CASE WHEN aqi_days = 0 THEN NULL ELSE {d}::DOUBLE / aqi_days END AS {s}" for d, s in zip(_DAYS, _SHARES)
) + " FROM air_quality"

# Facilities per ZIP text.
FACILITY_COUNT_SQL = "SELECT zip, count(*) AS facility_count FROM facilities WHERE zip IS NOT NULL GROUP BY zip"

# Repeated value-series keys.
PANEL_KEY_AUDIT_SQL = """
SELECT zip, date, count(*) AS row_count, count(DISTINCT home_value) AS value_count,
       count(DISTINCT home_value) > 1 AS revised
FROM home_values GROUP BY zip, date HAVING count(*) >= 2
"""

# Observation counts per ZIP.
REGION_OBSERVATION_COUNTS_SQL = f"""
SELECT zip, count(*) AS row_count, count(home_value) AS value_count,
       min(CASE WHEN home_value IS NOT NULL THEN {_YMD} END) AS first_date,
       max(CASE WHEN home_value IS NOT NULL THEN {_YMD} END) AS last_date
FROM home_values GROUP BY zip
"""

# Distinct geography of the value series.
DISTINCT_GEOGRAPHY_SQL = "SELECT zip, city, county, metro, count(*) AS rows FROM home_values GROUP BY ALL"


def _nulls(source: str, stage: str) -> str:
    parts = [
        f"SELECT '{stage}' AS stage, '{c}' AS \"column\", count(*) AS rows, count(*) - count({c}) AS null_count FROM t"
        for c in PANEL_COLUMNS
    ]
    return f"(WITH t AS ({source}) {' UNION ALL '.join(parts)})"


# Null counts of the joined and the clean panel.
NULL_PROFILE_SQL = f"SELECT * FROM {_nulls(PANEL_SQL, 'joined')} UNION ALL SELECT * FROM {_nulls(CLEAN_PANEL_SQL, 'clean')}"

_NUMERIC = {
    "region_id": "bigint", "home_value": "double", "rent": "double", "year": "int", "month": "int", "agi": "double",
    "arson": "double", "property_crimes": "double", "violent_crimes": "double", "rate_30y": "double",
    "rate_15y": "double", "unemployment_rate": "double", "population": "double", "land_area": "double",
    "density": "double", "facility_count": "bigint", "good_share": "double", "moderate_share": "double",
    "sensitive_share": "double", "unhealthy_share": "double", "very_unhealthy_share": "double",
    "hazardous_share": "double", "secured_value": "double", "unsecured_value": "double", "taxes_levied": "double",
}

# Numeric profile of the joined panel.
TABLE_PROFILE_SQL = "WITH t AS (" + PANEL_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS type, count(*) AS rows, count({c}) AS non_null, "
    f"CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value FROM t"
    for c, t in _NUMERIC.items()
)

_CORR = ("CASE WHEN count(*) >= 2 AND stddev_pop(home_value) > 0 AND stddev_pop(rent) > 0 THEN "
         "greatest(-1.0, least(1.0, covar_pop(home_value, rent) / (stddev_pop(home_value) * stddev_pop(rent)))) END")

# Value-rent correlation overall and per metro.
VALUE_RENT_CORRELATION_SQL = f"""
WITH p AS (SELECT * FROM ({PANEL_SQL}) WHERE home_value IS NOT NULL AND rent IS NOT NULL)
SELECT 'all' AS scope, NULL::VARCHAR AS metro, count(*) AS pairs, {_CORR} AS correlation FROM p
UNION ALL
SELECT 'metro', metro, count(*), {_CORR} FROM p WHERE metro IS NOT NULL GROUP BY metro
"""

# Rent on home value: slope and intercept.
RENT_VALUE_TREND_LINE_SQL = f"""
WITH p AS (SELECT * FROM ({PANEL_SQL}) WHERE home_value IS NOT NULL AND rent IS NOT NULL),
s AS (SELECT count(*) AS pairs,
             CASE WHEN count(*) >= 2 AND var_pop(home_value) > 0 THEN covar_pop(home_value, rent) / var_pop(home_value) END AS slope,
             avg(rent) AS my, avg(home_value) AS mx FROM p)
SELECT pairs, slope, my - slope * mx AS intercept FROM s
"""

# The date at the 80 percent row of the median-cleaned panel.
SPLIT_POINT_SQL = f"""
WITH r AS (SELECT date FROM ({CLEAN_PANEL_MEDIAN_SQL}) WHERE date IS NOT NULL),
n AS (SELECT count(*) AS rows, CAST(floor(count(*) * 0.8) AS BIGINT) AS position FROM r),
o AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i FROM r)
SELECT n.rows, n.position, o.date AS split_date FROM n LEFT JOIN o ON o.i = n.position
"""

# Value and rent history of the smallest ZIP.
REGION_SERIES_SQL = f"""
SELECT zip, date, home_value, rent FROM ({PANEL_SQL})
WHERE date IS NOT NULL AND zip = (SELECT min(zip) FROM home_values)
"""

# Clean panel rows labelled history or held out.
TEMPORAL_SPLIT_SQL = f"""
SELECT zip, date, year, CASE WHEN year < 2023 THEN 'history' ELSE 'held_out' END AS split
FROM ({CLEAN_PANEL_SQL}) WHERE year IS NOT NULL
"""
