"""Independent SQL (DuckDB dialect) stating what the household scenario jobs return, used by the tests."""

from __future__ import annotations

from hearth.plans.metro_sql import CANDIDATE_TABLE_SQL
from hearth.presets import DEFAULT_AIR_WEIGHTS, DEFAULT_CRIME_WEIGHTS, DEFAULT_WEIGHTS

_W = ("w_burden", "w_healthcare", "w_air", "w_unemployment", "w_crime", "w_density")
_L = ("l_good", "l_moderate", "l_sensitive", "l_unhealthy", "l_very_unhealthy", "l_hazardous")
_G = ("g_arson", "g_property", "g_violent")
_SHARES = (
    "good_share", "moderate_share", "sensitive_share", "unhealthy_share", "very_unhealthy_share",
    "hazardous_share",
)


def _bad(c: str, n: int) -> str:
    return f"({c} IS NULL OR len({c}) <> {n} OR len(list_filter({c}, lambda x: x IS NULL)) > 0)"


_REASON = (
    "CASE WHEN income IS NULL THEN 'income' WHEN ratio IS NULL THEN 'ratio' "
    f"WHEN {_bad('weights', 6)} THEN 'weights' WHEN {_bad('air_weights', 6)} THEN 'air_weights' "
    f"WHEN {_bad('crime_weights', 3)} THEN 'crime_weights' END"
)
_NAMED = ", ".join(
    [f"weights[{i + 1}] AS {n}" for i, n in enumerate(_W)]
    + [f"air_weights[{i + 1}] AS {n}" for i, n in enumerate(_L)]
    + [f"crime_weights[{i + 1}] AS {n}" for i, n in enumerate(_G)]
)

# Validation of every household.
SCENARIO_VALIDATION_SQL = f"""
SELECT household_id, ({_REASON}) IS NULL AS valid, {_REASON} AS reason FROM households
"""

_VALID = f"""
SELECT household_id, label, income, ratio, decision_year, {_NAMED}
FROM households WHERE ({_REASON}) IS NULL
"""

# Valid households with named weight columns.
SCENARIO_WEIGHT_COLUMNS_SQL = f"SELECT household_id, {', '.join(_W + _L + _G)} FROM ({_VALID})"

_AIR = " + ".join(f"v.{l} * c.{s}" for l, s in zip(_L, _SHARES))
_CRIME = "v.g_arson * c.arson + v.g_property * c.property_crimes + v.g_violent * c.violent_crimes"


def _objective(burden: str) -> str:
    return (
        f"v.w_burden * ({burden}) - v.w_healthcare * c.facility_count - v.w_air * ({_AIR}) "
        f"+ v.w_unemployment * c.unemployment_rate + v.w_crime * ({_CRIME}) + v.w_density * c.density"
    )


_RENT_BURDEN = "CASE WHEN v.income = 0 THEN NULL ELSE c.housing_wage / v.income END"


def _pairs(valid: str) -> str:
    return f"""
SELECT v.household_id, v.label, v.income, c.metro, c.year, c.housing_wage, v.ratio * v.income AS cap,
       {_objective(_RENT_BURDEN)} AS objective,
       c.housing_wage <= v.ratio * v.income AS affordable
FROM ({valid}) v JOIN ({CANDIDATE_TABLE_SQL}) c ON c.year = v.decision_year
"""


# Rent objective of every household and candidate of its year.
RENT_OBJECTIVE_SQL = f"SELECT household_id, metro, year, objective, affordable FROM ({_pairs(_VALID)})"

# Affordable candidates per household.
AFFORDABLE_METROS_SQL = f"""
SELECT household_id, metro, year, housing_wage, cap FROM ({_pairs(_VALID)}) WHERE affordable
"""

# Penalized rent objective of every scorable pair.
PENALIZED_OBJECTIVE_SQL = f"""
SELECT household_id, metro, year,
       CASE WHEN affordable THEN objective ELSE objective + 1000000.0 END AS penalized
FROM ({_pairs(_VALID)}) WHERE objective IS NOT NULL AND affordable IS NOT NULL
"""


def _recommend(valid: str, method: str) -> str:
    return f"""
WITH p AS ({_pairs(valid)}),
ranked AS (
  SELECT household_id, metro, objective,
         row_number() OVER (PARTITION BY household_id ORDER BY round(objective, 9), metro) AS rn
  FROM p WHERE affordable AND objective IS NOT NULL
)
SELECT v.household_id, v.label, v.income, v.decision_year AS year, '{method}' AS method, r.metro, r.objective,
       CASE WHEN r.metro IS NULL THEN 'no_solution' ELSE 'ok' END AS status
FROM ({valid}) v LEFT JOIN ranked r ON r.household_id = v.household_id AND r.rn = 1
"""


# The best affordable metro per household by the rent objective.
SCENARIO_RECOMMENDATIONS_SQL = _recommend(_VALID, "exact")

# Candidates with a wage and affordable candidates per household.
AFFORDABLE_METRO_COUNTS_SQL = f"""
SELECT v.household_id, count(c.housing_wage) AS candidate_count,
       count(CASE WHEN c.housing_wage <= v.ratio * v.income THEN 1 END) AS affordable_count
FROM ({_VALID}) v LEFT JOIN ({CANDIDATE_TABLE_SQL}) c ON c.year = v.decision_year
GROUP BY v.household_id
"""

_DEFAULT = f"""
SELECT 0::BIGINT AS household_id, 'default' AS label, 70.0::DOUBLE AS income, 0.4::DOUBLE AS ratio,
       2024 AS decision_year,
       {', '.join(f'{w}::DOUBLE AS {n}' for w, n in zip(DEFAULT_WEIGHTS, _W))},
       {', '.join(f'{w}::DOUBLE AS {n}' for w, n in zip(DEFAULT_AIR_WEIGHTS, _L))},
       {', '.join(f'{w}::DOUBLE AS {n}' for w, n in zip(DEFAULT_CRIME_WEIGHTS, _G))}
"""

# The default renter's choice in 2024.
BEST_METRO_RENT_SQL = f"SELECT year, metro, objective, status FROM ({_recommend(_DEFAULT, 'exact')})"
