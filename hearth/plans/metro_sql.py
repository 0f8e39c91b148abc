"""Independent SQL (DuckDB dialect) stating what the metro-by-year jobs return, used by the tests."""

from __future__ import annotations

from hearth.plans.metro import COMPARED_METROS
from hearth.plans.panel_sql import CLEAN_PANEL_SQL, PANEL_SQL
from hearth.presets import METRO_RULES

_SHARES = (
    "good_share", "moderate_share", "sensitive_share", "unhealthy_share", "very_unhealthy_share",
    "hazardous_share",
)
_TAX = ("secured_value", "unsecured_value", "taxes_levied")
_MEANS = ("agi", "unemployment_rate", "density", "rate_30y", "rate_15y", *_SHARES)
_SUMS = ("arson", "property_crimes", "violent_crimes", *_TAX, "population", "land_area")
_SCALED = (
    "unemployment_rate", "density", "arson", "property_crimes", "violent_crimes", *_SHARES, "facility_count",
)


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def recode_case(metro: str = "metro", city: str = "city", county: str = "county") -> str:
    cols = {"metro": metro, "city": city, "county": county}
    whens = []
    for conditions, target in METRO_RULES:
        cond = " AND ".join(f"{cols[c]} IN ({', '.join(_quote(v) for v in vals)})" for c, vals in conditions)
        whens.append(f"WHEN {cond} THEN {_quote(target)}")
    return f"CASE {' '.join(whens)} ELSE {metro} END"


# Distinct geography of the value series with the recoded metro.
METRO_RECODE_SQL = f"""
WITH c AS (
  SELECT DISTINCT replace(metro, ', CA', '') AS metro, city, trim(county, ' ' || chr(9)) AS county
  FROM home_values
)
SELECT metro, city, county, {recode_case()} AS recoded_metro FROM c
"""

# The wide wage sheet as metro, year, wage rows.
WAGE_UNPIVOT_SQL = """
SELECT metro, CAST(regexp_extract(wage_column, 'wage_([0-9]+)', 1) AS INTEGER) AS year,
       CAST(housing_wage AS DOUBLE) AS housing_wage
FROM housing_wage UNPIVOT INCLUDE NULLS (housing_wage FOR wage_column IN (COLUMNS(* EXCLUDE (metro))))
"""

_fill_shares = ", ".join(f"coalesce(r.{c}, s.{c}) AS {c}" for c in _SHARES)
_fill_tax = ", ".join(f"coalesce(r.{c}, t.{c}) AS {c}" for c in _TAX)
_other = ", ".join(
    f"r.{c}" for c in ("metro", "year", "agi", "unemployment_rate", "density", "rate_30y", "rate_15y",
                       "arson", "property_crimes", "violent_crimes", "population", "land_area", "facility_count")
)

# Clean panel rolled up by recoded metro and year, with the wage sheet attached.
METRO_YEAR_SQL = f"""
WITH clean AS ({CLEAN_PANEL_SQL}),
recent AS (SELECT * REPLACE ({recode_case()} AS metro) FROM clean WHERE year >= 2021),
share_y AS (SELECT year, {', '.join(f'avg({c}) AS {c}' for c in _SHARES)} FROM recent GROUP BY year),
tax_y AS (SELECT year, {', '.join(f'median({c}) AS {c}' for c in _TAX)} FROM recent GROUP BY year),
filled AS (
  SELECT {_other}, {_fill_shares}, {_fill_tax}
  FROM recent r LEFT JOIN share_y s ON r.year = s.year LEFT JOIN tax_y t ON r.year = t.year
),
g AS (
  SELECT metro, year, {', '.join(f'avg({c}) AS {c}' for c in _MEANS)},
         {', '.join(f'coalesce(sum({c}), 0) AS {c}' for c in _SUMS)},
         coalesce(sum(facility_count), 0)::BIGINT AS facility_count
  FROM filled WHERE metro IS NOT NULL GROUP BY metro, year
),
w AS ({WAGE_UNPIVOT_SQL})
SELECT w.metro, w.year, g.agi, g.unemployment_rate, g.density, g.arson, g.property_crimes, g.violent_crimes,
       g.rate_30y, g.rate_15y, {', '.join(f'g.{c}' for c in _SHARES)}, {', '.join(f'g.{c}' for c in _TAX)},
       g.population, g.land_area, g.facility_count, w.housing_wage
FROM w LEFT JOIN g ON w.metro = g.metro AND w.year = g.year
"""


def _scaled(c: str) -> str:
    lo, hi = f"st.min_{c}", f"st.max_{c}"
    return (
        f"CASE WHEN m.{c} IS NULL THEN NULL "
        f"WHEN {hi} - {lo} <= 1e-12 * greatest(abs({hi}), abs({lo})) THEN 0.0 "
        f"ELSE (m.{c} - {lo}) / ({hi} - {lo}) END AS {c}"
    )


# The min-max scaled candidate table.
CANDIDATE_TABLE_SQL = f"""
WITH m AS ({METRO_YEAR_SQL}),
st AS (SELECT {', '.join(f'CAST(min({c}) AS DOUBLE) AS min_{c}, CAST(max({c}) AS DOUBLE) AS max_{c}' for c in _SCALED)} FROM m)
SELECT m.metro, m.year, m.housing_wage, {', '.join(_scaled(c) for c in _SCALED)}
FROM m, st
"""

# The candidate rows of the default comparison metros in the default year.
METRO_COMPARISON_SQL = f"""
SELECT * FROM ({CANDIDATE_TABLE_SQL}) WHERE year = 2024 AND metro IN ({', '.join(_quote(m) for m in COMPARED_METROS)})
"""

# Wage-sheet metros missing from the 2021+ panel, before and after recoding.
UNMATCHED_METROS_SQL = f"""
WITH p AS (SELECT metro, city, county FROM ({PANEL_SQL}) WHERE year >= 2021),
w AS (SELECT DISTINCT metro FROM housing_wage WHERE metro IS NOT NULL)
SELECT metro, 'raw' AS stage FROM w WHERE metro NOT IN (SELECT metro FROM p WHERE metro IS NOT NULL)
UNION ALL
SELECT metro, 'recoded' AS stage FROM w
WHERE metro NOT IN (SELECT {recode_case()} FROM p WHERE {recode_case()} IS NOT NULL)
"""
