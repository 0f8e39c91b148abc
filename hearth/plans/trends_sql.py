"""Independent SQL (DuckDB dialect) for housing costs against income and for the coverage of the panel's joins."""

from __future__ import annotations

from hearth.plans.panel_sql import PANEL_SQL

AFFORDABILITY_SQL = f"""
WITH panel AS ({PANEL_SQL}), means AS (
  SELECT metro, year, avg(home_value) AS v, avg(rent) AS r, avg(agi) AS i
  FROM panel WHERE metro IS NOT NULL AND year IS NOT NULL GROUP BY metro, year
), income AS (
  SELECT m.metro, m.year, max(k.year) AS income_year, arg_max(k.i, k.year) AS mean_income
  FROM means m LEFT JOIN means k ON k.metro = m.metro AND k.year <= m.year AND k.i IS NOT NULL GROUP BY m.metro, m.year
)
SELECT m.metro, m.year, m.v AS mean_value, m.r AS mean_rent, i.income_year, i.mean_income,
       m.v / nullif(i.mean_income, 0) AS value_to_income, 12 * m.r / nullif(i.mean_income, 0) AS rent_to_income,
       m.v / nullif(b.v, 0) AS value_change, m.r / nullif(b.r, 0) AS rent_change, m.i / nullif(b.i, 0) AS income_change
FROM means m JOIN income i USING (metro, year) LEFT JOIN means b ON b.metro = m.metro AND b.year = m.year - 1
"""

# For each source, when one of its rows (s) and a value row (h) meet.
_MEETINGS = {
    "rents": "s.region_id IS NOT DISTINCT FROM h.region_id AND s.zip IS NOT DISTINCT FROM h.zip"
             " AND s.region_type IS NOT DISTINCT FROM h.region_type AND s.state IS NOT DISTINCT FROM h.state"
             " AND s.city IS NOT DISTINCT FROM h.city AND s.metro IS NOT DISTINCT FROM h.metro"
             " AND s.county IS NOT DISTINCT FROM h.county AND s.date IS NOT DISTINCT FROM h.date",
    "income": "CAST(s.zipcode AS VARCHAR) = h.zip AND s.year = year(h.day)",
    "crimes": "trim(s.county, ' ' || chr(9)) = h.place AND s.year = year(h.day)",
    "mortgage_rates": "s.day = h.day",
    "unemployment": "s.county = h.place AND s.year = year(h.day) AND lower(s.period) = lower(strftime(h.day, '%b'))",
    "census": "s.zip = h.zip",
    "facilities": "s.zip = h.zip",
    "air_quality": "s.metro = replace(h.metro, ', CA', '') AND s.year = year(h.day) AND s.year >= 2021",
    "property_tax": "s.city = h.city AND s.fiscal_year = year(h.day) AND s.fiscal_year >= 2021",
}
_DAY = "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day"


def _rows(source: str) -> str:
    return f"(SELECT *, {_DAY} FROM {source})" if source == "mortgage_rates" else source


JOIN_COVERAGE_SQL = f"WITH h AS (SELECT *, trim(county, ' ' || chr(9)) AS place, {_DAY} FROM home_values) " + " UNION ALL ".join(f"""
SELECT '{name}' AS source, (SELECT count(*) FROM {name}) AS source_rows,
       (SELECT count(*) FROM {_rows(name)} s ANTI JOIN h ON {meet}) AS unused_rows, (SELECT count(*) FROM h) AS panel_rows,
       (SELECT count(*) FROM h ANTI JOIN {_rows(name)} s ON {meet}) AS unmatched_rows""" for name, meet in _MEETINGS.items())
