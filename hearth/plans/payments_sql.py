"""Independent SQL (DuckDB dialect) for mortgage payments and for rents under a cap."""

from __future__ import annotations

from hearth.plans.panel_sql import CLEAN_PANEL_SQL

_DAY = "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"

MORTGAGE_SQL = f"""
WITH clean AS ({CLEAN_PANEL_SQL}), rates AS (SELECT {_DAY} AS rate_date, rate_30y AS rate FROM mortgage_rates), priced AS (
  SELECT c.zip, c.date, c.home_value, r.rate_date, r.rate AS rate_30y, c.rent, c.agi,
         CASE WHEN r.rate = 0 THEN c.home_value * 0.8 / 360
              ELSE c.home_value * 0.8 * (r.rate / 1200) / (1 - (1 + r.rate / 1200) ** -360) END AS payment
  FROM (SELECT * FROM clean WHERE date IS NOT NULL AND home_value IS NOT NULL) c
  ASOF LEFT JOIN (SELECT * FROM rates WHERE rate_date IS NOT NULL) r ON c.date >= r.rate_date)
SELECT zip, date, home_value, rate_date, rate_30y, payment, payment / nullif(rent, 0) AS payment_to_rent, 12 * payment / nullif(agi, 0) AS payment_to_income
FROM priced
"""

RENT_CONTROL_SQL = f"""
WITH market AS (
  SELECT replace(metro, ', CA', '') AS metro, zip, month({_DAY}) AS month, year({_DAY}) AS year, avg(rent) AS market
  FROM rents WHERE rent IS NOT NULL AND metro IS NOT NULL AND {_DAY} IS NOT NULL GROUP BY ALL
), capped AS (
  SELECT m.metro, m.year, m.zip, m.month, m.market, min(e.market * 1.05 ** (m.year - e.year)) AS capped
  FROM market m JOIN market e ON e.metro = m.metro AND e.zip = m.zip AND e.month = m.month AND e.year <= m.year GROUP BY ALL
), means AS (SELECT metro, year, avg(market) AS mean_rent, avg(capped) AS capped_rent FROM capped GROUP BY ALL)
SELECT m.metro, m.year, m.mean_rent, m.capped_rent, count(h.household_id) AS households,
       count(*) FILTER (m.mean_rent <= h.ratio * h.income * 40 * 52 / 12) AS can_pay,
       count(*) FILTER (m.capped_rent <= h.ratio * h.income * 40 * 52 / 12) AS can_pay_capped
FROM means m LEFT JOIN households h ON h.decision_year = m.year AND h.income IS NOT NULL GROUP BY ALL
"""
