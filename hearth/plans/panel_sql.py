"""Independent SQL (DuckDB dialect) stating what the panel jobs return, used by the tests.

Each constant reads the raw tables registered as views under their own names.
"""

from __future__ import annotations

_TAB = "chr(9)"
_CRIMES = ("arson", "property_crimes", "violent_crimes")
_SHARES = (
    "good_share", "moderate_share", "sensitive_share", "unhealthy_share", "very_unhealthy_share",
    "hazardous_share",
)
_DAYS = (
    "good_days", "moderate_days", "sensitive_days", "unhealthy_days", "very_unhealthy_days",
    "hazardous_days",
)
PANEL_COLUMNS = (
    "region_id", "zip", "region_type", "state", "city", "metro", "county", "date", "home_value", "rent",
    "year", "month", "agi", *_CRIMES, "rate_30y", "rate_15y", "unemployment_rate",
    "population", "land_area", "density", "facility_count", *_SHARES,
    "secured_value", "unsecured_value", "taxes_levied",
)
_COLS = ", ".join(PANEL_COLUMNS)


def _ymd(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"


_SERIES_KEYS = ("region_id", "zip", "region_type", "state", "city", "metro", "county", "date")
_RENT_MATCH = " AND ".join(f"h.{k} IS NOT DISTINCT FROM r.{k}" for k in _SERIES_KEYS)
_SHARE_EXPRS = ", ".join(
    f"CASE WHEN aqi_days = 0 THEN NULL ELSE {d}::DOUBLE / aqi_days END AS {s}" for d, s in zip(_DAYS, _SHARES)
)
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

# The joined ZIP-by-month panel.
PANEL_SQL = f"""
WITH series AS (
  SELECT h.region_id, h.zip, h.region_type, h.state, h.city,
         replace(h.metro, ', CA', '') AS metro,
         trim(h.county, ' ' || {_TAB}) AS county,
         {_ymd('h.date')} AS date, h.home_value, r.rent
  FROM home_values h LEFT JOIN rents r ON {_RENT_MATCH}
), base AS (
  SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month FROM series
), inc AS (
  SELECT CAST(zipcode AS VARCHAR) AS zip, year, agi FROM income
), cr AS (
  SELECT trim(county, ' ' || {_TAB}) AS county, year, arson, property_crimes, violent_crimes FROM crimes
), mr AS (
  SELECT {_ymd('date')} AS date, rate_30y, rate_15y FROM mortgage_rates
), un AS (
  SELECT county, year, CAST(list_position({_MONTHS}, lower(period)) AS INTEGER) AS month, unemployment_rate
  FROM unemployment
), fac AS (
  SELECT zip, count(*) AS facility_count FROM facilities WHERE zip IS NOT NULL GROUP BY zip
), air AS (
  SELECT metro, year, {_SHARE_EXPRS} FROM air_quality WHERE year >= 2021
), tax AS (
  SELECT city, fiscal_year AS year, secured_value, unsecured_value, taxes_levied
  FROM property_tax WHERE fiscal_year >= 2021
)
SELECT b.region_id, b.zip, b.region_type, b.state, b.city, b.metro, b.county, b.date, b.home_value, b.rent,
       b.year, b.month, inc.agi, cr.arson, cr.property_crimes, cr.violent_crimes, mr.rate_30y, mr.rate_15y,
       un.unemployment_rate, c.population, c.land_area, c.density,
       coalesce(fac.facility_count, 0) AS facility_count,
       air.good_share, air.moderate_share, air.sensitive_share, air.unhealthy_share,
       air.very_unhealthy_share, air.hazardous_share,
       tax.secured_value, tax.unsecured_value, tax.taxes_levied
FROM base b
LEFT JOIN inc ON b.zip = inc.zip AND b.year = inc.year
LEFT JOIN cr ON b.county = cr.county AND b.year = cr.year
LEFT JOIN mr ON b.date = mr.date
LEFT JOIN un ON b.county = un.county AND b.year = un.year AND b.month = un.month
LEFT JOIN census c ON b.zip = c.zip
LEFT JOIN fac ON b.zip = fac.zip
LEFT JOIN air ON b.metro = air.metro AND b.year = air.year
LEFT JOIN tax ON b.city = tax.city AND b.year = tax.year
"""


def _fill(name: str, source: str, stats: str, keys: tuple[str, ...], columns: tuple[str, ...]) -> str:
    """A CTE that replaces nulls of ``columns`` with ``stats``' value for the row's keys."""
    on = " AND ".join(f"s.{k} = t.{k}" for k in keys)
    sel = ", ".join(
        f"coalesce(t.{c}, s.fill_{c}) AS {c}" if c in columns else f"t.{c}" for c in PANEL_COLUMNS
    )
    return f"{name} AS (SELECT {sel} FROM {source} t LEFT JOIN {stats} s ON {on})"


def _stats(name: str, source: str, keys: tuple[str, ...], columns: tuple[str, ...], agg: str) -> str:
    k = ", ".join(keys)
    nn = " AND ".join(f"{x} IS NOT NULL" for x in keys)
    aggs = ", ".join(f"{agg}({c}) AS fill_{c}" for c in columns)
    return f"{name} AS (SELECT {k}, {aggs} FROM {source} WHERE {nn} GROUP BY {k})"


_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in ["date"] + [c for c in PANEL_COLUMNS if c not in ("date", "zip")])


def clean_default_sql(panel_filter: str = "TRUE") -> str:
    """The default cleaning recipe over the panel rows passing ``panel_filter``."""
    window = "PARTITION BY zip ORDER BY _pos ROWS BETWEEN"
    return f"""
WITH panel AS ({PANEL_SQL}),
kept AS (SELECT * FROM panel WHERE ({panel_filter}) AND metro IS NOT NULL AND population IS NOT NULL),
pos AS (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY {_ORDER}) AS _pos FROM kept),
nb AS (
  SELECT *,
    max(CASE WHEN agi IS NOT NULL THEN _pos END) OVER ({window} UNBOUNDED PRECEDING AND CURRENT ROW) AS _p0,
    last_value(agi IGNORE NULLS) OVER ({window} UNBOUNDED PRECEDING AND CURRENT ROW) AS _v0,
    min(CASE WHEN agi IS NOT NULL THEN _pos END) OVER ({window} CURRENT ROW AND UNBOUNDED FOLLOWING) AS _p1,
    first_value(agi IGNORE NULLS) OVER ({window} CURRENT ROW AND UNBOUNDED FOLLOWING) AS _v1
  FROM pos
),
interp AS (
  SELECT * REPLACE (
    CASE WHEN agi IS NOT NULL THEN agi
         WHEN _p0 IS NOT NULL AND _p1 IS NOT NULL THEN _v0 + (_v1 - _v0) * (_pos - _p0) / (_p1 - _p0)
         WHEN _p0 IS NOT NULL THEN _v0 END AS agi)
  FROM nb
),
{_stats('agi_cy', 'interp', ('county', 'year'), ('agi',), 'avg')},
{_stats('crime_county', 'kept', ('county',), _CRIMES, 'median')},
{_fill('county_filled', 'kept', 'crime_county', ('county',), _CRIMES)},
{_stats('crime_date', 'county_filled', ('date',), _CRIMES, 'median')},
{_fill('f1', 'interp', 'agi_cy', ('county', 'year'), ('agi',))},
{_fill('f2', 'f1', 'crime_county', ('county',), _CRIMES)},
{_fill('f3', 'f2', 'crime_date', ('date',), _CRIMES)}
SELECT {_COLS} FROM f3
"""


# The default clean panel.
CLEAN_PANEL_SQL = clean_default_sql()
# The scenario study's clean panel: years from 2021 first, then the default recipe.
CLEAN_PANEL_RECENT_SQL = clean_default_sql("year >= 2021")

# The modelling study's clean panel.
CLEAN_PANEL_MEDIAN_SQL = f"""
WITH panel AS ({PANEL_SQL}),
kept AS (SELECT * FROM panel WHERE home_value IS NOT NULL),
{_stats('agi_c', 'kept', ('county',), ('agi',), 'median')},
{_stats('crime_county', 'kept', ('county',), _CRIMES, 'median')},
{_fill('f1', 'kept', 'agi_c', ('county',), ('agi',))},
{_fill('f2', 'f1', 'crime_county', ('county',), _CRIMES)},
{_stats('crime_date', 'f2', ('date',), _CRIMES, 'median')},
{_fill('f3', 'f2', 'crime_date', ('date',), _CRIMES)}
SELECT {_COLS} FROM f3 WHERE population IS NOT NULL
"""
