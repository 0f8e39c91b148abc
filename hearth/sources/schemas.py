"""Declared schemas of the raw source tables.

Columns are always taken by name, so a file whose columns come in another
order, or that carries extra columns, reads the same way.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S, _D, _I, _L = StringType(), DoubleType(), IntegerType(), LongType()

# The eight leading geography and date columns shared by the value and rent series.
SERIES_KEYS = ("region_id", "zip", "region_type", "state", "city", "metro", "county", "date")

HOME_VALUES = _schema(
    ("region_id", _L), ("zip", _S), ("region_type", _S), ("state", _S), ("city", _S),
    ("metro", _S), ("county", _S), ("date", _S), ("home_value", _D),
)
RENTS = _schema(
    ("region_id", _L), ("zip", _S), ("region_type", _S), ("state", _S), ("city", _S),
    ("metro", _S), ("county", _S), ("date", _S), ("rent", _D),
)
INCOME = _schema(("zipcode", _L), ("year", _I), ("agi", _D))
CRIMES = _schema(
    ("county", _S), ("year", _I), ("arson", _D), ("property_crimes", _D), ("violent_crimes", _D)
)
MORTGAGE_RATES = _schema(("date", _S), ("rate_30y", _D), ("rate_15y", _D))
UNEMPLOYMENT = _schema(("county", _S), ("year", _I), ("period", _S), ("unemployment_rate", _D))
CENSUS = _schema(("zip", _S), ("population", _D), ("land_area", _D), ("density", _D))
FACILITIES = _schema(
    ("facility_id", _L), ("facility_name", _S), ("facility_type", _S), ("license_status", _S),
    ("address", _S), ("city", _S), ("zip", _S), ("county", _S),
)
AIR_QUALITY = _schema(
    ("metro", _S), ("year", _I), ("aqi_days", _I), ("good_days", _I), ("moderate_days", _I),
    ("sensitive_days", _I), ("unhealthy_days", _I), ("very_unhealthy_days", _I),
    ("hazardous_days", _I),
)
PROPERTY_TAX = _schema(
    ("city", _S), ("fiscal_year", _I), ("secured_value", _D), ("unsecured_value", _D),
    ("taxes_levied", _D),
)
HOUSEHOLDS = _schema(
    ("household_id", _L), ("label", _S), ("income", _D), ("ratio", _D), ("decision_year", _I),
    ("weights", ArrayType(_D)), ("air_weights", ArrayType(_D)), ("crime_weights", ArrayType(_D)),
)

# The wage sheet is wide: its year columns are discovered at read time, so only
# the key is declared and every other column is read as a double.
HOUSING_WAGE_KEY = "metro"

SCHEMAS: dict[str, StructType] = {
    "home_values": HOME_VALUES,
    "rents": RENTS,
    "income": INCOME,
    "crimes": CRIMES,
    "mortgage_rates": MORTGAGE_RATES,
    "unemployment": UNEMPLOYMENT,
    "census": CENSUS,
    "facilities": FACILITIES,
    "air_quality": AIR_QUALITY,
    "property_tax": PROPERTY_TAX,
    "households": HOUSEHOLDS,
}
