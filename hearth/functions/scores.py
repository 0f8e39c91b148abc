"""Weighted scores of a candidate metro, as Column expressions.

All three selection objectives share the same shape (lower is better):

    air    = l1*good + l2*moderate + l3*sensitive + l4*unhealthy + l5*very_unhealthy + l6*hazardous
    crime  = g1*arson + g2*property_crimes + g3*violent_crimes
    result = w1*burden - w2*facilities - w3*air + w4*unemployment + w5*crime + w6*density

Only the burden term differs between renting and buying.  Weights are used
as given, never rescaled.  Any null input gives a null score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARE_COLUMNS = (
    "good_share", "moderate_share", "sensitive_share", "unhealthy_share",
    "very_unhealthy_share", "hazardous_share",
)
CRIME_COLUMNS = ("arson", "property_crimes", "violent_crimes")

# Names of the six objective weights, the six air weights and the three crime weights.
WEIGHT_NAMES = ("w_burden", "w_healthcare", "w_air", "w_unemployment", "w_crime", "w_density")
AIR_WEIGHT_NAMES = ("l_good", "l_moderate", "l_sensitive", "l_unhealthy", "l_very_unhealthy", "l_hazardous")
CRIME_WEIGHT_NAMES = ("g_arson", "g_property", "g_violent")


def _weighted_sum(weights: Sequence[Column], values: Sequence[Column]) -> Column:
    total = weights[0] * values[0]
    for w, v in zip(weights[1:], values[1:]):
        total = total + w * v
    return total


def air_quality_score(l: Sequence[Column], shares: Sequence[Column] | None = None) -> Column:
    """Weighted sum of the six air-day shares."""
    shares = shares or [F.col(c) for c in SHARE_COLUMNS]
    return _weighted_sum(l, shares)


def crime_score(g: Sequence[Column], counts: Sequence[Column] | None = None) -> Column:
    """Weighted sum of arson, property and violent crime counts."""
    counts = counts or [F.col(c) for c in CRIME_COLUMNS]
    return _weighted_sum(g, counts)


def objective(
    burden: Column, w: Sequence[Column], l: Sequence[Column], g: Sequence[Column],
    metric: Callable[[str], Column] = F.col,
) -> Column:
    """The shared objective given a burden term; lower is better.

    ``metric`` reads a candidate metric by name: a column by default, or a
    field of a candidate struct inside a higher-order function.
    """
    return (
        w[0] * burden
        - w[1] * metric("facility_count")
        - w[2] * air_quality_score(l, [metric(c) for c in SHARE_COLUMNS])
        + w[3] * metric("unemployment_rate")
        + w[4] * crime_score(g, [metric(c) for c in CRIME_COLUMNS])
        + w[5] * metric("density")
    )


def rent_burden(housing_wage: Column, income: Column) -> Column:
    """Hourly wage needed for housing over the household's hourly income; null when income is 0."""
    return F.try_divide(housing_wage, income)


def buy_burden(predicted_value: Column, housing_wage: Column) -> Column:
    """Predicted home value over the housing wage; null when the wage is 0."""
    return F.try_divide(predicted_value, housing_wage)


def weight_columns(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]
