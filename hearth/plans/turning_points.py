"""The months in which a ZIP's home-value trend turned: each series cut into straight stretches of growth."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.dates import month_start, parse_ymd
from hearth.sources.readers import read_source

PENALTY = 0.01
LEAST_MONTHS = 12
_SAME = 1e-10  # costs closer than this are equal
_AT_ONCE = 256  # series that are cut together


def _first_of_tied(tied: np.ndarray, counts: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For each series the tied start with the fewest stretches before it, then with the earliest cuts."""
    tied = tied & (counts == np.where(tied, counts, np.iinfo(counts.dtype).max).min(axis=1, keepdims=True))
    for k in range(cuts.shape[2]):
        place = np.where(tied, cuts[:, :, k], np.iinfo(cuts.dtype).max)
        tied &= place == place.min(axis=1, keepdims=True)
    return tied.argmax(axis=1)


def cuts_of_series(series: Sequence[tuple[np.ndarray, np.ndarray]], penalty: float = PENALTY, least: int = LEAST_MONTHS) -> list[list[int]]:
    """``best_cuts`` of several series of times and values, found side by side."""
    lengths = np.array([len(t) for t, _ in series])
    many, longest = len(series), int(lengths.max())
    sums = np.zeros((5, many, longest + 1))  # running totals of t, y, t * y, t * t and y * y
    for i, (t, y) in enumerate(series):
        t, y = t - t.mean(), y - y.mean()
        np.cumsum([t, y, t * y, t * t, y * y], axis=1, out=sums[:, i, 1:len(t) + 1])
    cost, counts = np.zeros((many, longest + 1)), np.zeros((many, longest + 1), dtype=np.int32)
    cuts = np.zeros((many, longest + 1, longest // least + 1), dtype=np.int32)
    each = np.arange(many)
    for end in range(least, longest + 1):
        starts = np.r_[0, least:end - least + 1]
        n = end - starts
        x, z, xz, xx, zz = sums[:, :, end, None] - sums[:, :, starts]
        across, along, up = xz - x * z / n, xx - x * x / n, zz - z * z / n
        errors = np.maximum(up - across**2 / np.where(along > 0, along, 1), 0)
        costs = errors + penalty + cost[:, starts]
        tied = costs <= costs.min(axis=1, keepdims=True) + _SAME
        chosen = tied.argmax(axis=1)
        several = np.flatnonzero(tied.sum(axis=1) > 1)
        if len(several):
            chosen[several] = _first_of_tied(tied[several], counts[several][:, starts], cuts[several][:, starts])
        start = starts[chosen]
        cost[:, end], counts[:, end], cuts[:, end] = costs[each, chosen], counts[each, start] + 1, cuts[each, start]
        cuts[each, end, counts[:, end] - 1] = end
    return [cuts[i, n, :counts[i, n]].tolist() if n >= 2 * least else [int(n)] for i, n in enumerate(lengths)]


def best_cuts(t: np.ndarray, y: np.ndarray, penalty: float = PENALTY, least: int = LEAST_MONTHS) -> list[int]:
    """Where the stretches end, in the cutting of least error plus ``penalty`` for each stretch.

    Ties go to fewer stretches, then to earlier cuts.  A series shorter than ``least`` is one stretch.
    """
    return cuts_of_series([(t, y)], penalty, least)[0]


def trend_stretches(values: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """zip, stretch (from 1), first_month, last_month, months and monthly_growth of the logarithm of home values.

    Values that are not positive and unreadable dates are left out; a month counts once, with the mean of its values,
    so a ZIP's series is no longer than the calendar.  Each task cuts many series at once.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), _AT_ONCE):
                part = batch.iloc[first:first + _AT_ONCE]
                series = [(np.asarray(t, dtype=float), np.log(v)) for t, v in zip(part["months"], part["values"])]
                rows = []
                for zip_code, (t, y), ends in zip(part["zip"], series, cuts_of_series(series, penalty)):
                    for number, (a, b) in enumerate(zip([0, *ends], ends), start=1):
                        x = t[a:b] - t[a:b].mean()
                        growth = float(x @ y[a:b] / (x @ x)) if b - a > 1 else None
                        rows.append((zip_code, number, int(t[a]), int(t[b - 1]), b - a, growth))
                yield pd.DataFrame(rows, columns=["zip", "stretch", "first", "last", "months", "monthly_growth"])

    def day(month: str):
        return F.make_date(F.floor(F.col(month) / 12).cast("int"), F.col(month) % 12 + 1, F.lit(1))

    month = month_start(parse_ymd(F.col("date")))
    months = values.where(F.col("home_value") > 0).select("zip", month.alias("month"), "home_value").where("month IS NOT NULL").groupBy("zip", "month").agg(F.avg("home_value").alias("value"))
    point = F.struct((F.year("month") * 12 + F.month("month") - 1).alias("month"), "value")
    series = months.groupBy("zip").agg(F.array_sort(F.collect_list(point)).alias("series"))
    stretches = series.select("zip", F.col("series.month").alias("months"), F.col("series.value").alias("values")).mapInPandas(
        cut, "zip string, stretch int, first int, last int, months bigint, monthly_growth double")
    return stretches.select("zip", "stretch", day("first").alias("first_month"), day("last").alias("last_month"), "months", "monthly_growth")


def price_trend_breaks(spark: SparkSession, folder: str, penalty: float = PENALTY) -> DataFrame:
    """How fast home values of each ZIP grew, and when that changed."""
    return trend_stretches(read_source(spark, folder, "home_values"), penalty)
