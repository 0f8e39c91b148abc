"""Column scaling fitted in one aggregation pass.

Fitting returns a handful of numbers per column (the only values that come
back to the driver); applying them is plain column arithmetic that stays in
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# A range this small relative to the values counts as a constant column.
CONSTANT_TOLERANCE = 1e-12

STATS_SCHEMA = StructType(
    [StructField("column", StringType(), False), StructField("mean", DoubleType(), True),
     StructField("deviation", DoubleType(), True)]
)


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column over all rows, nulls skipped."""
    row = df.agg(*[x for c in columns for x in (F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"))]).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in columns}


def apply_minmax(df: DataFrame, stats: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """(v - min) / (max - min); a constant column gives 0 for every non-null value; nulls stay."""
    out = []
    for c in df.columns:
        if c not in stats:
            out.append(F.col(c))
            continue
        lo, hi = stats[c]
        v = F.col(c).cast("double")
        if lo is None or hi is None:
            out.append(v.alias(c))
        elif hi - lo <= CONSTANT_TOLERANCE * max(abs(hi), abs(lo)):
            out.append(F.when(v.isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((v - F.lit(float(lo))) / F.lit(float(hi - lo))).alias(c))
    return df.select(out)


def fit_standard(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float]]:
    """Mean and population deviation of each column's non-null values; a zero deviation counts as 1."""
    row = df.agg(
        *[x for c in columns for x in (F.avg(c).alias(f"mean_{c}"), F.stddev_pop(c).alias(f"std_{c}"))]
    ).first()
    stats = {}
    for c in columns:
        std = row[f"std_{c}"]
        stats[c] = (row[f"mean_{c}"], 1.0 if std is None or std == 0.0 else float(std))
    return stats


def apply_standard(df: DataFrame, stats: Mapping[str, tuple[float | None, float]]) -> DataFrame:
    """(v - mean) / deviation for every fitted column; other columns pass through; nulls stay."""
    out = []
    for c in df.columns:
        if c in stats and stats[c][0] is not None:
            mean, std = stats[c]
            out.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(std)).alias(c))
        elif c in stats:
            out.append(F.col(c).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


def unscale(z, mean: float, std: float):
    """A z-score column back in the original units: z * deviation + mean."""
    return z * F.lit(std) + F.lit(mean)


def stats_frame(spark: SparkSession, stats: Mapping[str, tuple[float | None, float]]) -> DataFrame:
    """The fitted means and deviations as a small table, for saving beside a model."""
    return spark.createDataFrame([(c, m, s) for c, (m, s) in stats.items()], STATS_SCHEMA)


def stats_from_frame(frame: DataFrame) -> dict[str, tuple[float | None, float]]:
    return {r["column"]: (r["mean"], r["deviation"]) for r in frame.collect()}
