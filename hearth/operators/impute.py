"""Gap filling: positional interpolation within a series and fills from group statistics.

Group statistics are computed with one ``groupBy`` per key set (partially
aggregated before the shuffle) and joined back as a lookup, instead of a
window over the group: a window puts a whole group into one task, which a
hot county or a whole year would overwhelm.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast

def _amount_mean(column: str) -> Column:
    """The mean of amounts of money, summed as decimals, so that it does not depend on the order of the rows."""
    return F.avg(F.col(column).try_cast("decimal(38,10)")).cast("double")


def _counted_median(column: str) -> Column:
    """The exact median of rows that each stand for ``_rows`` equal ones."""
    return F.percentile(column, 0.5, F.col("_rows"))


_STATS = {"mean": F.avg, "amount_mean": _amount_mean, "median": _counted_median}


def interpolate_by_position(
    df: DataFrame, value: str, partition: Sequence[str], order: Sequence[Column], into: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Linear interpolation of ``value`` by row position within each partition.

    Rows of a partition, sorted by ``order``, take positions 1..n.  A null
    between known values at nearest positions p0 < p < p1 becomes
    v0 + (v1 - v0) * (p - p0) / (p1 - p0); trailing nulls take the last known
    value; leading nulls stay null.  Known values never change.  The result
    replaces ``value``, or goes to the new column ``into``.  With ``since``, the
    column ``{into}_since`` tells what ``since`` was in the row of the last known value.

    Positions and both neighbours come from one order of the rows, so a series
    is sorted once, and rows already dealt by a column of ``partition`` are not
    shuffled again.  ``order`` must order all columns, so rows that tie on it are identical.
    """
    series = Window.partitionBy(*partition).orderBy(*order)
    v, pos, into = F.col(value), F.col("_pos"), into or value
    known = F.when(v.isNotNull(), F.struct(pos.alias("p"), v.alias("v"), *([F.col(since).alias("since")] if since else [])))
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = df.withColumn("_pos", F.row_number().over(series).cast("bigint")).withColumn("_known", known).withColumns({
        "_prev": F.last("_known", ignorenulls=True).over(so_far), "_next": F.expr("lead(_known) IGNORE NULLS").over(series)})
    prev, nxt = F.col("_prev"), F.col("_next")
    filled = (
        F.when(v.isNotNull(), v)
        .when(
            prev.isNotNull() & nxt.isNotNull(),
            prev["v"] + (nxt["v"] - prev["v"]) * (pos - prev["p"]) / (nxt["p"] - prev["p"]),
        )
        .when(prev.isNotNull(), prev["v"])
    )
    if since:
        placed = placed.withColumn(f"{into}_since", prev["since"])
    return placed.withColumn(into, filled).drop("_pos", "_known", "_prev", "_next")


def group_statistics(df: DataFrame, columns: Sequence[str], keys: Sequence[str], stat: str) -> DataFrame:
    """One row per non-null key combination: the ``stat`` ('mean', 'amount_mean' or 'median') of each column.

    Medians are exact (the middle pair of an even count is averaged).  Rows of
    equal keys and values are counted before, so a figure that a whole county
    repeats every month reaches the median once, with its count.  Groups with
    no known value give a null statistic, which fills nothing.
    """
    agg = _STATS[stat]
    present = reduce(and_, [F.col(k).isNotNull() for k in keys])
    rows = df.where(present)
    if stat == "median":
        rows = rows.groupBy(*dict.fromkeys([*keys, *columns])).agg(F.count(F.lit(1)).alias("_rows"))
    return rows.groupBy(*keys).agg(*[agg(c).alias(f"_fill_{c}") for c in columns])


def fill_from(
    df: DataFrame, stats: DataFrame, columns: Sequence[str], keys: Sequence[str],
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Replace nulls of ``columns`` with the group statistic of their row's keys.

    Rows whose key is null, or whose group has no statistic, keep their null;
    known values never change.  The statistics join back as a size-checked
    lookup, so the panel itself is not shuffled when they are small.
    """
    cols = df.columns
    joined = df.join(bounded_broadcast(stats, max_rows, keep=True), on=list(keys), how="left")
    out = [F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c) if c in columns else F.col(c) for c in cols]
    return joined.select(out)


def fill_by_groups(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], stat: str,
    source: DataFrame | None = None, max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Fill nulls with a group statistic computed over ``source`` (default: ``df`` itself).

    ``source`` lets a caller compute the statistic from a cheaper plan that
    holds the same rows and the same values of ``columns``.
    """
    stats = group_statistics(source if source is not None else df, columns, keys, stat)
    return fill_from(df, stats, columns, keys, max_rows)


def cascade_fill(
    df: DataFrame, columns: Sequence[str], key_sets: Sequence[Sequence[str]], stat: str,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Fill with each key set's statistic in turn; later statistics see the earlier fills."""
    return reduce(lambda acc, keys: fill_by_groups(acc, columns, keys, stat, max_rows=max_rows), key_sets, df)
