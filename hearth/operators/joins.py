"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every executor.  A few
# narrow columns per row keep this well under a hundred megabytes.
BROADCAST_MAX_ROWS = 1_000_000
# Rows of a large table that a task sorts or joins at once: they fit in its memory.
ROWS_PER_TASK = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, keep: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    Counting combines inside each task, so it moves one number for each.
    Beyond the bound the table is returned unmarked and Spark plans a
    shuffled join.  With ``keep`` the table is cached first, so a derived
    lookup (an aggregate, a windowed statistic) is computed once for the
    check and the join.
    """
    if keep:
        df = df.persist()
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """The number of rows of several tables, counted in one job."""
    if not tables:
        return {}
    named = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("name")) for name, df in tables.items()])
    found = {r["name"]: r["n"] for r in named.groupBy("name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: found.get(name, 0) for name in tables}


def deal(df: DataFrame, column: str, rows: int) -> DataFrame:
    """Rows of equal ``column`` in one task; ``rows``, the size of the largest table so dealt, sets how many tasks there are."""
    tasks = -(-rows // ROWS_PER_TASK)
    few = tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(column) if few else df.repartition(tasks, column)


def left_lookup(
    df: DataFrame, lookup: DataFrame, keys: list[str], max_rows: int | None = BROADCAST_MAX_ROWS, keep: bool = False
) -> DataFrame:
    """Left-join a lookup on equal keys; null keys match nothing, repeated lookup keys multiply rows.

    With ``max_rows`` None the lookup is joined as given (already checked by the caller).
    """
    checked = lookup if max_rows is None else bounded_broadcast(lookup, max_rows, keep)
    return df.join(checked, on=keys, how="left")


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read in fewer partitions than the cluster has cores over all of them.

    For CPU-heavy per-row work on a table stored in a few large files; a table
    already read in enough partitions is returned as it is, unshuffled.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without an RDD view (Spark Connect) keep the table as read.
        return df
    return df.repartition(cores) if parts < cores else df
