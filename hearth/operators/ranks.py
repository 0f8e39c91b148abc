"""Distributed seeded ranking: a repeatable permutation 1..n without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the partition id above this many bits.
_ROW_BITS = 33


def seeded_ranks(df: DataFrame, columns: Sequence[str], seed: int, out: str = "rank", keep: Sequence[str] | None = None) -> DataFrame:
    """Number the rows 1..n in the order of a seeded hash of their values.

    With ``keep`` only those of the ``columns`` are returned, and only they are moved; the order is that of whole rows.

    The order depends only on the seed and the values of ``columns`` (ties
    broken by the values themselves), never on partitioning or input order;
    identical rows take consecutive ranks in some order.
    Rows are range-partitioned and sorted by that order, numbered within
    their partition, and shifted by the row count of the partitions before
    them (a table of one row per partition), so no task holds more than its
    range and only the range partitioning shuffles the rows.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    # The last key only orders identical rows, which are interchangeable; it
    # lets the range partitioning split a large group of copies.
    order = [F.col("_key")] + [F.col(c).asc_nulls_last() for c in keep or columns] + [F.col("_copy")]
    ranged = (
        df.select(*(keep or df.columns), key.alias("_key")).withColumn("_copy", F.monotonically_increasing_id())
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id()
                    - F.col("_part").cast("bigint") * F.lit(1 << _ROW_BITS) + F.lit(1))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    ranked = ranged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return ranked.withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_key", "_copy", "_part", "_local", "_offset"
    )
