"""Headed CSV files, written and read so that every value comes back as it was, and loads of CSV deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.sources.readers import CSV_FORMAT, PANEL_SOURCES, read_source
from hearth.sources.store import TableStore


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path`` as headed, gzipped CSV files (dates as YYYY-MM-DD, nulls as ``\\N``).

    White space, empty text, quotes and line breaks come back as they were.
    """
    df.write.options(dateFormat="yyyy-MM-dd", compression="gzip", **CSV_FORMAT).csv(path)


def describe_columns(name: str, table: DataFrame) -> DataFrame:
    """One row for each column of a table: its type, the table's rows, and its known and distinct values."""
    counts = table.agg(F.count(F.lit(1)).alias("rows"), *[
        f(c).alias(f"{kind}_{i}") for i, c in enumerate(table.columns) for kind, f in (("known", F.count), ("distinct", F.count_distinct))])
    return counts.select(F.explode(F.array(*[F.struct(
        F.lit(name).alias("source"), F.lit(field.name).alias("column"), F.lit(field.dataType.simpleString()).alias("data_type"),
        F.col("rows"), F.col(f"known_{i}").alias("known_values"), F.col(f"distinct_{i}").alias("distinct_values"),
    ) for i, field in enumerate(table.schema.fields)])).alias("c")).select("c.*")


def load_csv_tables(spark: SparkSession, folder: str, names: tuple[str, ...] = PANEL_SOURCES) -> DataFrame:
    """Load ``{folder}/{name}.csv`` of every source into a typed table of its own and report what each column holds.

    The tables are saved as ``source_{name}``.
    """
    store = TableStore.for_folder(spark, folder)
    loaded = {name: store.write(read_source(spark, folder, name, "csv"), f"source_{name}") for name in names}
    return reduce(DataFrame.unionByName, [describe_columns(name, table) for name, table in loaded.items()])
