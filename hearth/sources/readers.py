"""Read the raw source tables by column name, with declared types.

Self-describing formats (Parquet, ORC, JSON) are read with the declared
schema, which Spark matches by name.  Headed CSV files are read as text and
then each declared column is selected by its header name and cast, so the
physical column order never matters.  Unknown extra columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from hearth.sources.schemas import HOUSING_WAGE_KEY, SCHEMAS

# The ten panel inputs, the wage sheet and the household scenarios.
PANEL_SOURCES = (
    "home_values", "rents", "income", "crimes", "mortgage_rates", "unemployment",
    "census", "facilities", "air_quality", "property_tax",
)
SOURCE_NAMES = PANEL_SOURCES + ("housing_wage", "households")

# Null and empty text differ, nothing is trimmed, and a quote within text is doubled.
CSV_FORMAT = {
    "header": True, "nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select every declared column by name and cast it to its declared type."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _path(folder: str, name: str, fmt: str) -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headed CSV files read as text, then every declared column taken by its header name and cast."""
    return conform(spark.read.options(mode="FAILFAST", multiLine=True, **CSV_FORMAT).csv(path), schema)


def read_source(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table ``{folder}/{name}.{fmt}`` with its declared schema."""
    path = _path(folder, name, fmt)
    if name == "housing_wage":
        return read_wide_wages(spark, path, fmt)
    schema = SCHEMAS[name]
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return conform(spark.read.schema(schema).format(fmt).load(path), schema)


def read_wide_wages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the wide wage sheet: the metro key as text, every other column as double.

    The year columns are whatever the sheet holds; they are found from the
    file's own header, never fixed in code.
    """
    reader = spark.read.options(multiLine=True, **CSV_FORMAT) if fmt == "csv" else spark.read
    raw = reader.format(fmt).load(path)
    cols = [F.col(HOUSING_WAGE_KEY).cast(StringType()).alias(HOUSING_WAGE_KEY)]
    cols += [F.col(c).cast(DoubleType()).alias(c) for c in raw.columns if c != HOUSING_WAGE_KEY]
    return raw.select(cols)


def load_sources(
    spark: SparkSession, folder: str, names: tuple[str, ...] = SOURCE_NAMES, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Lazily bind every named source in ``folder``; nothing is read until an action."""
    return {name: read_source(spark, folder, name, fmt) for name in names}
