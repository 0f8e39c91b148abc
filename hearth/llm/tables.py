"""Where the corpus jobs read their tables and keep written intermediate ones."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hearth.sources.store import file_system, shared_root, shuffles_dropped

#: Folders written so far by the innermost call of ``concluded`` under way.
_STEPS: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under the session's shared folder, which every executor can reach."""
    return f"{shared_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This ends its lineage: what follows starts from files, also after executors are lost, and a table that is
    read several times is computed once.  The shuffle files behind it are deleted at once, so a job of many stages takes
    no more disk than its largest one.
    """
    path = new_folder(spark, name)
    with shuffles_dropped(spark):
        df.write.parquet(path)
    if (steps := _STEPS.get()) is not None:
        steps.append(path)
    return spark.read.schema(df.schema).parquet(path)


def concluded(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``make()`` returns, written and read back; the tables that ``written`` made on the way to it are deleted.

    Only ``make`` may use those tables.  If it fails they stay.
    """
    outer, steps = _STEPS.get(), []
    token = _STEPS.set(steps)
    try:
        result = written(spark, make(), name)
    finally:
        _STEPS.reset(token)
    *before, last = steps
    for step in before:
        path, files = file_system(spark, step)
        files.delete(path, True)
    if outer is not None:
        outer.append(last)
    return result
