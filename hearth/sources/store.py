"""A folder of written tables: the stages the jobs save and read back.

Writing a stage and reading it back is how the jobs cut lineage: downstream
plans start from files instead of re-running nine joins, and a lost executor
only costs the tasks of the current stage.  The folder is the shared one the
session names in ``spark.checkpoint.dir``, so every executor of a cluster sees it.

Nothing is written over: every write makes a new version of its table, and
readers take the newest complete one.  A DataFrame read from an older version
therefore stays valid, whatever jobs run later or in other applications.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

_SUBFOLDER = "hearth"
#: Spark's setting to delete the shuffle files of an execution at its end.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Table path -> (signature of the inputs it was written from, the version, its
# schema), for stages written by this process.
_WRITTEN: dict[str, tuple[tuple, str, StructType]] = {}
# Versions that this process wrote, by the folder that holds them, oldest first.
_VERSIONS: dict[str, list[str]] = {}


def forget_stages() -> None:
    """Forget which stages this process wrote, so the next jobs recompute them from their sources."""
    _WRITTEN.clear()


def file_system(spark: SparkSession, path: str):
    """Hadoop's view of ``path``: its path object and file system, for local folders and remote stores alike."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    hadoop_path, files = file_system(spark, path)
    return files.getFileStatus(hadoop_path).isFile()


def folder_signature(spark: SparkSession, folder: str) -> tuple:
    """Identify a folder of input tables: its path, and each table's name, change time, size and number of files."""
    path, files = file_system(spark, folder)
    tables = []
    for status in files.listStatus(path):
        held = files.getContentSummary(status.getPath())
        tables.append((status.getPath().getName(), status.getModificationTime(), held.getLength(), held.getFileCount()))
    return (path.toString(), tuple(sorted(tables)))


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    A local-mode session with neither gets a fresh scratch folder of its own;
    any other session must name a folder every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "the jobs write their stages there"
        )
    return root.rstrip("/")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a session's setting for what is written in this block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shuffles_dropped(spark: SparkSession):
    """What is written in this block leaves no shuffle files behind: its readers start from the written files."""
    return setting(spark, SHUFFLE_CLEANUP, "true")


def new_version(folder: str) -> str:
    """A path for a new version of what ``folder`` holds; names sort by time."""
    path = f"{folder}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _VERSIONS.setdefault(folder, []).append(path)
    return path


def children(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """What lies in ``folder`` under names that start with ``prefix``, sorted; nothing if there is no such folder."""
    path, files = file_system(spark, folder)
    if not files.exists(path):
        return []
    return sorted(s.getPath().toString() for s in files.listStatus(path) if s.getPath().getName().startswith(prefix))


def latest_version(spark: SparkSession, folder: str, last_part: str = "") -> str | None:
    """The newest complete version in ``folder``: one whose ``last_part``, which is written last, was finished."""
    for path in reversed(children(spark, folder, "version=")):
        done, files = file_system(spark, f"{path}/{last_part}/_SUCCESS" if last_part else f"{path}/_SUCCESS")
        if files.exists(done):
            return path
    return None


def drop_old_versions(spark: SparkSession) -> int:
    """Delete all but the newest of the versions that this process wrote, and return how many were deleted.

    Call it when no DataFrame of an earlier job is in use any more.
    """
    dropped = 0
    for versions in _VERSIONS.values():
        while len(versions) > 1:
            path, files = file_system(spark, versions.pop(0))
            dropped += bool(files.delete(path, True))
    return dropped


class TableStore:
    """Named Parquet tables under one root folder, each in versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_folder(cls, spark: SparkSession, folder: str) -> "TableStore":
        """The tables made from the inputs in ``folder``; those of other folders lie elsewhere."""
        place = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{shared_root(spark)}/{_SUBFOLDER}/{place}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, version: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(version).select(*schema.fieldNames())

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the new version of table ``name`` and return it as read back."""
        version = new_version(self.path(name))
        with shuffles_dropped(self.spark):
            df.write.parquet(version, compression="zstd")
        _WRITTEN.pop(self.path(name), None)
        return self._read(version, df.schema)

    def stage(self, name: str, signature: tuple, build: Callable[[], DataFrame]) -> DataFrame:
        """Table ``name`` built from inputs identified by ``signature``.

        When this process already wrote it from the same inputs that version
        is read back; otherwise ``build()`` is written as a new one.
        """
        path = self.path(name)
        seen = _WRITTEN.get(path)
        if seen is not None and seen[0] == signature:
            return self._read(seen[1], seen[2])
        df = build()
        out = self.write(df, name)
        _WRITTEN[path] = (signature, _VERSIONS[path][-1], df.schema)
        return out

    def write_part(self, df: DataFrame, name: str, part: str, partition_by: tuple[str, ...] = ()) -> None:
        """Write ``df`` as the new version of one ``part`` (``key=value``) of table ``name``; other parts stay."""
        df.write.partitionBy(*partition_by).parquet(new_version(f"{self.path(name)}/{part}"))

    def part_versions(self, name: str) -> list[str]:
        """The newest complete version of every part of table ``name``."""
        parts = children(self.spark, self.path(name))
        return [v for v in (latest_version(self.spark, part) for part in parts) if v]

    def read_parts(self, name: str, schema: StructType, folders: list[str] | None = None) -> DataFrame:
        """The newest version of every part of table ``name``, or only these ``folders`` of it.

        ``schema`` may name keys of the parts, such as ``run``.
        """
        folders = self.part_versions(name) if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*folders).select(*schema.fieldNames())

    def replace_run(self, df: DataFrame, name: str, run: str) -> DataFrame:
        """Replace what table ``name`` holds of ``run`` with ``df``, also when that is empty; other runs stay."""
        self.write_part(df, name, f"run={quote(run, safe='')}")
        return self.read_parts(name, StructType([*df.schema.fields, StructField("run", StringType())]))

    def read(self, name: str) -> DataFrame:
        version = latest_version(self.spark, self.path(name))
        if version is None:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return self.spark.read.parquet(version)

    def exists(self, name: str) -> bool:
        return latest_version(self.spark, self.path(name)) is not None
