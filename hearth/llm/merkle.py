"""A Merkle manifest of a dataset: one root digest for all rows, and for each row a short proof that it belongs.

Leaves of each part of the data, in order, are hashed in pairs until one digest is left, and the parts' digests likewise
give the root.  What is stored are records from a digest to its children.  A record spans several binary levels, so a
tree over billions of leaves is a few tables deep.  Proofs are found from the root down: requests for leaves follow the
digits of their ranks from record to record and gather the children not taken; requests of one record travel as one row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.expressions import let
from hearth.llm.tables import written
from hearth.operators.joins import left_lookup

#: Binary levels of one record, which has up to two to this power children.
RECORD_BITS = 8
#: Leaves of one range while they are numbered, about.
RANGE_LEAVES = 200_000

_ROW_BITS = 33  # monotonically_increasing_id keeps the number of the partition above these
_PATH = "array<struct<digest:string,left:boolean>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values that cannot run into each other: each is its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _pair_up(nodes: Column) -> Column:
    """The next level: digests of every two neighbours; a last one without neighbour is hashed alone."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")), lambda i: F.sha2(
        F.concat(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256))


def _levels(children: Column, steps: Column) -> Column:
    """The children of a record and the ``steps`` binary levels above them, the last one a single digest."""
    found = F.array(children).cast("array<array<string>>")
    return F.when(steps > 0, F.aggregate(F.sequence(F.lit(1), steps), found, lambda held, _: F.concat(
        held, F.array(_pair_up(F.element_at(held, -1)))).cast("array<array<string>>"))).otherwise(found)


def _siblings(levels: Column, place: Column) -> Column:
    """For one child of a record, from the lowest level up: its neighbour (null if there is none) and whether that stands left."""
    def step(level: Column) -> Column:
        own = F.floor(place / F.pow(F.lit(2), level)).cast("int")
        return F.struct(F.get(F.get(levels, level), own.bitwiseXOR(F.lit(1))).alias("digest"), (own % 2 == 1).alias("left"))

    return F.when(F.size(levels) > 1, F.transform(F.sequence(F.lit(0), F.size(levels) - 2), step)).otherwise(F.array().cast(_PATH)).cast(_PATH)


def _numbered(spark: SparkSession, leaves: DataFrame) -> DataFrame:
    """Add ``rank`` (from 0, by place, then digest) and ``total`` within each part, without sorting a part in one task."""
    ranges = 1 + leaves.count() // RANGE_LEAVES
    order = ["part", "place", "digest"]
    ranged = leaves.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("_range", F.spark_partition_id()).withColumn(
        "_at", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    ranged = written(spark, ranged, "manifest-leaves")
    held = ranged.groupBy("part", "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    part = Window.partitionBy("part")  # one row for each range
    before = F.coalesce(F.sum("_n").over(part.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = held.select("part", "_range", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(part).alias("total"))
    return left_lookup(ranged, offsets, ["part", "_range"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")


def _records(spark: SparkSession, leaves: DataFrame) -> list[DataFrame]:
    """Tables of records (part, rank, digest, children, steps), from those of leaves up to one record for each part."""
    most = leaves.agg(F.max("total")).first()[0] or 0
    nodes, tables = leaves.select("part", "rank", "total", "digest"), []
    while not tables or most > 1:
        bits = F.when(F.col("total") <= 1, 0).otherwise(F.length(F.bin(F.col("total") - 1)))
        grouped = nodes.groupBy("part", "total", F.shiftright("rank", RECORD_BITS).alias("rank")).agg(
            F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"))
        top = F.element_at(F.element_at(_levels(F.col("children"), F.col("steps")), -1), 1)
        records = grouped.withColumn("steps", F.least(bits, F.lit(RECORD_BITS))).withColumn("digest", top).withColumn(
            "total", F.ceil(F.col("total") / (1 << RECORD_BITS)))
        nodes = written(spark, records, "manifest-records")
        tables.append(nodes)
        most = -(-most // (1 << RECORD_BITS))
    return tables


@dataclass
class Manifest:
    """The numbered leaves, the records over the leaves of each part, and the records over the parts' digests."""

    leaves: DataFrame
    records: list[DataFrame]
    part_records: list[DataFrame]


def build_manifest(spark: SparkSession, leaves: DataFrame) -> Manifest:
    """Hash ``leaves`` up to one root.

    ``leaves`` has ``digest``, ``part`` (text; null is the first part), ``place`` (what orders a part) and any other
    columns, which are kept.  Repeated rows are leaves of their own.  A part of one leaf has that leaf as its digest.
    """
    part = F.coalesce(F.concat(F.lit("="), "part"), F.lit(""))  # null becomes a text that no other part has
    numbered = written(spark, _numbered(spark, written(spark, leaves.withColumn("part", part), "leaf-digests")), "numbered-leaves")
    records = _records(spark, numbered)
    parts = _numbered(spark, records[-1].select(F.lit("").alias("part"), F.col("part").alias("place"), "digest"))
    return Manifest(numbered, records, _records(spark, parts))


def _descend(requests: DataFrame, records: DataFrame) -> DataFrame:
    """From requests at records (digest, rank, path, ...) to requests at their children."""
    found = requests.join(records.dropDuplicates(["digest"]).select("digest", "children", "steps"), "digest")
    taken = let(_levels(F.col("children"), F.col("steps")), lambda levels: F.transform("children", lambda child, i: F.struct(
        child.alias("digest"), (F.shiftleft("rank", RECORD_BITS) + i).alias("rank"), F.concat(_siblings(levels, i), F.col("path")).alias("path"))))
    others = [c for c in requests.columns if c not in ("digest", "rank", "path")]
    return found.select(*others, F.explode(taken).alias("child")).select(*others, "child.*")


def prove(manifest: Manifest) -> DataFrame:
    """The leaves with ``subroot`` (their part's digest), ``root`` and ``path``.

    ``path`` holds, from the leaf up to the root, the neighbour's digest (null where there was none) and whether it
    stands left.
    """
    top = manifest.part_records[-1].select("digest", F.lit(0).cast("bigint").alias("rank"), F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    parts = reduce(_descend, reversed(manifest.part_records), top)
    at = parts.select("digest", F.lit(0).cast("bigint").alias("rank"), "path", "root", F.col("digest").alias("subroot"))
    at = at.join(manifest.records[-1].select("digest", "part").distinct(), "digest")
    at = reduce(_descend, reversed(manifest.records[1:]), at)

    kept = [c for c in manifest.leaves.columns if c not in ("part", "rank", "total")]
    requests = manifest.leaves.groupBy("part", F.shiftright("rank", RECORD_BITS).alias("rank")).agg(
        F.collect_list(F.struct((F.col("rank") % (1 << RECORD_BITS)).cast("int").alias("_at"), *kept)).alias("leaves"))
    last = manifest.records[0].dropDuplicates(["digest"]).select("digest", "children", "steps")
    answers = let(_levels(F.col("children"), F.col("steps")), lambda levels: F.transform("leaves", lambda leaf: F.struct(
        *(leaf[c].alias(c) for c in kept), F.concat(_siblings(levels, leaf["_at"]), F.col("path")).alias("path"))))
    return at.join(last, "digest").join(requests, ["part", "rank"]).select("subroot", "root", F.explode(answers).alias("leaf")).select("leaf.*", "subroot", "root")


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along a path."""
    return F.aggregate(path, digest, lambda own, step: F.sha2(F.when(step["left"], F.concat(F.coalesce(step["digest"], F.lit("")), own)).otherwise(
        F.concat(own, F.coalesce(step["digest"], F.lit("")))), 256))
