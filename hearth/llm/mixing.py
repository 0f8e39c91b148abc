"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a seeded random order, and once more behind that for a second helping.  A
document's virtual finish time is the words its source has queued up to it, divided by the source's target.  Taking
documents by finish time serves all sources in proportion to their targets at every moment; the mix ends when its
total budget is spent.

Running sums over a whole source or the whole corpus never form one window.  Rows are cut into ranges of their order,
each range is summed on its own, and starts from the total of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.expressions import count_words
from hearth.llm.tables import read_table, written

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
HELPINGS = 2
SEED = 7
#: Queued documents in one range, about.
RANGE_ROWS = 5_000


def targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """source, source_size and target, one row for each source.

    Sources in code point order, null last, take the weights in turn.  A target stops at ``HELPINGS`` times its
    source's size; what that leaves over is shared out again by weight until no target is above its stop.  That ends
    at ``min(stop, level * weight)`` for one common level, found here from the sources ordered by stop / weight.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    share = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    stops = sizes.withColumn("weight", share).withColumn("stop", HELPINGS * F.col("source_size"))
    ordered = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, all_rows = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = (budget * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("stop").over(before), F.lit(0))) / F.sum("weight").over(after)
    # The level if only the sources before this one stop; the first that holds for its own source is the common one.
    levels = stops.withColumn("level", level)
    holds = F.when(F.col("level") * F.col("weight") <= F.col("stop"), F.col("level"))
    return levels.withColumn("common", F.max(holds).over(all_rows)).select(
        "source", "source_size", F.least(F.col("stop").cast("double"), F.coalesce(F.col("common") * F.col("weight"), F.col("stop").cast("double"))).alias("target"))


def queue(docs: DataFrame, ranges: int) -> DataFrame:
    """Each document ``HELPINGS`` times, with ``queued``: the words its source has queued up to and with it."""
    helpings = docs.withColumn("helping", F.explode(F.array(*map(F.lit, range(HELPINGS)))))
    turn = F.xxhash64(F.lit(SEED), "helping", "doc_id")
    part = F.shiftright(F.shiftrightunsigned(turn, 32) * F.lit(ranges).cast("bigint"), 32)
    helpings = helpings.withColumn("turn", F.shiftrightunsigned(turn, 1)).withColumn("part", part)
    before = Window.partitionBy("source").orderBy("helping", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = helpings.groupBy("source", "helping", "part").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("_source"), F.col("helping").alias("_helping"), F.col("part").alias("_part"),
        F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "helping", "part").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    own = (F.col("helping") == F.col("_helping")) & (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source"))
    return helpings.withColumn("own", F.sum("size").over(within)).join(starts, own).withColumn(
        "queued", F.col("start") + F.col("own")).select(*docs.columns, "helping", "queued")


def mix(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, size (words), source_size, target, ``copies`` (0 to ``HELPINGS``) and taken (words the mix takes).

    The same input always gives the same mix.  A null text has size 0; null sources form one source; rows that share
    a doc_id are taken together.  An empty table gives an empty mix.
    """
    sized = written(spark, docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "document-sizes")
    goals = targets(sized).withColumnRenamed("source", "_source")
    ranges = 1 + sized.count() // RANGE_ROWS
    queued = queue(sized, ranges).join(goals, F.col("source").eqNullSafe(F.col("_source")))
    finish = F.when(F.col("target") > 0, F.col("queued") / F.col("target")).otherwise(0.0)
    lined = queued.withColumn("finish", finish).withColumn("part", F.floor(HELPINGS * ranges * F.col("finish") / (1 + F.col("finish"))))
    lined = written(spark, lined.select("doc_id", "source", "size", "source_size", "target", "helping", "finish", "part"), "queued-documents")
    # The range of finish times in which the budget runs out is the only one that has to be put in order.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lined.groupBy("part").agg(F.sum("size").alias("words")).withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    total = sized.agg(F.sum("size")).first()[0] or 0
    last = parts.where(F.col("start") + F.col("words") > BUDGET * total).orderBy("part").first()
    part, start = (last["part"], last["start"]) if last else (None, 0)
    in_order = Window.partitionBy("part").orderBy("finish", F.col("source").asc_nulls_last(), "helping", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    taken = lined.where(F.lit(part is None) | (F.col("part") < part)).withColumn("in", F.lit(1)).unionByName(
        lined.where(F.col("part") == part).withColumn("in", (F.sum("size").over(in_order) + start <= BUDGET * total).cast("int"))).unionByName(
        lined.where(F.col("part") > part).withColumn("in", F.lit(0)))
    return taken.groupBy("doc_id", "size", "source_size", "target").agg(
        F.sum("in").alias("copies"), F.sum(F.col("in") * F.col("size")).alias("taken"))


def apply_mix(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents of the mix with their own columns, each as often as it is taken."""
    copies = mix(spark, docs).where("copies > 0").groupBy(F.col("doc_id").alias("_of")).agg(F.max("copies").alias("_copies"))
    return docs.join(copies, F.col("doc_id") == F.col("_of")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes of it."""
    return mix(spark, read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")
