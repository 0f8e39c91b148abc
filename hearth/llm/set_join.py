"""Classes of similar sets: a self-join by Jaccard overlap that never writes out all pairs of a group.

Sets are filed by their length and by their rarest items.  Two sets can only be similar if their lengths are close and
they share one of those items, so only sets filed together are compared, and most pairs are pruned unseen.  Classes are
wanted, not pairs: what is known to be in one class is not compared again, so a large group of near copies costs a few
comparisons for each copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.components import components
from hearth.llm.tables import written

#: Comparisons left for each filed set, at most, before all of them are made.  It affects the speed, not the classes.
FEW_PAIRS = 4

_SLACK = 1e-9  # for rounding at the bounds of lengths; it only adds candidates
#: Parts of the items that are ranked one after another, so that only one part's shuffle files take up disk.
ITEM_PARTS = 2
#: Bits of an item that stay in its key, below eight bits for how often it is used.
_KEY_BITS = 55


def likeness(a: Column, b: Column) -> Column:
    """Jaccard overlap of two arrays of distinct items; two empty ones are alike."""
    both = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - both
    return F.when(total == 0, 1.0).otherwise(both / total)


def _ranked_items(sets: DataFrame, part: int) -> DataFrame:
    """set_id and the keys of its items in this part of all items; an item of one set leads to no other and is left out."""
    items = sets.select("set_id", F.explode("items").alias("item")).where(F.pmod(F.xxhash64("item"), F.lit(ITEM_PARTS)) == part)
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    ranks = written(sets.sparkSession, counts.select("item", F.floor(4 * F.log2("uses")).cast("smallint").alias("rank")), "item-ranks")
    key = F.shiftleft(F.col("rank").cast("bigint"), _KEY_BITS).bitwiseOR(F.col("item").bitwiseAND(F.lit((1 << _KEY_BITS) - 1)))
    return items.join(ranks, "item").groupBy("set_id").agg(F.collect_list(key).alias("keys"))


def file_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """set_id, size, file, the item's place in the set, and the first length visited: similar sets share at least one file.

    A set of n items shares at least ``threshold * n`` of them with a similar one, so it can miss all but one of its
    ``n - threshold * n + 1`` rarest.  Lengths are cut into partitions whose bounds grow by ``1 / threshold``; a set
    visits its own and the next.

    Sets only need one common order of items, the rarest about first.  So an item travels as one number, its key: a rank
    by uses, then bits of the item.  Two items of one key share a file, which adds candidates and loses none.
    """
    ranked = [written(sets.sparkSession, _ranked_items(sets, part), "ranked-items") for part in range(ITEM_PARTS)]
    shared = reduce(DataFrame.union, ranked).groupBy("set_id").agg(F.sort_array(F.flatten(F.collect_list("keys"))).alias("shared"))
    shared = shared.join(sets.select("set_id", F.size("items").alias("size")), "set_id").withColumn("own", F.col("size") - F.size("shared"))
    kept = F.col("size") - F.ceil(F.col("size") * threshold - _SLACK) + 1
    length = F.log(F.col("size").cast("double")) / -F.log(F.lit(threshold))
    partitions = F.sequence(F.floor(length - _SLACK), F.floor(length + 1 + _SLACK))
    rare = F.slice("shared", F.lit(1), F.greatest(kept - F.col("own"), F.lit(0)).cast("int"))
    rare = shared.select("set_id", "size", "own", partitions.alias("lengths"), F.posexplode(rare).alias("after", "item")).withColumn("place", F.col("own") + F.col("after"))
    visits = rare.select("set_id", "size", "place", "item", F.get("lengths", F.lit(0)).alias("home"), F.explode("lengths").alias("length"))
    return visits.select("set_id", "size", "place", "home", F.struct("item", "length").alias("file"))


def _open_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of different classes that may be similar, from the files that both are in.

    Of the files of one item, the pair meets in the first only.  The first item that two sets share has all other
    shared ones behind it, so a pair is pruned if too few items are left from there on.
    """
    a, b = (members.select("file", *(F.col(c).alias(f"{x}_{c}") for c in ("set_id", "root", "size", "place", "home")), (F.col("root") == F.col("top.root")).alias(f"{x}_top")) for x in "ab")
    shared = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    enough = shared >= (F.col("a_size") + F.col("b_size")) * (threshold / (1 + threshold)) - _SLACK
    first = F.col("file.length") == F.greatest("a_home", "b_home")
    once = F.col("b_top") | (F.col("a_set_id") < F.col("b_set_id"))
    return a.where("NOT a_top").join(b, "file").where((F.col("a_root") != F.col("b_root")) & first & enough & once).select(
        F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b"))


def _links(sets: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar."""
    a, b = (sets.select(F.col("set_id").alias(x), F.col("items").alias(f"{x}_items")) for x in "ab")
    return pairs.distinct().join(a, "a").join(b, "b").where(likeness(F.col("a_items"), F.col("b_items")) >= threshold).select("a", "b")


def similar_classes(spark: SparkSession, sets: DataFrame, threshold: float) -> DataFrame:
    """set_id and class_id, the smallest set_id reachable over links of similar sets.

    ``sets`` has a unique set_id and distinct ``items``, no two sets equal; it is read several times, so it should be a
    written table.  In each round the sets of a file are compared with one member of the file's largest class.  When few
    pairs of different classes are left in the files, or rounds stop helping, all of these pairs are compared.
    """
    filed = written(spark, file_sets(sets, threshold), "filed-sets")
    roots, before, turn = None, None, 0
    while True:
        root = F.coalesce("root", "set_id") if roots else F.col("set_id")
        known = filed.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left") if roots else filed
        known = known.withColumn("root", root)
        classes = known.groupBy("file", "root").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("set_id", F.lit(turn)), "set_id"))["set_id"].alias("pivot"))
        files = classes.groupBy("file").agg(F.max(F.struct("n", "root", "pivot")).alias("top"), F.sum("n").alias("members"), F.count(F.lit(1)).alias("classes"))
        open_files = files.where("classes > 1").select("file", "top", "members")
        members = written(spark, known.join(open_files, "file"), "open-files")
        others = members.where("root <> top.root")
        left, size = others.agg(F.sum("members"), F.count(F.lit(1))).first()
        if not size:
            break
        last = left <= FEW_PAIRS * size or (before is not None and 2 * left > before)
        if last:
            pairs = _open_pairs(members, threshold)
        else:
            pairs = others.select(F.col("set_id").alias("a"), F.col("top.pivot").alias("b"))
        links = _links(sets, pairs, threshold)
        roots = components(spark, links.union(roots.select("node", "root")) if roots else links)
        if last:
            break
        before, turn = left, turn + 1
    if roots is None:
        return sets.select("set_id", F.col("set_id").alias("class_id"))
    return sets.join(roots, sets.set_id == roots.node, "left").select("set_id", F.coalesce("root", "set_id").alias("class_id"))
