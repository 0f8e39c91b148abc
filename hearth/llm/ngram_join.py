"""Documents linked by the Jaccard overlap of their word n-grams, found by prefix filtering.

N-grams have one fixed order, rare ones first.  Two sets that overlap enough share one of the few first n-grams of both,
so only those are joined on.  A pair met there is dropped unless lengths, the places where it met and the numbers of
n-grams in ranges of hashes leave room for the overlap; what remains is verified once, on the full sets.

Classes are wanted, not pairs.  In rounds, sets are first compared with a few of the sets they meet, and those known to
belong together are not compared again, so a large group of near copies costs a few comparisons for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.components import components
from hearth.llm.tables import read_table, written
from hearth.llm.words import find_words, mix, rolling, slices
from hearth.operators.joins import bounded_broadcast

NGRAM_WORDS = 3
#: Overlap, in percent of the union, from which documents link.
PERCENT = 90
#: The n-grams whose uses are counted are this many times as many as a prefix needs: a fixed share of all, picked by hash.
COUNTED_PREFIXES = 3
#: The counted n-grams of a set, and the others, are each told by how many fall into so many ranges of hashes.
PARTS = 16
#: Words of 64 bits that tell for so many ranges of hashes whether a set has an odd number of n-grams there.
ODD_WORDS = 8
#: Sets that the others of a file are compared with in one round.
HUBS = 8
#: All pairs left are compared once they are so few for each filed n-gram, or once a round links fewer than this share of
#: the pairs that it compares.  Both affect the speed, not the classes.
FEW_PAIRS = 0.1
FEW_LINKS = 0.05

_SETS = "doc_id bigint, size bigint, counted int, mark_a bigint, mark_b bigint, odd array<bigint>, parts array<int>, items array<bigint>"


def ngram_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ascending, and the offset of each text's first.

    A-Z count as lower case; a text of fewer words has all of them as its only n-gram, one without words has none.
    """
    words = find_words(texts)
    words.data = words.data + 32 * ((words.data >= 65) & (words.data <= 90)).astype(np.uint8)
    held = np.diff(words.rows)
    windows = np.where(held > 0, np.maximum(held - words_each + 1, 1), 0)
    row = np.repeat(np.arange(held.size), windows)
    first = words.rows[row] + np.arange(row.size) - np.repeat(np.cumsum(windows) - windows, windows)
    found = rolling(words.hashes(), first, np.minimum(first + words_each, words.rows[row + 1]))
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(row.size, dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.searchsorted(row[new], np.arange(held.size + 1))


def _filed(words_each: int, percent: int):
    """For each document: size, identity (128 bits), odd ranges and parts of its set, and its counted n-grams (or as many more as a prefix needs)."""
    share = min(1.0, COUNTED_PREFIXES * (100 - percent) / 100)
    bound = np.uint64(int(share * (2**64 - 2**12)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            items, offsets = ngram_sets(batch.column("text"), words_each)
            size = np.diff(offsets)
            row = np.repeat(np.arange(size.size), size)
            later = items > bound
            counted = size - np.bincount(row[later], minlength=size.size)
            part = (2 * row + later) * PARTS + (items % np.uint64(PARTS)).astype(np.int64)
            parts = np.bincount(part, minlength=2 * PARTS * size.size)
            marks = []
            for seed in (1, 2):
                with np.errstate(over="ignore"):
                    total = np.r_[np.uint64(0), np.cumsum(mix(items + np.uint64(seed)))]
                    marks.append((total[offsets[1:]] - total[offsets[:-1]]).view(np.int64))
            odd, place = np.zeros(size.size * ODD_WORDS, dtype=np.uint64), mix(items)
            np.bitwise_xor.at(odd, row * ODD_WORDS + (place >> np.uint64(6)).astype(np.int64) % ODD_WORDS, np.uint64(1) << (place & np.uint64(63)))
            kept = np.maximum(counted, np.minimum(size, size - -(-percent * size // 100) + 1))
            inside = np.arange(items.size) - offsets[row] < kept[row]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(size), pa.array(counted.astype(np.int32)), *map(pa.array, marks),
                pa.ListArray.from_arrays(pa.array(np.arange(size.size + 1, dtype=np.int32) * ODD_WORDS), pa.array(odd.view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.arange(size.size + 1, dtype=np.int32) * 2 * PARTS), pa.array(parts.astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(kept)].astype(np.int32)), pa.array(items[inside].view(np.int64))),
            ], names=["doc_id", "size", "counted", "mark_a", "mark_b", "odd", "parts", "items"])
        pa.default_memory_pool().release_unused()  # this process waits for its next task beside Spark's own

    return run


def _full_sets(words_each: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            items, offsets = ngram_sets(batch.column("text"), words_each)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(items.view(np.int64)))], names=["set_id", "items"])
        pa.default_memory_pool().release_unused()

    return run


def file_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """item and ``member`` (set_id, size, counted, place), for each n-gram in a set's prefix that another set holds too.

    ``place`` is that of the n-gram in its set, from 0: counted n-grams by number of sets that hold them, then the others.
    """
    # Half of all rows that this job moves are these, so they carry the n-gram and its set, and a place only if it is late.
    items = sets.select("set_id", "counted", F.posexplode("items").alias("i", "item")).select(
        "set_id", "item", F.when(F.col("i") >= F.col("counted"), F.col("i")).alias("late"))
    uses = written(sets.sparkSession, items.groupBy("item").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1"), "ngram-uses")
    entry = F.struct(F.col("late").isNotNull().alias("is_late"), F.coalesce("late", "uses").alias("by"), "item")
    shared = items.join(uses, "item").groupBy("set_id").agg(F.sort_array(F.collect_list(entry)).alias("shared"), F.count_if(F.col("late").isNull()).alias("known"))
    placed = F.transform("shared", lambda x, j: F.struct(x["item"].alias("item"), F.when(x["is_late"], x["by"]).otherwise(F.col("counted") - F.col("known") + j).alias("place")))
    prefix = F.filter(placed, lambda x: x["place"] <= F.col("size") - F.ceil(F.col("size") * percent / 100))
    return shared.join(sets.select("set_id", "size", "counted"), "set_id").select("set_id", "size", "counted", F.explode(prefix).alias("x")).select(
        "x.item", F.struct("set_id", "size", "counted", "x.place").alias("member"))


def may_link(a: Column, b: Column, percent: int) -> Column:
    """Whether two members of a file can overlap enough if this is the first n-gram that they share: length and position."""
    a_first = (a["size"] < b["size"]) | ((a["size"] == b["size"]) & (a["set_id"] < b["set_id"]))
    low, high, place = F.least(a["size"], b["size"]), F.greatest(a["size"], b["size"]), F.when(a_first, a["place"]).otherwise(b["place"])
    counted = F.greatest(F.lit(0), F.least(a["counted"] - a["place"], b["counted"] - b["place"]))
    others = F.least(a["size"] - a["counted"], b["size"] - b["counted"])
    position = (place <= low - F.ceil(low * (2 * percent) / (100 + percent))) & ((100 + percent) * (counted + others) >= percent * (low + high))
    return (100 * low >= percent * high) & position


def few_differ(a: Column, b: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets can overlap enough by their odd ranges: where only one is odd, some n-gram is in one set alone."""
    apart = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(ODD_WORDS)), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * sizes


def _suffix_filter(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose n-grams fall into the ranges of hashes alike enough: no range can share more than its smaller count."""
    a, b = (sets.select(F.col("set_id").alias(x), F.col("size").alias(f"{x}_size"), F.col("parts").alias(f"{x}_parts")) for x in "ab")
    both = F.aggregate(F.zip_with("a_parts", "b_parts", lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)
    return pairs.join(a, "a").join(b, "b").where((100 + percent) * both >= percent * (F.col("a_size") + F.col("b_size"))).select("a", "b")


def _links(docs: DataFrame, pairs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Of distinct pairs (a, b), those whose full sets overlap enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = written(docs.sparkSession, docs.join(bounded_broadcast(wanted), "doc_id", "left_semi").mapInArrow(_full_sets(words_each), "set_id bigint, items array<bigint>"), "ngram-sets")
    a, b = (sets.select(F.col("set_id").alias(x), F.col("items").alias(f"{x}_items")) for x in "ab")
    both, total = F.size(F.array_intersect("a_items", "b_items")), F.size("a_items") + F.size("b_items")
    return pairs.join(a, "a").join(b, "b").where((100 + percent) * both >= percent * total).select("a", "b")


def _hub_pairs(met: DataFrame, turn: int) -> DataFrame:
    """Each set with the hubs of other classes that it meets most often.

    The hubs of a file are those of its members that come first in some random orders of all sets, so the members of a
    group of near copies mostly meet the same ones.
    """
    luck = [F.min(F.struct(F.xxhash64("member.set_id", F.lit(turn * HUBS + i)), F.col("member.set_id").alias("set_id"), "root")) for i in range(HUBS)]
    hubs = met.groupBy("item").agg(F.array_distinct(F.array(*(F.struct(x["set_id"].alias("set_id"), x["root"].alias("root")) for x in luck))).alias("hubs"))
    pairs = met.join(hubs, "item").select(F.col("member.set_id").alias("a"), "root", F.explode("hubs").alias("hub")).where("root <> hub.root")
    often = pairs.groupBy("a", F.col("hub.set_id").alias("b")).agg(F.count(F.lit(1)).alias("n")).groupBy("a").agg(F.sort_array(F.collect_list(F.struct("n", "b")), asc=False).alias("hubs"))
    return often.select("a", F.explode(F.slice("hubs", 1, HUBS)["b"]).alias("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _all_pairs(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every pair of sets of different classes that the files leave possible; one of the two is outside the file's largest class."""
    met = met.join(sets.select("set_id", "odd"), F.col("member.set_id") == F.col("set_id"))
    a, b = (met.select("item", F.col("member").alias(x), F.col("odd").alias(f"{x}_odd"), F.col("root").alias(f"{x}_root"), (F.col("root") == F.col("largest")).alias(f"{x}_largest")) for x in "ab")
    once = F.col("b_largest") | (F.col("a.set_id") < F.col("b.set_id"))
    few = few_differ(F.col("a_odd"), F.col("b_odd"), F.col("a.size") + F.col("b.size"), percent)
    pairs = a.where("NOT a_largest").join(b, "item").where((F.col("a_root") != F.col("b_root")) & once & may_link(F.col("a"), F.col("b"), percent) & few)
    return pairs.select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct()


def linked_sets(spark: SparkSession, docs: DataFrame, sets: DataFrame, filed: DataFrame, words_each: int, percent: int) -> DataFrame | None:
    """``node`` and ``root`` for every set that is linked, over others too, with one of smaller id, as ``components`` returns them."""
    roots, stuck = None, False
    for turn in count():
        known = filed.join(roots.select(F.col("node").alias("_node"), "root"), F.col("member.set_id") == F.col("_node"), "left") if roots else filed.withColumn("root", F.lit(None))
        known = known.select("item", "member", F.coalesce("root", "member.set_id").alias("root"))
        classes = known.groupBy("item", "root").agg(F.count(F.lit(1)).alias("n"))
        files = classes.groupBy("item").agg(F.max(F.struct("n", "root"))["root"].alias("largest"), (F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))).alias("apart")).where("apart > 0")
        files = written(spark, files, "open-ngrams")
        apart = files.agg(F.sum("apart")).first()[0]
        if not apart:
            return roots
        met = written(spark, known.join(files.select("item", "largest"), "item"), "shared-ngrams")
        last = stuck or apart <= FEW_PAIRS * met.count()
        pairs = written(spark, _suffix_filter(_all_pairs(met, sets, percent) if last else _hub_pairs(met, turn), sets, percent), "ngram-pairs")
        links = written(spark, _links(docs, pairs, words_each, percent), "ngram-links")
        stuck = links.count() < FEW_LINKS * pairs.count() or pairs.isEmpty()
        roots = components(spark, links.union(roots.select("node", "root")) if roots else links)
        if last:
            return roots


def similar_documents(spark: SparkSession, docs: DataFrame, words_each: int = NGRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles (distinct n-grams) and component_id, the smallest doc_id reachable over links.

    Two documents link if their n-gram sets overlap by ``percent`` of their union or more; documents without words link
    with none.  ``docs`` has a unique doc_id (rows without one are left out) and text.  Documents of one set count as one
    while sets are compared.  N-grams are compared by 64-bit hashes.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    marked = written(spark, docs.mapInArrow(_filed(words_each, percent), _SETS), "ngram-prefixes")
    marks = ["mark_a", "mark_b", "size"]
    sets = written(spark, marked.where("size > 0").groupBy(*marks).agg(
        F.min("doc_id").alias("set_id"), *(F.first(c).alias(c) for c in ("counted", "odd", "parts", "items"))), "distinct-ngram-sets")
    roots = linked_sets(spark, docs, sets, written(spark, file_prefixes(sets, percent), "filed-ngrams"), words_each, percent)
    classes = sets.select(*marks, "set_id")
    if roots:
        classes = classes.join(roots, F.col("set_id") == F.col("node"), "left").select(*marks, F.coalesce("root", "set_id").alias("set_id"))
    return marked.select("doc_id", *marks).join(classes, marks, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("set_id", "doc_id").alias("component_id"))


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its n-gram set and the class of similar documents it belongs to."""
    return similar_documents(spark, read_table(spark, folder, "documents"))
