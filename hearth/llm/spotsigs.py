"""SpotSigs document fingerprints: short chains of content words that follow common words.

Common words stand all over natural prose but hardly in menus and lists, so the chains mark the places that make up
a text's own content.  Where no common word is near, as in lists, tables, code and other languages, every word starts
a chain, so no part of a text goes unseen.  The set of a text's chains is its fingerprint, and the overlap of two sets is
their likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.expressions import let
from hearth.llm.set_join import likeness, similar_classes
from hearth.llm.tables import concluded, read_table, written
from hearth.operators.joins import left_lookup

#: Common words of English, German, French and Spanish that a chain may follow.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das dem den der die ein eine ist mit und von zu "
    "au de des du en est et la le les pour que un une "
    "con del el es las los para por se su una y"
).split()
CHAIN = 2
#: A content word with no common word among so many words before it starts a chain too.
STRETCH = 5
#: Overlap of signature sets from which two documents are near duplicates.
SIMILARITY = 0.8
#: Documents that one range of ids holds, about.
RANGE_DOCUMENTS = 10_000

#: Scripts written without spaces (Thai to Khmer, kana, Han): each of their characters begins a word.
_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}]"
_SEPARATORS = rf"[\x00-\x2F\x3A-\x60\x7B-\x7F]+|(?={_UNSPACED})"


def signatures(text: Column) -> Column:
    """The sorted set of hashes of a text's chains.

    Each depends only on the words around it, so an edit changes the chains at its own place and no others.  A text of
    common words alone is one chain, so only a text without words has an empty set.
    """
    def chains(words: Column, common: Column) -> Column:
        def starts(at: Column) -> Column:
            near = F.greatest(*(F.get(common, at - k) for k in range(1, STRETCH + 1)))
            return F.coalesce(F.get(common, at - 1) | ~near, F.lit(True))

        content = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda x: ~F.get(common, x["at"]))
        marks = let(content, lambda c: F.transform(c, lambda x, i: F.when(
            starts(x["at"]), F.xxhash64(x["word"], *(F.get(c, i + k)["word"] for k in range(1, CHAIN))))))
        return let(F.array_distinct(F.array_compact(marks)), lambda m: F.when(
            (F.size(m) == 0) & (F.size(words) > 0), F.array(F.xxhash64(F.array_join(words, " ")))).otherwise(F.sort_array(m)))

    return let(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS), ""), lambda words: let(
        F.transform(words, lambda w: w.isin(ANCHORS)), lambda common: chains(words, common)))


def _identity() -> list[Column]:
    """128 bits that tell signature sets apart."""
    return [F.xxhash64("marks").alias("set_a"), F.xxhash64(F.lit(1), "marks").alias("set_b")]


def set_classes(spark: SparkSession, prints: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The identity of each signature set with component_id, the smallest doc_id reachable over similar sets.

    ``prints`` holds doc_id and ``marks``, a signature set; rows without doc_id are left out.  Documents of one set
    count as one while sets are compared; those without words have the empty set and form a class.
    """
    sets = prints.where("doc_id IS NOT NULL").select("doc_id", "marks", *_identity()).groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("set_id"), F.first("marks").alias("items"))
    sets = written(spark, sets, "signature-sets")
    return similar_classes(spark, sets, threshold).join(sets.select("set_id", "set_a", "set_b"), "set_id").select(
        "set_a", "set_b", F.col("class_id").alias("component_id"))


def with_classes(prints: DataFrame, classes: DataFrame) -> DataFrame:
    """Add to each row with ``marks`` the component_id of its set."""
    return left_lookup(prints.select("*", *_identity()), classes, ["set_a", "set_b"]).drop("set_a", "set_b")


def near_duplicates(spark: SparkSession, prints: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """doc_id and component_id of every document with a doc_id; see :func:`set_classes`."""
    prints = prints.where("doc_id IS NOT NULL").select("doc_id", "marks")
    return with_classes(prints, set_classes(spark, prints, threshold)).select("doc_id", "component_id")


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``marks``, and the text and marks of the document of next larger doc_id (of the first one, after the last).

    Documents are dealt out by ranges of doc_id.  The first one of each range also visits the range before, so no
    range needs another's rows.  Only texts move; signatures are made where they arrive.
    """
    ids = docs.select("doc_id").where("doc_id IS NOT NULL")
    ranges = 1 + ids.count() // RANGE_DOCUMENTS
    heads = ids.repartitionByRange(ranges, "doc_id").groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("head"))
    heads = sorted(row["head"] for row in heads.collect()) or [0]
    # A few bytes for each range, as one text: the plan stays small however many there are.
    bounds, bits = F.split(F.lit(",".join(map(str, heads))), ",").cast("array<bigint>"), range(len(heads).bit_length() - 1, -1, -1)

    def step(at: Column, bit: Column) -> Column:  # binary search for the last head that is not above doc_id
        ahead = (at + bit).cast("int")
        return F.when(F.get(bounds, ahead) <= F.col("doc_id"), ahead).otherwise(at)

    home = F.aggregate(F.array(*(F.lit(1 << b) for b in bits)), F.lit(0), step)
    visits = F.when(F.get(bounds, F.col("_home")) == F.col("doc_id"), F.array(
        F.struct(F.col("_home").alias("range"), F.lit(0).alias("guest")),
        F.struct(F.when(F.col("_home") > 0, F.col("_home") - 1).otherwise(len(heads) - 1).alias("range"), F.lit(1).alias("guest")),
    )).otherwise(F.array(F.struct(F.col("_home").alias("range"), F.lit(0).alias("guest"))))
    order = Window.partitionBy("_range").orderBy("_guest", "doc_id")  # columns, not fields: each window on a field shuffles anew
    dealt = docs.withColumn("_home", home).withColumn("_visit", F.explode(visits)).withColumns({"_range": F.col("_visit.range"), "_guest": F.col("_visit.guest")})
    dealt = dealt.drop("_home", "_visit").withColumn("next_text", F.lead("text").over(order))
    signed = dealt.withColumn("marks", signatures(F.col("text"))).withColumn("next_marks", F.lead("marks").over(order))
    return signed.where("_guest = 0").drop("_range", "_guest")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the same text with its second half taken from the next document, and compare.

    Returns doc_id, n_chars, edited_sha256, both fingerprints, the likeness of the text to the edited one and to the
    next document, and the text's signature set as ``marks``.  A null text counts as empty; rows without doc_id are left
    out.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    pairs = with_next(docs).select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "marks", "next_marks")
    pairs = pairs.select("doc_id", "n_chars", F.sha2(F.col("edited"), 256).alias("edited_sha256"), "marks", "next_marks", signatures(F.col("edited")).alias("edited_marks"))
    return pairs.select(
        "doc_id", "n_chars", "edited_sha256", F.array_join("marks", " ").alias("fingerprint"), F.array_join("edited_marks", " ").alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"), likeness(F.col("marks"), F.col("next_marks")).alias("near_next"), "marks")


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, how they hold up when half of the text changes, and the classes of near duplicates."""
    docs = read_table(spark, folder, "documents")
    classes = concluded(spark, lambda: set_classes(spark, docs.select("doc_id", signatures(F.col("text")).alias("marks"))), "signature-classes")
    return with_classes(fingerprint_edits(docs), classes).drop("marks")
