"""Quality rules: reject documents that are too short, repeat themselves, or are made of their host's boilerplate.

Lines that recur over many documents of a host (menus, notices, signatures) say nothing about a document.  Their
hashes are counted by host over the whole corpus; lines above the limit are removed, and a document that keeps too
little of its text is rejected.  Everything is a DataFrame expression: texts are read once, and only hashes of lines
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.expressions import BREAK, count_words, let, split_words
from hearth.llm.tables import read_table, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is boilerplate if more than this share of its host's documents carry it, and more than so many.
MAX_LINE_SHARE = 0.05
MAX_LINE_DOCUMENTS = 20
#: A document is depleted if it keeps less than this share of its words.
MIN_KEPT_SHARE = 0.3


def repeated_words(words: Column) -> Column:
    """How many words stand in a 3-word window that occurs twice or more in the array."""
    def covered(grams: Column) -> Column:
        places = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        twice = let(places, lambda s: F.filter(
            s, lambda x, j: F.coalesce(F.get(s, j - 1)["g"] == x["g"], F.lit(False)) | F.coalesce(F.get(s, j + 1)["g"] == x["g"], F.lit(False))))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    grams = let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))
    found = let(grams, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(0))
    return F.when(F.size(words) > 3, found).otherwise(0).cast("bigint")


def _lines(text: Column) -> Column:
    """Hash and number of words of each line, in order; upper case and runs of white space make no difference."""
    return F.transform(F.split(text, "\n"), lambda line: F.struct(
        F.xxhash64(F.trim(F.regexp_replace(F.lower(line), BREAK + "+", " "))).alias("hash"), count_words(line).alias("words")))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, source, the counts of each text, whether it fails the base rules, and its lines as hashes."""
    text = F.coalesce("text", F.lit(""))
    full = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counted = docs.select(
        "doc_id", "source",
        (F.char_length(text) - F.regexp_count(text, F.lit(BREAK))).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        let(split_words(text), lambda w: F.struct(F.size(w).cast("bigint").alias("n"), repeated_words(w).alias("again"))).alias("words"),
        _lines(text).alias("lines"),
    )
    n, again = F.col("words.n"), F.col("words.again")
    return counted.select(
        "doc_id", "source", n.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", again.alias("n_repeat_words"),
        ((n < MIN_WORDS) | (100 * again > MAX_REPEATED_PERCENT * n)).alias("base_failed"), "lines")


def boilerplate(measured: DataFrame) -> DataFrame:
    """The lines (source, hash) that too many documents of a host carry.

    Copies of a document are no sign of boilerplate, so documents that hold the same set of lines count once, among a
    line's carriers and in the size of the host.  Any
    other difference makes a document of its own, whatever else it shares with its host's pages.
    """
    lines = F.array_distinct(F.transform(F.filter("lines", lambda x: x["words"] > 0), lambda x: x["hash"]))
    contents = measured.select("source", F.array_sort(lines).alias("hashes")).withColumn("content", F.xxhash64("hashes"))
    held = contents.select("source", "content", F.explode("hashes").alias("hash"))
    carriers = held.groupBy("source", "hash").agg(F.count_distinct("content").alias("documents")).where(F.col("documents") > MAX_LINE_DOCUMENTS)
    hosts = contents.groupBy(F.col("source").alias("host")).agg(F.count_distinct("content").alias("size"))
    return carriers.join(hosts, F.col("source").eqNullSafe(F.col("host"))).where(
        F.col("documents") > MAX_LINE_SHARE * F.col("size")).select("source", "hash")


def judge(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The counts of :func:`measure`, ``removed`` (places of boilerplate lines, from 0; null if none) and ``kept``.

    A null text counts as empty and fails; a null source is a host of its own.  Repeated rows are judged alike.
    """
    measured = written(spark, measure(docs), "measured-documents")
    common = boilerplate(measured).select(F.col("source").alias("host"), F.col("hash").alias("common"))
    lines = measured.select("doc_id", "source", F.posexplode("lines").alias("place", "line")).where("line.words > 0")
    removed = lines.join(common, (F.col("line.hash") == F.col("common")) & F.col("source").eqNullSafe(F.col("host"))).groupBy(
        F.col("doc_id").alias("_of")).agg(F.collect_set("place").alias("removed"))
    lost = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, i: total + F.get("lines", i)["words"])
    left = F.col("n_words") - F.coalesce(lost, F.lit(0))
    return measured.join(removed, F.col("doc_id") == F.col("_of"), "left").withColumn(
        "kept", ~F.col("base_failed") & (left >= MIN_KEPT_SHARE * F.col("n_words"))).drop("_of", "lines")


def apply_rules(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns, and with boilerplate lines taken out of ``text``."""
    verdicts = judge(spark, docs).where("kept").select(F.col("doc_id").alias("_of"), F.col("removed").alias("_removed")).dropDuplicates(["_of"])
    rest = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed")), lambda i: F.get(lines, i)), "\n"))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(rest)
    return docs.join(verdicts, F.col("doc_id") == F.col("_of")).withColumn("text", text).select(*docs.columns)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts, whether the base rules fail it, and whether it is kept."""
    return judge(spark, read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
