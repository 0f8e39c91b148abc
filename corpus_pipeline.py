"""From raw documents to token ids: filter, drop near copies and repeated passages, mix sources, tokenize.

Each stage takes (spark, docs, folder) and returns a table of documents (the last one: of token ids).  Stages are
written to the session's shared folder and read again, so each starts from files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import bpe, mixing, quality, repeats, simhash
from hearth.llm.tables import concluded, read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, and boilerplate lines from the others."""
    return _counted(quality.apply_rules(spark, docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near copies, the document of smallest id stays."""
    classes = simhash.near_duplicates(spark, docs)
    return docs.join(classes.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in an earlier document; a text that has none keeps its white space too."""
    left = repeats.remove_repeats(spark, docs, carry=("text", "lang", "source", "n_chars"))
    return _counted(left.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix does: not at all, once or twice."""
    return mixing.apply_mix(spark, docs).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text, and decode it again for its digest."""
    return bpe.tokenize(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows a changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*COLUMNS)


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = concluded(spark, partial(stage, spark, docs, folder), name.replace(" ", "-"))
    return docs
