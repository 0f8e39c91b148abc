"""Names of places that join to nothing, with the panel's most similar spelling for each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.text import strip_state, trim_blanks
from hearth.sources.readers import load_sources

MIN_SIMILARITY = 0.3
# Source table -> its column of names, and the panel column that they should equal.
NAMED = {
    "crimes": ("county", "county"), "unemployment": ("county", "county"), "air_quality": ("metro", "metro"),
    "housing_wage": ("metro", "metro"), "property_tax": ("city", "city"),
}


def name_pieces(name: Column) -> Column:
    """The distinct runs of three characters of a name, whatever its case and white space; a shorter name is one piece."""
    plain = F.lower(F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), r"\s+", " "))
    return F.when(F.char_length(plain) < 3, F.array(plain)).otherwise(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(plain) - 2, F.lit(1))), lambda i: F.substring(plain, i, F.lit(3)))))


def _equal_spellings(asked: DataFrame, offered: DataFrame) -> DataFrame:
    """source, name and the smallest name with the same pieces, where there is one."""
    same = offered.groupBy("kind", F.array_sort("others").alias("all")).agg(F.min("suggestion").alias("suggestion"))
    return asked.withColumn("all", F.array_sort("pieces")).join(same, ["kind", "all"]).select("source", "name", "suggestion", F.lit(1.0).alias("similarity"))


def _rarest_pieces(asked: DataFrame, offered: DataFrame, min_similarity: float) -> DataFrame:
    """One row for each piece over which a name has to be looked up, rarest first.

    A name that is similar enough shares at least ``min_similarity`` of the pieces, so it also has one of those left
    when one piece less than that many, the most frequent ones, are set aside.
    """
    counts = offered.select("kind", F.explode_outer("others").alias("piece")).groupBy("kind", "piece").agg(F.count(F.lit(1)).alias("found"))
    placed = asked.select("source", "kind", "name", "pieces", F.explode_outer("pieces").alias("piece")).join(counts, ["kind", "piece"], "left")
    ranked = placed.groupBy("source", "kind", "name", "pieces").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("found", F.lit(0)).alias("found"), "piece"))).alias("ranked"))
    n = F.size("pieces")
    aside = F.greatest(F.ceil(n * min_similarity - 1e-6).cast("int"), F.lit(1)) - 1
    return ranked.select("source", "kind", "name", "pieces", F.explode_outer(F.slice("ranked.piece", F.lit(1), F.greatest(n - aside, F.lit(0)))).alias("piece"))


def suggest_names(unknown: DataFrame, known: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Add to each row of ``unknown`` (source, kind, name) the most similar name of its kind in ``known`` (kind, name).

    Similarity is the share of pieces in common.  Names with the same pieces meet by equality, the others only over
    a piece that both have; ties go to the smallest name.  Below ``min_similarity`` there is no suggestion.
    """
    # Pieces are unfolded with explode_outer: Spark would check those of a plain explode on every row before it is made distinct.
    asked = unknown.withColumn("pieces", name_pieces(F.col("name")))
    offered = known.select("kind", F.col("name").alias("suggestion"), name_pieces(F.col("name")).alias("others"))
    equal = _equal_spellings(asked, offered).where(F.col("similarity") >= min_similarity)
    rest = asked.join(equal, ["source", "name"], "left_anti")
    pairs = _rarest_pieces(rest, offered, min_similarity).join(
        offered.select("kind", "suggestion", "others", F.explode_outer("others").alias("piece")), ["kind", "piece"])
    both = F.size(F.array_intersect("pieces", "others"))
    scored = pairs.withColumn("similarity", both / (F.size("pieces") + F.size("others") - both)).where(F.col("similarity") >= min_similarity)
    top = scored.groupBy("source", "name").agg(
        F.min(F.struct((-F.col("similarity")).alias("rank"), "suggestion", "similarity")).alias("best")).select("source", "name", "best.suggestion", "best.similarity")
    return unknown.select("source", "name").join(equal.unionByName(top), ["source", "name"], "left").select("source", "name", "suggestion", "similarity")


def place_name_repairs(spark: SparkSession, folder: str, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Every county, city or metro name of a source that equals no panel name, with the panel's spelling it most resembles."""
    src = load_sources(spark, folder, ("home_values", *NAMED))
    panel = {"county": trim_blanks(F.col("county")), "metro": strip_state(F.col("metro")), "city": F.col("city")}
    known = reduce(DataFrame.unionByName, [src["home_values"].select(F.lit(kind).alias("kind"), c.alias("name")).distinct() for kind, c in panel.items()])
    named = [
        src[source].select(F.lit(source).alias("source"), F.lit(kind).alias("kind"), (trim_blanks(F.col(column)) if source == "crimes" else F.col(column)).alias("name")).distinct()
        for source, (column, kind) in NAMED.items()]
    unknown = reduce(DataFrame.unionByName, named).where("name IS NOT NULL").join(known, ["kind", "name"], "left_anti")
    return suggest_names(unknown, known.where("name IS NOT NULL"), min_similarity)
