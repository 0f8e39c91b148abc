"""License scans by diagonal voting: find known phrases and notices in texts, also with words put in or left out.

Every pair of neighbouring words is joined to the places where it stands in the templates.  Hits on one diagonal (word
position less template position) belong to one alignment, so counting votes by diagonal finds it without comparing
any text with a template.  Neighbouring diagonals are merged, as a word put in or left out moves the rest by one.  A span
counts if few words of its template are missing, changed or mixed with others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.expressions import let
from hearth.llm.tables import read_table, written

#: Phrases that count wherever they stand in full: label, then words.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
#: Opening words of well-known license notices, which also count when slightly changed.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc", "this work is licensed under a creative commons attribution license"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
)
#: Words put in, left out or changed, as a share of a notice's words, up to which a span still counts.
MAX_CHANGED = 0.15
#: Diagonals at most this far apart are one alignment.
DIAGONAL_GAP = 2

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def template_pairs(spark: SparkSession) -> DataFrame:
    """One row for each word pair of each template, and one that marks the end of a text."""
    rows = []
    for number, (label, text, whole) in enumerate([*((*p, True) for p in PHRASES), *((*n, False) for n in NOTICES)]):
        words = text.split()
        for at, (first, second) in enumerate(zip(words, words[1:])):
            rows.append((number, label, whole, len(words) - 1, at, first, second))
    rows.append((-1, None, False, 0, 0, "", ""))
    names = ("template", "label", "whole", "pairs", "at", "first", "second")
    table = spark.range(1).select(F.explode(F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, row))) for row in rows))).alias("t"))
    return table.select("t.*", F.xxhash64("t.first", "t.second").alias("pair"))


def alignments(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Votes by document, template and diagonal, and one row (template -1) for each document with its length."""
    words = F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER), _SEPARATORS), "")
    # The place after the last word holds a pair of empty words, which only the end mark has.
    pairs = let(words, lambda w: F.transform(F.sequence(F.lit(0), F.size(w)), lambda i: F.when(i < F.size(w), F.struct(
        F.get(w, i).alias("first"), F.get(w, i + 1).alias("second"))).otherwise(F.struct(F.lit("").alias("first"), F.lit("").alias("second")))))
    placed = docs.select("doc_id", F.posexplode(pairs).alias("place", "words"))
    placed = placed.select("doc_id", "place", F.xxhash64("words.first", "words.second").alias("pair"), "words.first", "words.second")
    # The templates are a fixed small table, so every task gets a copy; equal hashes are checked by their words.
    hits = placed.join(F.broadcast(template_pairs(spark)), ["pair", "first", "second"])
    return hits.groupBy("doc_id", "template", "label", "whole", "pairs", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("covered"), F.min("place").alias("first_place"), F.max("place").alias("last_place"))


def scan(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, n_words, and what was found: ``n_base`` full phrases, the first word of the first and of the last one,
    their labels, all labels, and the best share of any template covered.

    A null or empty text has no words and no labels; rows that share a doc_id are read as one document.
    """
    votes = written(spark, alignments(spark, docs), "license-votes")  # a few rows for each document, read three times
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    step = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DIAGONAL_GAP, F.lit(True))
    notices = votes.where("NOT whole AND template >= 0").withColumn("new", step.cast("int"))
    notices = notices.withColumn("span", F.sum("new").over(order)).groupBy("doc_id", "template", "label", "pairs", "span").agg(
        # A pair of words covers both, so a changed word between two others costs itself alone.
        F.size(F.array_distinct(F.flatten(F.transform(F.flatten(F.collect_list("covered")), lambda at: F.array(at, at + 1))))).alias("matched"),
        F.min("first_place").alias("begin"), F.max("last_place").alias("end"))
    length = F.greatest(F.col("pairs") + 1, F.col("end") - F.col("begin") + 2)  # in words, of the template or the span
    notices = notices.select(
        "doc_id", "label", (F.col("matched") / length).alias("cover"), (length - F.col("matched") <= (F.col("pairs") + 1) * MAX_CHANGED).alias("found"),
        F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("words"))
    phrases = votes.where("whole AND size(covered) = pairs").select(
        "doc_id", "label", F.lit(1.0).alias("cover"), F.lit(True).alias("found"), F.col("diagonal").alias("start"), F.lit(None).cast("int").alias("words"))
    lengths = votes.where("template < 0").select(
        "doc_id", "label", F.lit(0.0).alias("cover"), F.lit(False).alias("found"), F.lit(None).cast("int").alias("start"), F.col("diagonal").alias("words"))
    found = notices.unionByName(phrases).unionByName(lengths)

    def labels(which):
        return F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")

    return found.groupBy("doc_id").agg(
        F.max("words").cast("bigint").alias("n_words"), F.count("start").alias("n_base"),
        F.min("start").cast("bigint").alias("first_word"), F.max("start").cast("bigint").alias("last_word"),
        labels(F.col("start").isNotNull()).alias("base_labels"), labels(F.col("found")).alias("labels"), F.max("cover").alias("score"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return scan(spark, read_table(spark, folder, "documents"))
