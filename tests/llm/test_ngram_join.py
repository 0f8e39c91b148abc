"""Classes of documents with overlapping n-grams against brute force, on texts made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hearth.llm import ngram_join
from tests.llm.frames import SCHEMA, documents, prose, split


def shingles(text: str | None, n: int = 3) -> frozenset:
    words = split("".join(c.lower() if c.isascii() else c for c in text or ""))
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def expected(texts: dict[int, str | None], percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


def near_copies(rnd: random.Random) -> list[str]:
    """A large group of near copies around the limit, a chain of small changes, and strangers that quote one passage."""
    base, passage = prose(rnd, 200), prose(rnd, 60)
    found = []
    for _ in range(90):
        words = list(base)
        for _ in range(rnd.randint(0, 5)):
            words[rnd.randrange(len(words))] = f"new{rnd.randrange(50)}"
        found.append(" ".join(words))
    chain = prose(rnd, 120)
    for i in range(0, 60, 2):
        chain[i] = f"step{i}"
        found.append("  ".join(chain).upper())
    return found + [" ".join(prose(rnd, rnd.randint(1, 40)) + passage) for _ in range(60)] + ["a b", "A  b", "a b c", "a"]


@pytest.mark.parametrize("percent, few_pairs", [(90, 2), (90, 0), (90, 10**9), (60, 2)])
def test_classes_match_brute_force(spark, monkeypatch, percent, few_pairs):
    monkeypatch.setattr(ngram_join, "FEW_PAIRS", few_pairs)
    texts = {i: t for i, t in enumerate(near_copies(random.Random(2)), start=1000)} | {r.doc_id: r.text for r in documents(spark).collect()}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, size string").repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(spark, docs, percent=percent).collect()}
    assert got == expected(texts, percent)


def test_no_documents(spark):
    assert ngram_join.similar_documents(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_odd_ranges_keep_every_pair_that_links(spark):
    rnd, texts = random.Random(5), []
    for length in (5, 40, 400, 3000):
        base = prose(rnd, length)
        for changes in range(0, length // 20 + 2, 1 + length // 200):
            words = list(base)
            for _ in range(changes):
                words[rnd.randrange(length)] = "new"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = docs.mapInArrow(ngram_join._filed(3, 90), ngram_join._SETS)
    a, b = (sets.select(F.struct("doc_id", "size", "odd").alias(x)) for x in "ab")
    few = ngram_join.few_differ(F.col("a.odd"), F.col("b.odd"), F.col("a.size") + F.col("b.size"), 90)
    kept = {tuple(r) for r in a.join(b, F.col("a.doc_id") < F.col("b.doc_id")).where(few).select("a.doc_id", "b.doc_id").collect()}
    found = list(map(shingles, texts))
    linked = {(i, j) for j, y in enumerate(found) for i, x in enumerate(found[:j]) if 100 * len(x & y) >= 90 * len(x | y)}
    assert linked and linked <= kept
