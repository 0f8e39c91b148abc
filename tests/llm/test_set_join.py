"""Classes of similar sets against brute force, on documents and sets made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hearth.llm import set_join, spotsigs
from tests.llm.frames import SCHEMA, documents


def expected_classes(sets: dict[int, frozenset], threshold: float) -> dict[int, int]:
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both, total = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and (total == 0 or both / total >= threshold):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: top(i) for i in sets}


def made_up_sets(rnd: random.Random) -> dict[int, frozenset]:
    """Strangers that share frequent items, a large group of near copies, a chain of small changes, and tiny sets."""
    found = {frozenset(int(rnd.random() ** 3 * 200) for _ in range(rnd.randint(1, 30))) for _ in range(150)}
    base = rnd.sample(range(1000, 2000), 40)
    found |= {frozenset(rnd.sample(base, 36) + [rnd.randrange(5000, 9000) for _ in range(2)]) for _ in range(120)}
    found |= {frozenset(range(20_000 + i, 20_012 + i)) for i in range(30)}
    found |= {frozenset(range(n)) for n in range(9)}
    return dict(enumerate(sorted(found, key=sorted)))


@pytest.mark.parametrize("threshold, few_pairs", [(0.8, 4), (0.8, 0), (0.8, 10**9), (0.5, 4)])
def test_classes_do_not_depend_on_rounds(spark, monkeypatch, threshold, few_pairs):
    monkeypatch.setattr(set_join, "FEW_PAIRS", few_pairs)
    sets = made_up_sets(random.Random(7))
    table = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "set_id bigint, items array<int>")
    got = {r.set_id: r.class_id for r in set_join.similar_classes(spark, table, threshold).collect()}
    assert got == expected_classes(sets, threshold)


def test_near_duplicate_documents(spark):
    docs = documents(spark, 80)
    prints = docs.select("doc_id", spotsigs.signatures(F.col("text")).alias("marks"))
    sets = {r.doc_id: frozenset(r.marks) for r in prints.collect()}
    got = {r.doc_id: r.component_id for r in spotsigs.near_duplicates(spark, prints).collect()}
    assert got == expected_classes(sets, 0.8)


def test_no_documents(spark):
    prints = spark.createDataFrame([], SCHEMA).select("doc_id", spotsigs.signatures(F.col("text")).alias("marks"))
    assert spotsigs.near_duplicates(spark, prints).count() == 0
