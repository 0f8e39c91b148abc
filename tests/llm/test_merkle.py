"""Merkle manifests against trees built node by node, on documents made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hearth.llm import merkle
from tests.llm.frames import SCHEMA, documents


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def expected_leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over some digests, and for each of them its neighbours from the lowest level up."""
    found, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            found[i] += nodes[place ^ 1 : (place ^ 1) + 1]
        at = [place // 2 for place in at]
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], found


def expected_proofs(leaves: list[tuple]) -> list[tuple]:
    """(place, digest, subroot, root, neighbours) of every (part, place, digest)."""
    parts = sorted({p for p, _, _ in leaves}, key=lambda p: (p is not None, p or ""))
    trees = {p: grow([d for _, d in sorted((place, d) for q, place, d in leaves if q == p)]) for p in parts}
    root, above = grow([trees[p][0] for p in parts])
    return sorted((place, d, trees[p][0], root, path + above[parts.index(p)])
                  for p in parts for (place, d), path in zip(sorted((place, d) for q, place, d in leaves if q == p), trees[p][1]))


@pytest.mark.parametrize("bits, ranges", [(8, 200_000), (2, 7), (1, 1000)])
def test_proofs_match_a_plain_tree(spark, monkeypatch, bits, ranges):
    monkeypatch.setattr(merkle, "RECORD_BITS", bits)
    monkeypatch.setattr(merkle, "RANGE_LEAVES", ranges)
    docs = documents(spark, 90)
    docs = docs.union(docs.where("doc_id < 60"))  # repeated rows are leaves of their own
    lang = F.when(F.col("doc_id") == 100, "alone").otherwise(F.col("lang"))
    leaves = docs.select(lang.alias("part"), F.col("doc_id").alias("place"), merkle.row_digest(*(F.col(c) for c in ("doc_id", "text", "n_chars"))).alias("digest"), F.lit(1).alias("total_words"))
    rows = [(r.part, r.place, r.digest) for r in leaves.collect()]
    assert {d for _, _, d in rows} == {expected_leaf(r.doc_id, r.text, r.n_chars) for r in docs.collect()}
    proofs = merkle.prove(merkle.build_manifest(spark, leaves)).withColumn("folded", merkle.fold(F.col("digest"), F.col("path"))).withColumn(
        "forged", merkle.fold(F.sha2("digest", 256), F.col("path"))).collect()
    assert sorted((r.place, r.digest, r.subroot, r.root, [s.digest for s in r.path if s.digest]) for r in proofs) == expected_proofs(rows)
    assert all(r.folded == r.root != r.forged and r.total_words == 1 for r in proofs)


def test_one_row_and_none(spark):
    leaves = spark.createDataFrame([(None, 5, "d")], "part string, place bigint, digest string")
    row = merkle.prove(merkle.build_manifest(spark, leaves)).first()
    assert (row.root, row.subroot, row.path) == ("d", "d", [])
    docs = spark.createDataFrame([], SCHEMA).selectExpr("lang AS part", "doc_id AS place", "text AS digest")
    assert merkle.prove(merkle.build_manifest(spark, docs)).count() == 0
