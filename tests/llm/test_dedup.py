"""Substring dedup and SimHash near-dedup against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from hearth.llm import repeats, simhash
from hearth.llm.components import components
from hearth.llm.words import find_words
from tests.llm.frames import SCHEMA, documents, split


def expected_cut(rows, n=20):
    seen, out = set(), {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        words, cut = split(row.text), set()
        for at in range(len(words) - n + 1):
            window = tuple(words[at : at + n])
            if window in seen:
                cut.update(range(at, at + n))
            seen.add(window)
        out[row.doc_id] = (" ".join(w for i, w in enumerate(words) if i not in cut), len(words), len(cut))
    return out


@pytest.mark.parametrize("contents", [5_000, 1])
def test_repeated_windows_go_and_nothing_else(spark, monkeypatch, contents):
    """With a low limit of contents for an anchor, windows are counted one by one instead of searched in an index."""
    monkeypatch.setattr(repeats, "ANCHOR_CONTENTS", contents)
    monkeypatch.setattr(repeats, "SHARD_SEGMENTS", 20)
    docs = documents(spark)
    got = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in repeats.remove_repeats(spark, docs).collect()}
    assert got == expected_cut(docs.collect())


def test_segments_of_one_anchor_are_told_apart_by_64_bits():
    """Made-up texts that end a shared passage each in its own way; half of a hash would mix some of them up."""
    rnd = random.Random(6)
    passage = " ".join(f"w{i}" for i in range(20))
    texts = pa.array([f"{passage} {rnd.getrandbits(60)} {rnd.getrandbits(60)}" for _ in range(250_000)])
    words = find_words(texts)
    _, begin, windows, anchor, content = repeats._segments(words, 20)
    own = windows + begin - words.rows[np.searchsorted(words.rows, begin, side="right") - 1] > 1  # reaches beyond the passage
    keys = content[own]
    assert np.unique(keys).size == keys.size > 200_000 and np.unique(anchor[own]).size < keys.size
    assert np.unique(keys & 0xFFFFFFFF).size < keys.size


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeats.remove_repeats(spark, docs).count() == 0
    assert simhash.near_duplicates(spark, docs).count() == 0


def test_fingerprints_and_classes(spark):
    docs = documents(spark, 80)
    prints = {}
    for row in docs.collect():
        words = split("".join(c.lower() if c.isascii() else c for c in row.text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints[row.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:  # a class is at most as long as the table
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(spark, docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in prints}


def test_trie_join_finds_all_links():
    rnd = random.Random(3)
    values = {rnd.getrandbits(64) for _ in range(300)}
    for v in list(values):
        values |= {v ^ (1 << rnd.randrange(48)) ^ (1 << rnd.randrange(48)) for _ in range(rnd.randrange(4))}
    values = np.array(sorted(values), dtype=np.uint64)
    keys = values >> np.uint64(60)
    root = list(range(len(values)))
    for _ in range(6):
        for i in range(len(values)):
            near = np.flatnonzero((np.bitwise_count(values ^ values[i]) <= 3) & (keys == keys[i]))
            low = min(root[j] for j in near)
            for j in near:
                root[j] = low
    assert simhash.linked_classes(keys, values, 3).tolist() == root


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    random.Random(5).shuffle(chain)
    links = spark.createDataFrame(chain + [(7, i) for i in range(8, 30)] + [(29, 3), (50, 50), (8, 7)], "a bigint, b bigint")
    got = {r.node: r.root for r in components(spark, links).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 3 for i in range(7, 30)}
