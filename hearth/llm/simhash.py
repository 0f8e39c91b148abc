"""SimHash near-dedup: 64-bit fingerprints of word shingles, linked where few bits differ.

Fingerprints that differ in at most ``max_bits`` bits agree on at least one of ``max_bits + 1`` equal blocks of bits.
So each distinct fingerprint is filed once under every block, and only fingerprints filed together can link.  Each
file is a binary trie over the remaining bits, joined with itself: pairs of nodes are walked together from the top,
their differing bits are added up, and a pair is given up as soon as they exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hearth.llm.components import components
from hearth.llm.tables import read_table, written

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Filed fingerprints that one task walks, about.
TASK_FINGERPRINTS = 50_000
#: Node pairs walked at a time, which bounds a task's memory.
PAIRS_AT_ONCE = 500_000


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in the hashes of more than half of the text's shingles (repeats count)."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    if len(words) > shingle:
        starts, ends = starts[: 1 - shingle or None], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), 100_000):
        pairs = zip(starts[at : at + 100_000].tolist(), ends[at : at + 100_000].tolist())
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in pairs], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", of("text").alias("fingerprint"))


def _roots(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the classes of a[i] and b[i]; a label is the smallest index of its class."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != labels[labels]).any():
            labels = labels[labels]


def linked_classes(keys: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """Classes of distinct values linked within a key: for each, the index of the first of its class.

    ``keys`` and ``values`` are sorted together.  A trie node is a range of values that agree on all bits so far; the
    sorted array is the trie.
    """
    labels = np.arange(values.size)
    begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    ends = np.r_[begins[1:], values.size]
    ones: dict[int, np.ndarray] = {}
    work = [(63, begins, ends, begins, ends, np.zeros(begins.size, dtype=np.int8))]
    while work:
        bit, a, a_end, b, b_end, apart = work.pop()
        if a.size > PAIRS_AT_ONCE:
            half = a.size // 2
            work += [(bit, *(x[part] for x in (a, a_end, b, b_end, apart))) for part in (slice(half), slice(half, None))]
            continue
        # Two single values: count the bits that differ at once.  One value with itself: nothing to find.
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = (x != y) & (np.bitwise_count(values[x] ^ values[y]) <= max_bits)
        labels = _roots(labels, x[near], y[near])
        a, a_end, b, b_end, apart = (v[~single] for v in (a, a_end, b, b_end, apart))
        if not a.size or bit < 0:
            continue
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        a_mid = a_end - (ones[bit][a_end] - ones[bit][a])
        b_mid = b_end - (ones[bit][b_end] - ones[bit][b])
        same = a == b
        children = [
            np.concatenate(x) for x in zip(
                (a, a_mid, b, b_mid, apart), (a_mid, a_end, b_mid, b_end, apart), (a, a_mid, b_mid, b_end, apart + 1),
                tuple(v[~same] for v in (a_mid, a_end, b, b_mid, apart + 1)),
            )
        ]
        a, a_end, b, b_end, apart = children
        go_on = (a < a_end) & (b < b_end) & (apart <= max_bits)
        work.append((bit - 1, *(v[go_on] for v in children)))
    return labels


def _link_file(max_bits: int):
    def run(table: pa.Table) -> pa.Table:
        block = table.column("block").to_numpy()
        turned = table.column("turned").to_numpy().view(np.uint64)
        first = table.column("doc_id").to_numpy()
        order = np.lexsort((turned, block))
        block, turned, first = block[order], turned[order], first[order]
        shared = turned >> np.uint64(64 - 64 // (max_bits + 1))
        keys = np.cumsum(np.r_[True, (block[1:] != block[:-1]) | (shared[1:] != shared[:-1])])
        labels = linked_classes(keys, turned, max_bits)
        linked = np.flatnonzero(labels != np.arange(labels.size))
        return pa.table({"a": first[linked], "b": first[labels[linked]]})
    return run


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id, the smallest doc_id reachable over links.

    Two documents link if their fingerprints differ in at most ``max_bits`` bits; documents of one fingerprint, such
    as all those without a word (fingerprint 0), always do.  Copies collapse into one fingerprint before any are
    compared, and a file of linked fingerprints reports one link for each to the first of its class, so no group of
    copies or near copies is written out in pairs.
    """
    marks = written(spark, fingerprints(docs.where("doc_id IS NOT NULL"), shingle), "fingerprints")
    distinct = written(spark, marks.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    blocks, width = max_bits + 1, 64 // (max_bits + 1)
    tasks = max(1, distinct.count() * blocks // TASK_FINGERPRINTS)
    turned = [
        F.struct(F.lit(i).alias("block"), F.expr(
            f"shiftleft(fingerprint, {i * width}) | shiftrightunsigned(fingerprint, {64 - i * width})" if i else "fingerprint"
        ).alias("turned"))
        for i in range(blocks)
    ]
    filed = distinct.select("doc_id", F.explode(F.array(*turned)).alias("f")).select("doc_id", "f.*")
    task = F.pmod(F.xxhash64("block", F.expr(f"shiftrightunsigned(turned, {64 - width})")), F.lit(tasks))
    links = filed.groupBy(task.alias("task")).applyInArrow(_link_file(max_bits), "a bigint, b bigint")
    roots = components(spark, links)
    classes = distinct.join(roots, distinct.doc_id == roots.node, "left").select(
        "fingerprint", F.coalesce("root", "doc_id").alias("component_id"))
    return marks.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the class of near copies it belongs to."""
    found = near_duplicates(spark, read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
