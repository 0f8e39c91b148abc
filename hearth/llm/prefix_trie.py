"""A prefix trie over conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are sorted by their turns, so every node of the trie is a run of neighbours.  Ranges of the sorted order
(shards) are handled side by side: each cuts its conversations into matrices of turn ids, one row for each
conversation, padded to the longest.  Where a column or one before it differs from the row above, a node starts, and
every figure of a node is a sum or a minimum over its run.  Runs that cross the edge of a matrix leave partial figures,
which are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.expressions import count_words
from hearth.llm.tables import written
from hearth.llm.words import mix
from hearth.operators.joins import left_lookup

#: Conversations of one shard, about.
SHARD_CONVERSATIONS = 50_000
#: Cells of one matrix of turn ids (a longer conversation is a matrix of its own).
MATRIX_CELLS = 1 << 20
#: Columns that are sorted at a time.
SORTED_COLUMNS = 64

#: Sorts before every turn id, so that a conversation stands before those that go on after its last turn.
PAD = -(1 << 63)
NO_ENDS = sha256(b"").hexdigest()

SEQUENCES = "conv_id bigint, turns array<struct<id:bigint,words:int>>"
_PARTS = (
    "key bigint, parent_key bigint, depth bigint, open boolean, parent_open boolean, conv_id bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, first_end bigint, ends string")


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """conv_id and ``turns``: a 64-bit id of role and text, and the words of the text, in the order of ``turn``.

    A null turn number comes first; a null role or text counts as empty.  Repeated rows are turns of their own; turns of
    equal number stand in the order of their ids.  Texts stay where they are read: only ids and counts are shuffled.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.greatest(F.xxhash64(role, text), F.lit(PAD + 1)).alias("id"), count_words(text).cast("int").alias("words"))
    return conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["id"].alias("id"), t["words"].alias("words"))).alias("turns"))


def _padded(values: np.ndarray, begins: np.ndarray, lengths: np.ndarray, width: int, pad: int) -> np.ndarray:
    """``values[begin : begin + length]`` as the rows of a matrix."""
    held = np.arange(width) < lengths[:, None]
    cells = np.full(held.shape, pad, dtype=np.int64)
    cells[held] = values[(begins[:, None] + np.arange(width))[held]]
    return cells


def sorted_rows(ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray, conv_ids: np.ndarray) -> np.ndarray:
    """Row numbers by turn ids, then conv_id.

    Columns are sorted in blocks from the last to the first; only rows that reach a block take part.
    """
    by_id = np.argsort(conv_ids, kind="stable")
    order = by_id[:0]
    for start in range((int(lengths.max()) - 1) // SORTED_COLUMNS * SORTED_COLUMNS, -1, -SORTED_COLUMNS):
        reached = lengths[by_id]
        order = np.r_[by_id[(reached > start) & (reached <= start + SORTED_COLUMNS)], order]
        block = _padded(ids, begins[order] + start, lengths[order] - start, SORTED_COLUMNS, PAD)
        order = order[np.lexsort(block.T[::-1])]
    return np.r_[by_id[lengths[by_id] == 0], order]


def _joined(conv_ids: np.ndarray) -> str:
    return ",".join(map(str, conv_ids.tolist()))


def _runs(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values.astype(np.int64), at)


def _matrix_nodes(ids, words, begins, lengths, conv_ids, rows, before: int, after: int) -> pa.RecordBatch:
    """The nodes of some sorted rows; of these, ``before`` at the start and ``after`` at the end are only neighbours."""
    real = slice(before, len(rows) - after)
    width = int(lengths[rows[real]].max())
    cells = _padded(ids, begins[rows], lengths[rows], width, PAD)
    # Whether the first d turns differ from those of the row above (true for the very first row).
    changed = np.ones((len(rows), width + 1), dtype=bool)
    changed[1:, 0] = False
    np.logical_or.accumulate(cells[1:] != cells[:-1], axis=1, out=changed[1:, 1:])
    goes_on = np.vstack([~changed[1:], np.zeros((1, width + 1), dtype=bool)])[real]
    rows, cells, changed = rows[real], cells[real], changed[real]
    length, conv = lengths[rows], conv_ids[rows]
    leaf = ~goes_on[np.arange(length.size), length]
    saved = np.zeros(changed.shape, dtype=np.int64)
    saved[:, 1:] = _padded(words, begins[rows], length, width, 0)
    saved[changed] = 0
    saved = np.cumsum(saved[:, ::-1], axis=1)[:, ::-1]
    key = np.full(length.size, 1, dtype=np.uint64)
    parts, parent_heads, parent = [], None, None
    for depth in range(width + 1):
        if depth:
            key = mix(key + cells[:, depth - 1].view(np.uint64))
        inside = np.flatnonzero(length >= depth)
        begun = changed[inside, depth]
        begun[0] = True
        at = np.flatnonzero(begun)
        heads, tails = inside[at], inside[np.r_[at[1:], inside.size] - 1]
        is_open = ~changed[heads, depth] | goes_on[tails, depth]
        least, ended = np.minimum.reduceat(conv[inside], at), _runs(length[inside] == depth, at)
        children = _runs((length[inside] > depth) & changed[inside, depth + 1], at) if depth < width else np.zeros(at.size, np.int64)
        above = np.searchsorted(parent_heads, heads, side="right") - 1 if depth else None
        digests, ends = [NO_ENDS] * at.size, [None] * at.size
        for i in np.flatnonzero(ended):  # those that end here stand first in the run
            text = _joined(conv[inside[at[i] : at[i] + ended[i]]])
            if is_open[i]:
                ends[i] = text
            else:
                digests[i] = sha256(text.encode()).hexdigest()
        here = {"key": key[heads].view(np.int64), "open": is_open, "conv_id": least}
        parts.append(pa.RecordBatch.from_pydict({
            "key": here["key"],
            "parent_key": parent["key"][above] if depth else pa.nulls(at.size, pa.int64()),
            "depth": np.full(at.size, depth), "open": is_open,
            "parent_open": parent["open"][above] if depth else np.zeros(at.size, dtype=bool),
            "conv_id": least,
            "parent_conv_id": parent["conv_id"][above] if depth else pa.nulls(at.size, pa.int64()),
            "n_convs": np.diff(np.r_[at, inside.size]), "n_children": children, "n_leaves": _runs(leaf[inside], at), "saved_tokens": _runs(saved[inside, depth], at),
            "ends_sha256": pa.array(digests, pa.string()),
            "first_end": pa.array(conv[heads], mask=ended == 0), "ends": pa.array(ends, pa.string()),
        }))
        parent_heads, parent = heads, here
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard, and the shares that it has in nodes which reach beyond one of its matrices."""
    turns = shard.column("turns").combine_chunks()
    lengths = turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    begins = np.cumsum(lengths) - lengths
    cells = turns.flatten()
    ids, words = cells.field("id").to_numpy(), cells.field("words").to_numpy().astype(np.int64)
    conv_ids, neighbour = shard.column("conv_id").to_numpy(), shard.column("neighbour").to_numpy()
    order = sorted_rows(ids, begins, lengths, conv_ids)
    at, end, found = int(neighbour[order[0]]), order.size - int(neighbour[order[-1]]), []
    while at < end:
        longest = np.maximum.accumulate(lengths[order[at : min(end, at + MATRIX_CELLS)]]) + 1
        to = at + max(1, int(np.count_nonzero(longest * np.arange(1, longest.size + 1) <= MATRIX_CELLS)))
        before, after = int(at > 0), int(to < order.size)
        found.append(_matrix_nodes(ids, words, begins, lengths, conv_ids, order[at - before : to + after], before, after))
        at = to
    return pa.Table.from_batches(found)


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows of one key, whose ``ends`` are fed to it one after the other."""
    schema = pa.schema([("key", pa.int64()), ("ends_sha256", pa.string())])
    current, digest = None, None
    for batch in batches:
        done = []
        for key, ends in zip(batch.column("key").to_pylist(), batch.column("ends")):
            if key != current or digest is None:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = key, sha256()
            else:
                digest.update(b",")
            digest.update(ends.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*done), schema.types)] if done else [pa.array([], t) for t in schema.types], schema=schema)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], schema=schema)


def _with_neighbours(sequences: DataFrame) -> DataFrame:
    """Add to each shard the last conversation of the shard before and the first one of the shard after."""
    row = F.struct(F.col("turns.id").alias("ids"), "conv_id", "turns")
    edges = sequences.groupBy("shard").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    order = Window.orderBy("shard")  # one row for each shard
    beside = edges.select("shard", F.array(F.lag("last").over(order), F.lead("first").over(order)).alias("rows"))
    beside = beside.select("shard", F.explode("rows").alias("row")).where("row IS NOT NULL")
    return sequences.withColumn("neighbour", F.lit(False)).unionByName(beside.select("shard", "row.conv_id", "row.turns", F.lit(True).alias("neighbour")))


def prefix_trie(spark: SparkSession, sequences: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (depth 0) on.

    ``sequences`` holds conv_id (unique) and ``turns`` as :func:`turn_sequences` makes them; null turns count as none.
    Returns conv_id (the smallest that starts so), depth, parent_conv_id (the same of the sequence one turn shorter; null
    for the root), n_convs (how many start so), n_children, n_leaves (longest sequences that start so), saved_tokens
    (words that need not be kept again when shared turns are kept once, here and below) and ends_sha256, the SHA-256 of
    the comma-joined ascending conv_ids that have no further turn.  Without conversations there are no rows.

    Equal conversations lie side by side in the order of conv_id, so a large group of them spreads over shards.
    """
    sequences = written(spark, sequences.select("conv_id", F.coalesce("turns", F.array().cast("array<struct<id:bigint,words:int>>")).alias("turns")), "turn-sequences")
    shards = 1 + sequences.count() // SHARD_CONVERSATIONS
    ranges = sequences.withColumn("ids", F.col("turns.id")).repartitionByRange(shards, "ids", "conv_id").drop("ids")
    ranges = written(spark, ranges.withColumn("shard", F.spark_partition_id()), "trie-shards")
    parts = written(spark, _with_neighbours(ranges).groupBy("shard").applyInArrow(_shard_nodes, _PARTS), "trie-parts")

    crossing = parts.where("open")
    ends = crossing.where("ends IS NOT NULL").select("key", "first_end", "ends").repartition("key").sortWithinPartitions("key", "first_end")
    merged = crossing.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    merged = written(spark, merged.join(ends.mapInArrow(_hash_runs, "key bigint, ends_sha256 string"), "key", "left").fillna({"ends_sha256": NO_ENDS}), "trie-crossing")
    nodes = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    # Only nodes below one that crosses an edge have still to learn its smallest member.
    below = parts.where("parent_open AND NOT open").drop("parent_conv_id").select(*merged.columns).unionByName(merged)
    tops = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return parts.where("NOT open AND NOT parent_open").select(*nodes).unionByName(left_lookup(below, tops, ["parent_key"]).select(*nodes))
