"""Substring dedup: drop every passage of 20 or more words that stands earlier in the corpus too.

A window is ``n`` consecutive words of one document.  Windows are dealt out by content: the rarest-looking group of
``ANCHOR`` words in each window (the one of smallest hash) is its anchor, so equal windows share an anchor wherever
they stand.  Consecutive windows with one anchor form a segment.

1. Segments are counted by content (combined inside each task first).  All but the earliest copy of a segment are
   repeats as a whole.
2. Segments whose anchor carries different contents may still share single windows.  Their text goes, once for each
   content, to a shard chosen by the anchor.  Each shard builds an FM-index over its segments and streams them
   through it by backward search; a window whose matching rows hold an earlier place is a repeat.
3. An anchor with very many contents (the end of a passage that countless documents quote) would fill a shard.
   Its windows are counted one by one instead, like the segments in step 1, which has no large group.

No step sends more than a fixed number of rows of one key to a task, and none compares documents in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.fm_index import FMIndex
from hearth.llm.tables import read_table, written
from hearth.llm.words import find_words, rolling, slices

WINDOW = 20
ANCHOR = 4
#: Segments in a shard's index, about; each has at most 2 * WINDOW words.
SHARD_SEGMENTS = 10_000
#: An anchor with more contents than this is not indexed but counted window by window.
ANCHOR_CONTENTS = 5_000

_SEGMENTS = "anchor int, content bigint, doc_id bigint, start int, windows int, again boolean"


def _segments(words, n: int) -> tuple[np.ndarray, ...]:
    """Row, first word, number of windows, anchor and content of every segment.

    A content is the 64-bit hash of all the segment's words.  An anchor keeps 32 bits of its hash: it only brings
    segments together, so two anchors that fall into one cost some work but make no copies.
    """
    hashes = words.hashes()
    if hashes.size < n:
        none = np.empty(0, dtype=np.int64)
        return none, none, none, none.astype(np.int32), none
    at = np.arange(hashes.size - ANCHOR + 1)
    grams = rolling(hashes, at, at + ANCHOR)
    row = np.repeat(np.arange(words.rows.size - 1), np.diff(words.rows))
    begin = np.flatnonzero(row[: hashes.size - n + 1] == row[n - 1 :])
    anchor = (np.lib.stride_tricks.sliding_window_view(grams, n - ANCHOR + 1).argmin(1) + np.arange(hashes.size - n + 1))[begin]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (row[begin[1:]] != row[begin[:-1]])][: begin.size]
    first = np.flatnonzero(new)
    windows = np.diff(np.r_[first, begin.size])
    begin, anchor = begin[first], anchor[first]
    content = rolling(hashes, begin, begin + windows + n - 1)
    return row[begin], begin, windows, (grams[anchor] >> np.uint64(32)).astype(np.uint32).view(np.int32), content.view(np.int64)


def _list_segments(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                row, begin, windows, anchor, content = _segments(words, n)
                again = np.ones(row.size, dtype=bool)
                order = np.lexsort((begin, anchor, content, row))
                again[order] = np.r_[False, np.all([np.diff(x[order]) == 0 for x in (anchor, content, row)], axis=0)][: row.size]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(content), part.column("doc_id").take(pa.array(row)),
                     pa.array((begin - words.rows[row]).astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(again)],
                    names=["anchor", "content", "doc_id", "start", "windows", "again"])
    return run


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column and the row of each."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lists)), sizes)


def _cut_passages(n: int, single: bool):
    """Fetch the text of chosen segments; of single windows with their content, if ``single``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                spans, row = _flat(part.column("spans"))
                begin, windows = words.rows[row] + (spans >> 8), spans & 255
                held = begin + windows + n - 1 <= words.rows[row + 1]
                row, begin, windows = row[held], begin[held], windows[held]
                ids = part.column("doc_id")
                if single:
                    row, step = np.repeat(row, windows), np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                    begin = np.repeat(begin, windows) + step
                    columns = {"content": pa.array(rolling(words.hashes(), begin, begin + n).view(np.int64))}
                else:
                    shard, _ = _flat(part.column("shards"))
                    raw = words.data.tobytes()
                    texts = [raw[a:b] for a, b in zip(words.starts[begin], words.ends[begin + windows + n - 2])]
                    columns = {"shard": pa.array(shard[held]), "passage": pa.array(texts, pa.binary()).cast(pa.string())}
                columns |= {"doc_id": ids.take(pa.array(row)), "start": pa.array((begin - words.rows[row]).astype(np.int32))}
                yield pa.RecordBatch.from_pydict(columns)
    return run


def _search_shard(n: int):
    """Index a shard's passages, stream them through the index, and report windows that stand earlier too."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
        words = find_words(table.column("passage").combine_chunks())
        ids = np.unique(words.hashes(), return_inverse=True)[1] + 1
        count = np.diff(words.rows)
        text = np.insert(ids, words.rows[1:], 0)  # a 0 after each passage
        starts = words.rows[:-1] + np.arange(count.size)
        index = FMIndex(text, n)
        owner = np.repeat(np.arange(count.size), count + 1)
        doc = table.column("doc_id").to_numpy()
        place = table.column("start").to_numpy().astype(np.int64)[owner] + np.arange(text.size) - starts[owner]
        # Number all places by document and word, then find the smallest of each block of equal windows.
        order = np.lexsort((place, doc[owner]))
        rank = np.empty(text.size, dtype=np.int64)
        rank[order] = np.arange(text.size)
        earliest = np.full(int(index.blocks.max()) + 1, text.size)
        np.minimum.at(earliest, index.blocks, rank[index.suffixes])
        at, row = index.full_matches(text, starts, starts + count)
        first = order[earliest[index.blocks[row]]]
        later = (doc[owner[first]] != doc[owner[at]]) | (place[first] != place[at])
        at = at[later]
        return pa.table({"doc_id": doc[owner[at]], "start": place[at].astype(np.int32), "windows": np.ones(at.size, np.int32)})
    return run


def _drop_words(n: int, carry: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                spans, row = _flat(part.column("spans"))
                begin, windows = words.rows[row] + (spans >> 8), spans & 255
                size = words.starts.size
                ends = np.minimum(begin + windows + n - 1, words.rows[row + 1])
                change = np.bincount(begin, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
                kept = np.flatnonzero(np.cumsum(change)[:size] == 0)
                rows = np.searchsorted(kept, words.rows)
                texts = _join_words(words, kept, rows)
                total = np.diff(words.rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in carry] + [texts, pa.array(total), pa.array(total - np.diff(rows))],
                    names=[*carry, "kept", "n_words", "n_removed"])
    return run


def _join_words(words, kept: np.ndarray, rows: np.ndarray) -> pa.Array:
    """The kept words of each row joined by one space."""
    last = np.zeros(kept.size, dtype=bool)
    last[rows[1:][np.diff(rows) > 0] - 1] = True
    lengths = words.ends[kept] - words.starts[kept] + ~last
    stops = np.cumsum(lengths)
    source = np.arange(lengths.sum()) + np.repeat(words.starts[kept] - stops + lengths, lengths)
    out = np.append(words.data, np.uint8(32))[source]
    out[stops[~last] - 1] = 32
    offsets = np.r_[0, stops][rows].astype(np.int64)
    return pa.LargeStringArray.from_buffers(rows.size - 1, pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def _first_copies(found: DataFrame) -> DataFrame:
    return found.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id"),
        # Only the first place in a document counts; the others are marked as again.
        F.expr("min_by(start * 256L + windows, doc_id) FILTER (WHERE NOT again)").alias("span"),
    )


def _later_copies(found: DataFrame, first: DataFrame) -> DataFrame:
    """Every segment but the earliest of its content."""
    first = first.select("anchor", "content", F.col("doc_id").alias("first_doc"))
    return (
        found.join(first, ["anchor", "content"]).where(F.col("again") | (F.col("doc_id") > F.col("first_doc")))
        .select("doc_id", "start", "windows")
    )


def _later_windows(single: DataFrame) -> DataFrame:
    """Every single window but the earliest of its content."""
    place = F.struct("doc_id", "start")
    first = single.groupBy("content").agg(F.min(place).alias("first"))
    return single.join(first, "content").where(place > F.col("first")).select("doc_id", "start", F.lit(1).alias("windows"))


def repeated_windows(spark: SparkSession, docs: DataFrame, n: int = WINDOW) -> DataFrame:
    """Runs of windows that stand earlier too: doc_id, start (word, from 0), windows (how many in a row)."""
    docs = docs.where("doc_id IS NOT NULL")
    found = docs.select("doc_id", "text").mapInArrow(_list_segments(n), _SEGMENTS)
    contents = written(spark, _first_copies(found), "segments")
    shared = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1")
    shared = written(spark, contents.join(shared, "anchor").select("anchor", "contents", "doc_id", "span"), "shared-anchors")
    few, many = (shared.where(x) for x in (F.col("contents") <= ANCHOR_CONTENTS, F.col("contents") > ANCHOR_CONTENTS))
    shard = F.pmod(F.xxhash64("anchor"), F.lit(max(1, few.count() // SHARD_SEGMENTS)))

    def with_text(segments: DataFrame) -> DataFrame:
        lists = segments.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_list(F.struct("span", shard.alias("shard"))).alias("_held"))
        # All columns of docs stay, so that this join and the one that drops the words share one shuffle of the texts.
        return docs.join(lists, F.col("doc_id") == F.col("_of")).select(*docs.columns, F.col("_held.span").alias("spans"), F.col("_held.shard").alias("shards"))

    passages = with_text(few).mapInArrow(_cut_passages(n, False), "shard bigint, passage string, doc_id bigint, start int")
    repeats = _later_copies(found, contents.where("copies > 1")).union(
        passages.groupBy("shard").applyInArrow(_search_shard(n), "doc_id bigint, start int, windows int"))
    if many.take(1):
        repeats = repeats.union(_later_windows(
            with_text(many).mapInArrow(_cut_passages(n, True), "content bigint, doc_id bigint, start int")))
    return repeats


def remove_repeats(spark: SparkSession, docs: DataFrame, n: int = WINDOW, carry: tuple[str, ...] = ()) -> DataFrame:
    """Drop each word covered by a window of ``n`` words that also starts earlier in the corpus.

    Earlier means in a document of smaller doc_id, or before in the same document; windows are judged on the input,
    not on what is left of it.  Returns doc_id, the columns in ``carry``, ``kept`` (the words left, joined by one
    space), ``n_words`` and ``n_removed``.  A null text has no words, a text of fewer than ``n`` words loses none,
    rows that share a doc_id never count as earlier than each other, and rows without a doc_id, which have no place
    in the order, are left out.
    """
    columns = ["doc_id", *(c for c in carry if c != "doc_id")]
    docs = docs.select(*dict.fromkeys([*columns, "text"])).where("doc_id IS NOT NULL")
    spans = repeated_windows(spark, docs, n).groupBy(F.col("doc_id").alias("_of")).agg(
        F.collect_list(F.expr("start * 256L + windows")).alias("spans"))
    types = {f.name: f.dataType.simpleString() for f in docs.schema}
    return docs.join(spans, F.col("doc_id") == F.col("_of"), "left").select(*docs.columns, "spans").mapInArrow(
        _drop_words(n, columns), ", ".join([*(f"`{c}` {types[c]}" for c in columns), "kept string, n_words bigint, n_removed bigint"]))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document after substring dedup: word counts and the digest of the words kept."""
    kept = remove_repeats(spark, read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
