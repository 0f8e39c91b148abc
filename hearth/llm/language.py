"""Language identification by rank-order profiles: compare a text's most frequent letter groups with each language's.

A profile lists the ``PROFILE`` most frequent groups of one to three characters, most frequent first.  A text's
distance to a language is the sum, over its own profile, of how far each group is out of place in the language's.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.tables import read_table
from hearth.llm.words import slices

PROFILE = 300
#: Of the labelled documents, one in so many is held out of the profiles.
FOLDS = 5
#: Texts are counted in pieces of this many characters, which bounds memory and changes no count.
PIECE = 1_000_000

_SPACE = 32


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_groups(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The groups of one to three characters and their counts; everything but letters counts as a space."""
    groups, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    text = f" {text.lower()} "
    for at in range(0, len(text), PIECE):
        seen = min(at, 2)  # characters of the piece before, with which groups may begin
        codes = np.frombuffer(text[at - seen : at + PIECE].encode("utf-32-le"), dtype="<u4").astype(np.int64)
        codes = np.where(_letters()[codes], codes, _SPACE)
        pairs = codes[:-1] << 21 | codes[1:]
        # A group of two or three is kept where it has no two spaces in a row.
        apart = (codes[:-1] != _SPACE) | (codes[1:] != _SPACE)
        single, double = codes[seen:], slice(max(seen - 1, 0), None)
        found = [single[single != _SPACE], pairs[double][apart[double]], (pairs[:-1] << 21 | codes[2:])[apart[:-1] & apart[1:]]]
        new, often = np.unique(np.concatenate(found), return_counts=True)
        groups, counts = _add(np.concatenate([groups, new]), np.concatenate([counts, often])) if groups.size else (new, often)
    return groups, counts


def _add(groups: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    groups, place = np.unique(groups, return_inverse=True)
    return groups, np.bincount(place, weights=counts, minlength=groups.size).astype(np.int64)


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for part in slices(batch):
            rows = pd.DataFrame({"lang": part.column("lang").to_pylist(), "text": part.column("text").to_pylist()})
            for lang, texts in rows.groupby("lang")["text"]:
                new = letter_groups("\n".join(texts))
                totals[lang] = _add(*map(np.concatenate, zip(totals[lang], new))) if lang in totals else new
        for lang, (groups, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * groups.size, pa.string()), pa.array(groups), pa.array(counts)], names=["lang", "letters", "n"])


def learn_profiles(labelled: DataFrame) -> pd.DataFrame:
    """lang, letters and place (from 0) of the most frequent groups of each language, counted over all labelled texts."""
    texts = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = texts.mapInArrow(_count_groups, "lang string, letters bigint, n bigint").groupBy("lang", "letters").agg(F.sum("n").alias("n"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "letters"))
    # PROFILE rows for each language: small enough for every task.  The plain limit lets Spark cut each task's own ranking first.
    top = counts.withColumn("number", number).where(F.col("number") <= PROFILE)
    return top.select("lang", "letters", (F.col("number") - 1).alias("place")).toPandas()


def predict(docs: DataFrame, profiles: pd.DataFrame) -> DataFrame:
    """doc_id, lang_pred and score (1: every group in place) of every document.

    A text without a letter, or null, is ``und`` with score 0, as is every text if no profile was learned.
    """
    langs = sorted(profiles["lang"].unique())
    known = np.unique(profiles["letters"].to_numpy(dtype=np.int64))
    places = np.full((known.size + 1, len(langs)), PROFILE, dtype=np.int64)  # the last row: in no profile
    for number, lang in enumerate(langs):
        own = profiles[profiles["lang"] == lang]
        places[np.searchsorted(known, own["letters"]), number] = own["place"]

    def guess(text: str | None) -> tuple[str, float]:
        groups, counts = letter_groups(text or "")
        if not groups.size or not langs:
            return "und", 0.0
        top = groups[np.lexsort((groups, -counts))[:PROFILE]]
        at = np.minimum(np.searchsorted(known, top), known.size - 1)
        rows = places[np.where(known[at] == top, at, known.size)]
        missing = rows == PROFILE
        distance = np.where(missing, PROFILE, np.abs(rows - np.arange(top.size)[:, None])).sum(0)
        best = int(distance.argmin())
        return langs[best], 1 - float(distance[best]) / (PROFILE * top.size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [guess(text) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles of the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, profiles).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
