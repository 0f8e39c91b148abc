"""Byte-level BPE: encode texts to token ids by a finite-state transducer, and decode ids back.

Merging pairs by rank gives the one token sequence in which every two neighbours would stay as they are if their text
were merged alone.  That can be checked from left to right, so encoding is a transducer over bytes.  Its states hold
every way the bytes just read can still become tokens; they are made when first reached, like those of a lazy regular
expression matcher.  A token leaves as soon as all ways agree on it, which takes no more lookahead than the longest
token.
"""

from __future__ import annotations

import base64
import codecs
import functools
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from hearth.llm.tables import read_table
from hearth.llm.words import slices

#: How texts are split before merging; the pattern belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts of ASCII characters alone, where Python's own engine is faster.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: States that a Python worker remembers before it starts afresh, and encoded pieces before it sets them aside.
MAX_STATES = 240_000
MAX_PIECES = 100_000
DECODE_TOKENS = 10_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and rank of each line of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class Transducer:
    """Encodes one piece of text at a time; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:i] for token in ranks for i in range(1, len(token))}
        self.edges: dict[int, tuple[list, list]] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self._start_afresh()

    def _start_afresh(self) -> None:
        # A state: the token that left last, and the open ways, each of tokens not sent yet and bytes of an unfinished one.
        start = (None, (((), b""),))
        self.states, self.numbers, self.ends = [start], {start: 0}, [b""]
        self.moves: dict[int, tuple[int, bytes]] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes the token."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _sides(self, number: int) -> tuple[list, list]:
        """What stands at the token's left and at its right end while it is merged, each with the rank that ends it."""
        if number not in self.edges:
            sides = []
            for side in (0, 1):
                token, until = self.tokens[number], len(self.ranks)
                sides.append([(token, until)])
                while len(token) > 1:
                    token, until = self._halves(token)[side], self.ranks[token]
                    sides[-1].append((token, until))
            self.edges[number] = tuple(sides)
        return self.edges[number]

    def fits(self, before: int, token: int) -> bool:
        """Whether two neighbours stay apart: no merge across their border comes before both sides have moved on.

        Of equal ranks the leftmost merge comes first.
        """
        key = (before, token)
        if key not in self.neighbours:
            self.neighbours[key] = self._stay_apart(self._sides(before)[1], self._sides(token)[0])
        return self.neighbours[key]

    def _stay_apart(self, lefts: list, rights: list) -> bool:
        rank = self.ranks.get
        for left, left_until in lefts:
            for right, right_until in rights:
                across = rank(left + right)
                if across is not None and across < left_until and across <= right_until:
                    return False
        return True

    def compile(self, state: int, byte: int) -> tuple[int, bytes]:
        """The state after reading the byte, and the ids that all its open ways agree on."""
        last, ways = self.states[state]
        after, agreed, read = [], (), bytes((byte,))
        beginnings, rank, neighbours = self.beginnings, self.ranks.get, self.neighbours.get
        for waiting, part in ways:
            part += read
            if part in beginnings:
                after.append((waiting, part))
            token = rank(part)
            if token is not None:
                before = waiting[-1] if waiting else last
                if before is None or (fit := neighbours((before, token))) or (fit is None and self.fits(before, token)):
                    after.append((waiting + (token,), b""))
        if all([waiting for waiting, _ in after]):
            agreed = os.path.commonprefix([waiting for waiting, _ in after])
            if agreed:
                last, after = agreed[-1], [(waiting[len(agreed) :], part) for waiting, part in after]
            if all([waiting for waiting, _ in after]):
                last = None  # no way continues from it any more
        new = (last, tuple(after))
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
            self.ends.append(_ids(next(waiting for waiting, part in after if not part)))
        self.moves[state << 8 | byte] = found = (number, _ids(agreed))
        return found

    def encode(self, piece: bytes) -> bytes:
        whole = self.ranks.get(piece)
        if whole is not None:
            return _ids((whole,))
        if len(self.states) > MAX_STATES:
            self._start_afresh()
        state, out, move = 0, b"", self.moves.get
        for byte in piece:
            state, sent = move(state << 8 | byte) or self.compile(state, byte)
            if sent:
                out += sent
        return out + self.ends[state]


def _ids(tokens: tuple[int, ...]) -> bytes:
    return b"".join(t.to_bytes(4, "little") for t in tokens)


class _Pieces(dict):
    """Ids of the pieces met lately; an unknown one is encoded when asked for.

    When there are too many, they are set aside, and those that are met again before the next time come back.
    """

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer
        self.aside: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_PIECES:
            self.aside = dict(self)
            self.clear()
        ids = self.aside.get(piece)
        if ids is None:
            ids = self.transducer.encode(piece.encode())
        self[piece] = ids
        return ids


@functools.lru_cache(maxsize=1)
def _pieces(rank_lines: bytes) -> _Pieces:
    """Kept by the Python worker, so that its next tasks find the states made so far."""
    return _Pieces(Transducer(read_ranks(rank_lines)))


class Decoder:
    """Decodes a stream of ids; a character whose bytes are split over tokens waits for its last byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        utf8 = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for at in range(0, ids.size, DECODE_TOKENS):
            yield utf8.decode(b"".join(map(self.tokens.__getitem__, ids[at : at + DECODE_TOKENS].tolist())))
        yield utf8.decode(b"", final=True)


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """A function that cuts a text into the pieces that ``pattern`` matches."""
    split = regex.compile(pattern).findall
    if pattern != PATTERN:
        return split
    split_ascii = re.compile(ASCII_PATTERN, re.ASCII).findall
    return lambda text: split_ascii(text) if text.isascii() else split(text)


def _encode_batches(rank_lines: bytes, pattern: str):
    """Replace the column text by ids; a null text is encoded as an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pieces = splitter(pattern), _pieces(rank_lines)
        for batch in batches:
            for part in slices(batch):
                ids = [b"".join(map(pieces.__getitem__, split(text or ""))) for text in part.column("text").to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                column = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), column], names=["doc_id", "ids"])
    return run


def _decode_batches(rank_lines: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(read_ranks(rank_lines))
        for batch in batches:
            texts = ["".join(decoder.decode(_row(batch.column("ids"), i))) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])
    return run


def _row(lists: pa.ListArray, i: int) -> np.ndarray:
    return lists[i].values.to_numpy() if lists[i].is_valid else np.empty(0, np.int32)


def _digest_batches(rank_lines: bytes, pattern: str):
    """Encode, decode again, and add the digests of both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(read_ranks(rank_lines))
        for batch in _encode_batches(rank_lines, pattern)(batches):
            counts, coded, decoded = [], [], []
            for i in range(batch.num_rows):
                ids, text = _row(batch.column("ids"), i), hashlib.sha256()
                for chunk in decoder.decode(ids):
                    text.update(chunk.encode())
                counts.append(ids.size)
                coded.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                decoded.append(text.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def _lines(folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, folder: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """doc_id and ids (array of int) of every document, by the rank file in ``folder`` (else ``$TOKENIZER_DIR``).

    No special tokens are recognised or added.  A null or empty text has no ids.
    """
    return docs.select("doc_id", "text").mapInArrow(_encode_batches(_lines(folder), pattern), "doc_id bigint, ids array<int>")


def decode(tokens: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id and text of every row of ``tokens`` (doc_id, ids); null ids give an empty text."""
    return tokens.select("doc_id", "ids").mapInArrow(_decode_batches(_lines(folder)), "doc_id bigint, text string")


def tokenize(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id, ids, n_tokens, and digests of the ids and of the text decoded from them, to check a round trip by."""
    return docs.select("doc_id", "text").mapInArrow(
        _digest_batches(_lines(folder), PATTERN), "doc_id bigint, ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    return tokenize(read_table(spark, folder, "documents")).drop("ids")
