"""Web archives (WARC) compressed record by record with a shared Zstandard dictionary.

Small records compress badly alone, and large frames cannot be read one record at a time.  A dictionary built from
some of the records serves both: it stands in a skippable frame at the head of every archive, and each record is a
frame of its own that uses it.  Pages with equal content are stored once; the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.tables import new_folder, read_table, written

#: First bytes of the frame that holds the dictionary, by the convention for .warc.zst files.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: The dictionary is built from so many pages, chosen by a hash of their id, and so many characters of each.
SAMPLE_PAGES = 1_000
SAMPLE_CHARACTERS = 8_000
#: Payloads shorter than this are always stored in full.
MIN_REVISIT_BYTES = 0
READ_BYTES = 1 << 20
#: An archive that has reached this size is closed.
ARCHIVE_BYTES = 1 << 30

_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url:
        headers["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{_ID}{refers_to}>", "WARC-Profile": _PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """What :func:`record` wrote; the digest of a stored payload is computed anew."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(text) if (text := headers.get(name, "").strip("<>").removeprefix(_ID)) else None
    found = {"page_id": number("WARC-Record-ID"), "record_type": headers["WARC-Type"], "refers_to": number("WARC-Refers-To")}
    if headers["WARC-Type"] == "revisit":
        length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
        return found | {"payload_bytes": length, "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"), "payload": None}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return found | {"payload_bytes": len(payload), "payload_digest": digest, "payload": payload}


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples' own text where they are too few or too alike to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"WARC/1.1"


def _write_archives(folder: str, dictionary: bytes, date: str):
    """Write the records of a task to archives of its own and report their paths; a full one is closed and a new one begun."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        store, root = fs.FileSystem.from_uri(folder)
        # A task that runs again writes a new file; only paths that a finished task reports are ever read.
        out = None

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": [count]})

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    path, count = f"archive-{uuid.uuid4().hex}.warc.zst", 0
                    store.create_dir(root)
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                page_id, url, html, refers_to = (v.as_py() for v in row)
                out.write(compressor.compress(record(page_id, url, (html or "").encode(), refers_to, date)))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    yield close()
                    out = None
        if out is not None:
            yield close()
    return run


def read_archive(uri: str) -> Iterator[dict]:
    """The records of one archive, read in chunks and decompressed one by one."""
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_stream(path, compression=None) as file:
        magic, size = struct.unpack("<II", file.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{uri} does not begin with a dictionary frame")
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
        data = file.read(READ_BYTES)
        while data:
            frame, parts = decompressor.decompressobj(), []
            while not frame.eof:
                if not data and not (data := file.read(READ_BYTES)):
                    raise EOFError(f"{uri} ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data
            yield parse_record(b"".join(parts))
            data = data or file.read(READ_BYTES)


def _read_archives(payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                rows, held = [], 0
                for row in read_archive(uri):
                    held += row["payload_bytes"]
                    rows.append(row if payloads else row | {"payload": None})
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def write_archives(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html); returns path and records of each archive.

    ``folder`` is a URI or path that all executors reach (default: a new one in the session's shared folder).  Of
    pages with equal content, that of smallest page_id is stored and the others refer to it.  A null html is an empty
    payload; a null page_id is stored as it is, never referred to; repeated rows give repeated records.
    """
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes")).where(
        f"page_id IS NOT NULL AND bytes >= {MIN_REVISIT_BYTES}").distinct()
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    revisits = digests.join(first, "digest").where("page_id > refers_to").select(F.col("page_id").alias("_of"), F.col("digest").alias("_digest"), "refers_to")
    own = (F.col("page_id") == F.col("_of")) & (F.sha1(payload) == F.col("_digest"))
    sample = pages.select("page_id", "url", F.substring(payload, 1, SAMPLE_CHARACTERS).alias("html")).orderBy(F.xxhash64("page_id")).limit(SAMPLE_PAGES)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = build_dictionary([record(r.page_id, r.url, r.html.encode(), None, date) for r in sample.toLocalIterator()])
    folder = folder or new_folder(spark, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    rows = pages.join(revisits, own, "left").select("page_id", "url", "html", "refers_to")
    return written(spark, rows.mapInArrow(_write_archives(folder, dictionary, date), "path string, records bigint"), "archive-list")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives listed in ``path``: ids, type, digest and length of the full payload, and the
    payload itself where it is stored and asked for."""
    files = archives.select("path").distinct()
    return files.repartition(max(1, files.count())).mapInArrow(_read_archives(payloads), _RECORDS)


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and list their records."""
    return read_archives(write_archives(spark, read_table(spark, folder, "pages")), payloads=False).drop("payload")
