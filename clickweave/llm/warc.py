"""Web archives (WARC) with a two-level index of captures.

Each task writes its pages as separately compressed records of one file. The
captures are sorted by URL, host names reversed, and packed into compressed blocks
of lines. A small directory holds the first key of each block: a lookup
binary-searches it, reads the blocks that can hold the URL, then reads only the
byte ranges of the records. Paths may be in any store that Arrow opens.
"""

from __future__ import annotations

import base64
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha1
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.session import materialize

MIN_REVISIT_BYTES = 1000
BLOCK_LINES = 3000
#: The directory has at most about this many blocks: they get longer in larger archives.
MAX_BLOCKS = 50_000
_KEY_CHARS = 128
_DIRECTORY = "directory.json.gz"
_FILE_BYTES = 1 << 30
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_uri(record_id: int | None) -> str:
    return f"<urn:page:{'' if record_id is None else record_id}>"


def _id_of(uri: str) -> int | None:
    digits = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def write_record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, n_bytes: int,
                 refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit (``payload`` None) without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    head = {"WARC-Type": "revisit" if payload is None else "response", "WARC-Record-ID": _record_uri(page_id),
            "WARC-Date": date, "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(payload or b"")}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="%:/?#[]@!$&'()*+,;=~")
    if payload is None:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _record_uri(refers_to)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", http, payload or b"", b"\r\n\r\n"])) + packer.flush()


def read_record(packed: bytes) -> dict:
    """A record's page id, type, URL, payload (None in revisits), and the full payload's size and digest."""
    head, _, rest = zlib.decompress(packed, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    is_revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if not is_revisit and sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return {"page_id": _id_of(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
            "url": fields.get("WARC-Target-URI"), "payload": None if is_revisit else payload,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest,
            "refers_to": _id_of(fields["WARC-Refers-To"]) if is_revisit else None}


def url_key(url: str | None) -> str:
    """A URL's sort key: host names from the right, then port, path and query, in lower case."""
    try:
        parts = urlsplit(quote(url or "", safe="%:/?#[]@!$&'()*+,;=~").lower())
        host, port = parts.hostname or "", parts.netloc.rpartition("@")[2].partition(":")[2]
    except ValueError:  # such as an unclosed bracket
        return f")/{(url or '').lower()}".replace("\n", " ")
    return f"{','.join(reversed(host.split('.')))}{':' * bool(port)}{port}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}"


@dataclass(frozen=True)
class Archive:
    """Where an archive lies, and its directory: (first key, index file, offset, length) of each block, sorted."""

    path: str
    directory: tuple[tuple[str, str, int, int], ...]


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _classified(pages: DataFrame) -> DataFrame:
    """Pages with their payload's digest and size, and the record that a revisit refers to."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                          F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("n_bytes"))
    copies = (hashed.where(F.col("n_bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    is_copy = F.coalesce(F.col("original") != F.coalesce("page_id", F.col("original") - 1), F.lit(False))
    return (hashed.join(copies, "digest", "left")
            .select("page_id", "url", F.when(~is_copy, F.col("payload")).alias("payload"), "digest", "n_bytes",
                    F.when(is_copy, F.col("original")).alias("refers_to")))


def write_archive(pages: DataFrame, path: str, date: str) -> Archive:
    """Write ``page_id``, ``url`` and ``html`` of every page as records below ``path``, and index them.

    Of pages with equal contents of 1000 bytes or more, the one with the largest id
    is stored; the others refer to it. Null pages are empty. Repeated rows are
    records of their own; other columns are ignored. A task that runs again
    writes a new file, and the index names only files of tasks that ended.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(path)
        store.create_dir(folder, recursive=True)
        out, name = None, ""
        for batch in batches:
            rows = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or out.tell() >= _FILE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                page_id, url = row[:2]
                record, offset = write_record(*row, date), out.tell()
                out.write(record)
                rows.append((url_key(url), page_id, name, offset, len(record)))
            yield pa.RecordBatch.from_pylist([dict(zip(("key", "page_id", "file", "offset", "length"), r, strict=True)) for r in rows],
                                             schema=captures)
        if out is not None:
            out.close()

    captures = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()),
                          ("offset", pa.int64()), ("length", pa.int64())])
    # Written once: running the tasks again would name other files.
    written = materialize(_classified(pages).mapInArrow(
        write, "key string, page_id long, file string, offset long, length long"), "captures")
    lines = max(BLOCK_LINES, written.count() // MAX_BLOCKS)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(path)
        name, out, held, blocks = f"index-{uuid.uuid4().hex}.gz", None, [], []

        def flush() -> None:
            packed, offset = zlib.compress("\n".join(map(json.dumps, held)).encode()), out.tell()
            out.write(packed)
            blocks.append({"first": held[0][0][:_KEY_CHARS], "file": name, "offset": offset, "length": len(packed)})
            held.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out = out or store.open_output_stream(f"{folder}/{name}", compression=None)
                held.append(row)
                if len(held) >= lines:
                    flush()
        if held:
            flush()
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist(blocks)

    order = ["key", "file", "offset"]
    directory = (written.repartitionByRange(*order).sortWithinPartitions(*order)
                 .mapInArrow(index, "first string, file string, offset long, length long"))
    archive = Archive(path, tuple(sorted(tuple(r) for r in directory.collect())))
    store, folder = _store(path)
    store.create_dir(folder, recursive=True)
    with store.open_output_stream(f"{folder}/{_DIRECTORY}", compression="gzip") as f:
        f.write(json.dumps(archive.directory).encode())
    return archive


def open_archive(path: str) -> Archive:
    """An archive written earlier."""
    store, folder = _store(path)
    with store.open_input_stream(f"{folder}/{_DIRECTORY}", compression="gzip") as f:
        return Archive(path, tuple(map(tuple, json.loads(f.read()))))


def read_captures(archive: Archive, urls: DataFrame, url: str = "url") -> DataFrame:
    """The records of every capture of the given URLs, read back from the archive.

    Returns ``page_id``, ``record_type``, ``url``, ``payload``, ``payload_bytes``,
    ``payload_digest`` and ``refers_to``. A repeated URL counts once, an unknown one gives no row,
    and a null URL stands for pages stored without one.
    """
    firsts = [b[0] for b in archive.directory]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, blocks = [], []
            for key in map(url_key, batch.column(0).to_pylist()):
                cut = key[:_KEY_CHARS]
                for block in range(max(0, bisect_left(firsts, cut) - 1), bisect_right(firsts, cut)):
                    keys.append(key)
                    blocks.append(block)
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(keys, pa.string())], ["block", "key"])

    def read_index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(archive.path)
        held, captures = -1, {}
        for batch in batches:
            rows = []
            for block, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if block != held:
                    _, file, offset, length = archive.directory[block]
                    with store.open_input_file(f"{folder}/{file}") as f:
                        text = zlib.decompress(f.read_at(length, offset)).decode()
                    held, captures = block, {}
                    for line in map(json.loads, text.split("\n")):
                        captures.setdefault(line[0], []).append(line[2:])
                rows += captures.get(key, [])
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in
                                              enumerate((pa.string(), pa.int64(), pa.int64()))], ["file", "offset", "length"])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(archive.path)
        name, f = "", None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file != name:
                    name, f = file, store.open_input_file(f"{folder}/{file}")
                rows.append(read_record(f.read_at(length, offset)))
                if len(rows) >= 500:
                    yield pa.RecordBatch.from_pylist(rows, schema=records)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema=records)

    records = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("payload", pa.binary()),
                         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
    blocks = urls.select(F.col(url).alias("url")).mapInArrow(find, "block int, key string").distinct()
    places = (blocks.repartition("block").sortWithinPartitions("block")
              .mapInArrow(read_index, "file string, offset long, length long"))
    # Neighbouring records are read by one task, and a large file by several.
    return (places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, "page_id long, record_type string, url string, payload binary, payload_bytes long, "
                              "payload_digest string, refers_to long"))
