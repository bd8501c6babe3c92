"""Web pages written to WARC archives and read back with their digests checked.

Each record is one gzip member, so a reader can start at any record. A page
whose payload equals that of a page with a smaller key is written as a
``revisit`` record, which holds the HTTP headers and the digest but not the
payload. Archives go to the cluster's shared folder, one for each task.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlemart.llm.stored import checkpointed
from titlemart.operators.lookup import join_by_key
from titlemart.sources.sinks import run_dir

CHUNK = 1 << 20
LEAST_SHARED = 100
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def mark_revisits(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                  least: int = LEAST_SHARED) -> DataFrame:
    """(page_id, url, html, refers_to): ``refers_to`` is the smallest key with
    the same payload, for payloads of at least ``least`` bytes that occur under
    a smaller key; else NULL. Rows that repeat the smallest key are no revisits.
    """
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= least, F.sha2("html", 256)))
    firsts = (rows.where(F.col("digest").isNotNull()).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).select("digest", "first"))
    return join_by_key(rows, firsts, "digest").select(
        "page_id", "url", "html", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))


def _record(page_id: int | None, url: str | None, html: str, refers_to: int | None) -> bytes:
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z"]
    if url is not None:  # a line break in an address must not end its header
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%\x7f-\xa0  ]",
                                                 lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
             f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(marked: DataFrame, folder: str) -> DataFrame:
    """Write rows of ``mark_revisits`` to archives under ``folder``; one row
    (path, records) for each. A task that runs twice writes two files, of
    which only the listed one counts."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        path, n = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{base}/{path.rpartition('/')[2]}", compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                    out.write(_record(*(x.as_py() for x in row)))
                    n += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([n], pa.int64())})

    return checkpointed(marked.mapInArrow(write, "path string, records long"))


def gzip_members(stream) -> Iterator[bytes]:
    """The content of each gzip member of a stream, decompressed piece by piece."""
    rest = stream.read(CHUNK)
    while rest:
        member, pieces = zlib.decompressobj(31), []
        while not member.eof:
            if not rest and not (rest := stream.read(CHUNK)):
                raise ValueError("the archive ends inside a record")
            pieces.append(member.decompress(rest, CHUNK))
            rest = member.unconsumed_tail or member.unused_data
        yield b"".join(pieces)
        rest = rest or stream.read(CHUNK)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(member: bytes) -> dict:
    """One record's columns (see ``RECORD``) and its ``payload`` (None for a
    revisit). Raises ValueError if a length or a digest is wrong."""
    head, _, rest = member.partition(b"\r\n\r\n")
    warc = _fields(head)
    length = int(warc["Content-Length"])
    block = rest[:length]
    if len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{warc['WARC-Record-ID']}: the record's length is not its Content-Length")
    if f"sha256:{hashlib.sha256(block).hexdigest()}" != warc["WARC-Block-Digest"]:
        raise ValueError(f"{warc['WARC-Record-ID']}: the block does not match its digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    size, digest = int(_fields(http)["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = warc["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{warc['WARC-Record-ID']}: the payload does not match its length or digest")
    number = lambda name: int(m[0]) if (m := re.search(r"-?\d+(?=>$)", warc.get(name, ""))) else None
    uri = warc.get("WARC-Target-URI")
    return {"page_id": number("WARC-Record-ID"), "record_type": warc["WARC-Type"], "payload_bytes": size,
            "url": uri and re.sub("(%[0-9A-F]{2})+", lambda m: bytes.fromhex(m[0].replace("%", "")).decode(), uri),
            "refers_to": number("WARC-Refers-To"), "payload_digest": digest, "payload": None if revisit else payload}


def read_archives(archives: DataFrame) -> DataFrame:
    """One row (see ``RECORD``) for each record of the archives in column
    ``path``, read one after the other with lengths and digests checked."""
    names = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, at = fs.FileSystem.from_uri(path)
                rows = []
                with store.open_input_stream(at, compression=None) as stream:
                    for member in gzip_members(stream):
                        record = parse_record(member)
                        rows.append([record[c] for c in names])
                        if len(rows) == 5_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return archives.select("path").mapInArrow(read, RECORD)


def archive_pages(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """Archive every page and return what reading the archives back gives, one
    row for each page (see ``RECORD``). NULL html is an empty payload; repeated
    rows give repeated records; an empty table gives no rows.
    """
    folder = run_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(mark_revisits(pages, least=least), folder))
