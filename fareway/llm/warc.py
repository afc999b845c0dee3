"""WARC archives: writing pages, normalising whole-file gzip streams, and reading by offset.

An archive that was compressed as one gzip stream can only be read from its start. The normaliser
inflates such a file once, writes every record as a gzip member of its own, and leaves a sidecar index
with each member's offset and length, so that any record can be read alone afterwards.

Files are reached through pyarrow's file systems, so the folder may be a local or shared path or any
URI that pyarrow opens. Every attempt of a task writes files under new names, and only the names that
a finished task reports are read again, so a lost executor leaves no half-written archive behind.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.session import work_path

BLOCK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def with_revisits(pages: DataFrame, *, min_bytes: int = 1000, id_column: str = "page_id", html: str = "html") -> DataFrame:
    """Pages as records: id, payload, its digest, and the page with the same payload it refers to.

    Of the pages with equal payloads of at least ``min_bytes``, the largest id keeps the payload and
    ``refers_to`` of the others names it. A null payload is empty. Rows with a null id are kept.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    records = pages.select(F.col(id_column).alias("id"), F.col("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = records.where(F.length("payload") >= min_bytes)
    # only payloads that occur twice or more; stored, so that the planner knows the table's size
    repeated = large.groupBy("digest").agg(F.count("*").alias("n"), F.max("id").alias("first")).where("n > 1").drop("n")
    path = work_path(pages.sparkSession, "repeated-payloads")
    repeated.write.parquet(path)
    joined = records.join(pages.sparkSession.read.parquet(path), "digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("first") != F.col("id"), F.col("first"))).drop("first")


def record_bytes(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, with the payload's length, but no payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_header(stream: BinaryIO) -> dict[str, str] | None:
    """Header fields of the next record, with lower-case names; None at the end of the stream."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record begins with {line[:40]!r}")
    fields = {"version": line.decode().strip()}
    while (line := stream.readline().decode("utf-8", "replace").strip()):
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    return fields


def write_whole_streams(records: DataFrame, folder: str, *, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write records (see ``with_revisits``) to WARC files of one gzip stream each, one per task.

    Returns the files' paths. Stored before it returns, so each file is written once.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        name, out = f"{base}/whole-{uuid.uuid4().hex}.warc.gz", None
        packer = zlib.compressobj(wbits=31)
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(name, compression=None)
                refers_to = None if pd.isna(row.refers_to) else row.refers_to
                out.write(packer.compress(record_bytes(row.id or "", row.url, row.payload, row.digest, refers_to, date)))
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pd.DataFrame({"path": [name]})

    rows = records.select(F.col("id").cast("string").alias("id"), "url", "payload", "digest", F.col("refers_to").cast("string").alias("refers_to"))
    return rows.mapInPandas(write, "path string").checkpoint()


def normalise_stream(source: BinaryIO, target: BinaryIO) -> Iterator[tuple[int, int, str]]:
    """Copy a WARC stream record by record; yields each new member's offset, length and record id."""
    offset = 0
    while (fields := read_header(source)) is not None:
        packer = zlib.compressobj(wbits=31)
        names = {k: v for k, v in fields.items() if k != "version"}
        head = "".join([fields["version"], "\r\n", *(f"{k}: {v}\r\n" for k, v in names.items()), "\r\n"]).encode()
        length = target.write(packer.compress(head))
        left = int(fields["content-length"])
        while left:
            block = source.read(min(left, BLOCK))
            if not block:
                raise ValueError("a record ends before its length")
            length += target.write(packer.compress(block))
            left -= len(block)
        length += target.write(packer.compress(b"\r\n\r\n") + packer.flush())
        yield offset, length, fields.get("warc-record-id", "")
        offset += length


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite WARC gzip files (column ``path``) with one member per record and a sidecar index.

    The index stands beside the archive, named ``<archive>.idx``, with a line ``offset length id`` per
    record. Returns the new archives' paths; a file is read and written by one task in blocks of 1 MB.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"]:
                store.create_dir(base, recursive=True)
                name = f"{base}/records-{uuid.uuid4().hex}.warc.gz"
                with store.open_input_stream(path, compression=None) as packed, gzip.GzipFile(fileobj=packed) as source, \
                        store.open_output_stream(name, compression=None) as target, store.open_output_stream(f"{name}.idx") as index:
                    for entry in normalise_stream(source, target):
                        index.write("{} {} {}\n".format(*entry).encode())
                yield pd.DataFrame({"path": [name]})

    return files.mapInPandas(rewrite, "path string").checkpoint()


def parse_member(member: bytes) -> tuple:
    """Values of RECORDS of one gzip member."""
    data = zlib.decompress(member, wbits=31)
    lines, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])}
    head, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    name = lambda field: fields[field][len("<urn:page:") : -1] or None if field in fields else None
    size = next(int(line.split(b":")[1]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length"))
    revisit = fields["warc-type"] == "revisit"
    return (name("warc-record-id"), fields["warc-type"], name("warc-refers-to"), fields["warc-payload-digest"].removeprefix("sha1:"), size, None if revisit else payload)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Records of normalised archives (column ``path``), each read alone by its place in the index.

    ``payload`` is null for a revisit, whose digest and length are those of the full payload.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (path for batch in batches for path in batch["path"]):
            rows, size = [], 0
            with store.open_input_stream(f"{path}.idx") as index, store.open_input_file(path) as archive:
                for line in index.read().splitlines():
                    offset, length = map(int, line.split(b" ", 2)[:2])
                    rows.append(parse_member(archive.read_at(length, offset)))
                    size += len(rows[-1][-1] or b"")
                    if size > 16 * BLOCK:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names)

    return archives.mapInPandas(read, RECORDS)
