"""Writing pages as WARC archives, and reading archives back.

The writer is deterministic: the same pages, shard count and capture time
give the same files, byte for byte.

1. Pages are dealt into shards by ranges of their id.  The limits come from
   the bytes in fixed cells of the id range, so shards are about equally large.
2. A payload that an earlier page has too is not written again: a short
   revisit record refers to it.  Which pages those are is found from digests,
   and travels to the writer as rows that sort just before their page.
3. Each task streams its pages in order of id into gzip members, one a
   record, and begins a new file when one reaches ``file_bytes``.
4. Files are written under temporary names.  What a task wrote becomes known
   through the manifest alone, so files of lost or repeated tasks are never
   published.  Then the listed files get their final names, and the manifest
   is written last.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import rows_of, to_batches
from ledgerline.session import checkpoint_root, ship_package

#: Compressed bytes after which a file is closed, and the shortest payload that is not repeated.
FILE_BYTES, LEAST_REPEATED = 1 << 30, 100
CAPTURED = "1970-01-01T00:00:00Z"
#: Cells of the id range for each shard.
CELLS = 64
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SPACE = re.compile(r"[\x00-\x20\x7f]")
_ARCHIVE = [("name", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def _record(kind: str, headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """One archive record as a gzip member."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{name}: {value}" for name, value in headers if value is not None),
             f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ':'.join(map(str, parts)))}>"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, repeat: int, captured: str) -> bytes:
    """A response record, or a revisit record if the page ``refers_to`` another one."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [("WARC-Date", captured), ("WARC-Target-URI", url and _SPACE.sub(lambda m: f"%{ord(m[0]):02X}", url)),
               ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response"), ("Page-ID", page_id)]
    if refers_to is None:
        return _record("response", [("WARC-Record-ID", _record_id(page_id, digest, repeat)), *headers], http + payload)
    revisit = [("WARC-Record-ID", _record_id(page_id, digest, repeat, "revisit")), ("WARC-Refers-To", _record_id(refers_to, digest, 0)),
               ("WARC-Profile", REVISIT), ("Refers-To-Page-ID", refers_to)]
    return _record("revisit", [*revisit, *headers], http)


class _Archive:
    """A file that is being written under a temporary name."""

    def __init__(self, folder: str, name: str, captured: str):
        self.name, self.temporary = name, f"_temporary/{name}.{uuid.uuid4().hex}"
        files, path = _file_system(folder)
        self.stream = files.open_output_stream(f"{path}/{self.temporary}", compression=None)
        self.records, self.bytes, self.digest = 0, 0, hashlib.sha256()
        self.add(_record("warcinfo", [("WARC-Record-ID", _record_id(name)), ("WARC-Date", captured), ("WARC-Filename", name),
                                      ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n"), 0)

    def add(self, record: bytes, pages: int = 1) -> None:
        self.stream.write(record)
        self.digest.update(record)
        self.bytes += len(record)
        self.records += pages

    def close(self) -> tuple:
        self.stream.close()
        return self.name, self.temporary, self.records, self.bytes, self.digest.hexdigest()


def _written(rows: Iterator[tuple], folder: str, file_bytes: int, captured: str) -> Iterator[tuple]:
    """Write sorted rows (shard, page_id, digest, first page with that payload, url, html) and list the finished files."""
    archive, shard, number, key, first, repeat = None, None, 0, None, None, 0
    for own_shard, page_id, digest, repeated, url, html in rows:
        if (page_id, digest) != key:
            key, first, repeat = (page_id, digest), None, 0
        if html is None:
            first = repeated
            continue
        if archive and (own_shard != shard or archive.bytes >= file_bytes):
            yield archive.close()
            archive, number = None, number + 1 if own_shard == shard else 0
        if archive is None:
            shard = own_shard
            archive = _Archive(folder, f"pages-{shard:06d}-{number:04d}.warc.gz", captured)
        # Of equal pages with one id, the first is the response and the others refer to it.
        archive.add(page_record(page_id, url, html, None if first == page_id and not repeat else first, repeat, captured))
        repeat += 1
    if archive:
        yield archive.close()


def _shards(pages: DataFrame, shards: int) -> tuple[DataFrame, Column]:
    """The shard of each cell of the id range, and the cell of a row with ``page_id`` and ``digest``.

    The table has at most ``CELLS`` rows a shard, and twice as many for pages
    without an id, which are dealt by digest.
    """
    low, high = pages.agg(F.min("page_id").cast("double"), F.max("page_id").cast("double")).first()
    cells = shards * CELLS
    width = ((high or 0) - (low or 0) + 1) / cells
    cell = F.coalesce(F.floor((F.col("page_id") - F.lit(low or 0.0)) / F.lit(width)), -1 - F.pmod(F.crc32("digest"), F.lit(cells)))
    sizes = pages.groupBy(cell.alias("cell")).agg(F.sum(F.col("size") + 500).alias("bytes"))
    before = F.sum("bytes").over(Window.orderBy("cell")) - F.col("bytes")
    total = F.sum("bytes").over(Window.partitionBy())
    return sizes.select("cell", F.floor(before * shards / total).cast("int").alias("shard")), cell


def write_pages(pages: DataFrame, folder: str, shards: int | None = None, file_bytes: int = FILE_BYTES, captured: str = CAPTURED) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in a new ``folder``; returns the manifest.

    The manifest lists ``name``, ``records``, ``bytes`` and ``sha256`` of each
    file and is kept in the folder's ``manifest``.  ``shards`` is the number
    of shuffle partitions unless given.  Null html counts as empty.  Of equal
    payloads of at least 100 bytes the one with the smallest id is written,
    others refer to it; among pages that all lack an id each is written.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", html.alias("html")).withColumn("digest", F.sha2("html", 256))
    known = pages.select("page_id", "digest", F.octet_length("html").alias("size")).checkpoint()
    repeated = (known.where(F.col("size") >= LEAST_REPEATED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
                .where("pages > 1 and first is not null").select("digest", "first"))
    marks = known.select("page_id", "digest").join(repeated, "digest").distinct()
    ranges, cell = _shards(known, shards)
    rows = (pages.select("page_id", "digest", F.lit(None).cast("long").alias("first"), "url", "html")
            .unionByName(marks, allowMissingColumns=True).withColumn("cell", cell).join(F.broadcast(ranges), "cell")
            .select("shard", "page_id", "digest", "first", "url", "html")
            .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "page_id", "digest", F.col("html").isNotNull(), "url"))
    files, path = _file_system(folder)
    files.create_dir(f"{path}/_temporary")
    listed = rows.mapInArrow(lambda batches: to_batches(_written(rows_of(batches, 16), folder, file_bytes, captured), pa.schema(_ARCHIVE)),
                             "name string, temporary string, records long, bytes long, sha256 string").checkpoint()

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _file_system(folder)
        for batch in batches:
            for name, temporary in zip(batch["name"].to_pylist(), batch["temporary"].to_pylist(), strict=True):
                # A repeated task finds the file under its final name already.
                if files.get_file_info(f"{path}/{temporary}").type != fs.FileType.NotFound:
                    files.move(f"{path}/{temporary}", f"{path}/{name}")
            yield batch

    listed.mapInArrow(publish, listed.schema).drop("temporary").write.parquet(f"{folder}/manifest")
    # What is left was begun by tasks that were lost.
    files.delete_dir(f"{path}/_temporary")
    return spark.read.parquet(f"{folder}/manifest")


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of every record of an archive, one at a time."""
    with gzip.GzipFile(fileobj=stream) as lines:
        while version := lines.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no record begins with {version[:40]!r}")
            headers = {}
            while line := lines.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            yield headers, lines.read(int(headers["Content-Length"]))
            lines.read(4)


_PAGE = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
         ("payload_digest", pa.string()), ("archive", pa.string()), ("html", pa.binary())]


def _pages(folder: str, name: str, payloads: bool) -> Iterator[tuple]:
    files, path = _file_system(folder)
    with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
        for headers, block in read_records(stream):
            if headers["WARC-Type"] == "warcinfo":
                continue
            http, _, html = block.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
            digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
            response = headers["WARC-Type"] == "response"
            if response and (len(html), hashlib.sha256(html).hexdigest()) != (size, digest):
                raise ValueError(f"{name}: a payload of {headers.get('WARC-Target-URI')} differs from its digest")
            page_id, refers_to = (headers.get(k) and int(headers[k]) for k in ("Page-ID", "Refers-To-Page-ID"))
            yield page_id, headers.get("WARC-Target-URI"), headers["WARC-Type"], refers_to, size, digest, name, html if payloads and response else None


def read_pages(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per page in the archives that the manifest of ``folder`` lists.

    Returns ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, archive, html``.  Payloads are checked against their
    digests.  ``html`` is null on revisits, whose payload the page
    ``refers_to`` has, and everywhere without ``payloads``.  A task streams
    one file at a time.
    """
    ship_package(spark)
    names = spark.read.parquet(f"{folder}/manifest").select("name")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches((page for (name,) in rows_of(batches) for page in _pages(folder, name, payloads)), pa.schema(_PAGE))

    # With a count given, adaptive execution leaves each file a task of its own.
    return names.repartition(max(1, names.count()), "name").mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, archive string, html binary")
