"""Write pages as WARC archives, the same bytes on every run, and read them back.

Records are sorted by page id and dealt to shards whose bounds follow from the
payload bytes of a sample of pages. The sample is chosen by hash, so the same
pages always give the same shards. A shard's writer starts a new file
when the compressed size passes a limit. Headers and digests are made anew from
the payload. Of pages with equal payloads, only the first is stored; the others
point to it.

A file is written under a temporary name and renamed when complete, so a task
that is repeated after a failure replaces it by the same bytes. Readers follow
the manifest, which Spark commits after all files are in place.

Null html is an empty payload. Null URLs leave their header out. Rows that
repeat an id and payload become a response and revisits to it, if the payload is
long enough to be worth it. Rows with null ids may point to a page, but none points to
them.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.llm.common import read
from floodsense.workspace import new_run_dir

#: Shorter payloads are stored in full each time.
LEAST_SHARED = 100
SHARD_BYTES = 32 << 20
FILE_BYTES = 64 << 20
MOST_SHARDS = 4096
#: Pages sampled for each shard, to find its bounds.
SAMPLED = 50
#: Pages carry no capture time, so all records get this one.
DATE = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "shard int, file string, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder on shared storage."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))


def _name(page_id: int | None, digest: str, copy: int) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest[:32]}:{copy}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, copy: int, original: int | None) -> bytes:
    """One record: a response with the payload, or a revisit of page ``original``'s."""
    if original is None:
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        kind, block = "response", head.encode() + payload
    else:
        kind, block = "revisit", b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    headers = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {_name(page_id, digest, copy)}",
        f"WARC-Date: {DATE}",
        f"WARC-Block-Digest: sha256:{sha256(block).hexdigest()}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if original is not None:
        headers += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_name(original, digest, 0)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _ShardFiles:
    """Writes one shard's records to files of bounded compressed size."""

    def __init__(self, folder: str, shard: int, most: int):
        self.fs, self.folder = _open(folder)
        self.shard, self.most, self.number = shard, most, 0
        self.sink, self.done = None, []

    def add(self, record: bytes) -> None:
        if self.sink is None:
            self.file = f"pages-{self.shard:06d}-{self.number:04d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.file}.{uuid.uuid4().hex}"
            self.sink = self.fs.open_output_stream(self.temporary, compression=None)
            self.records, self.bytes, self.hash = 0, 0, sha256()
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # a gzip member without a time stamp
        member = packer.compress(record) + packer.flush()
        self.sink.write(member)
        self.hash.update(member)
        self.records += 1
        self.bytes += len(member)
        if self.bytes >= self.most:
            self.close()

    def close(self) -> None:
        if self.sink is not None:
            self.sink.close()
            self.fs.move(self.temporary, f"{self.folder}/{self.file}")
            self.done.append((self.shard, self.file, self.records, self.bytes, self.hash.hexdigest()))
            self.sink, self.number = None, self.number + 1


def _with_shards(rows: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Adds ``shard``: ranges of page ids and digests that hold about ``shard_bytes`` of payload each."""
    size = F.col("size") + 500
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    shards = min(MOST_SHARDS, -(-total // shard_bytes))
    if shards <= 1:
        return rows.withColumn("shard", F.lit(0)), 1
    # texts in the order of the ids; null ids come first
    page = F.lpad(F.hex(F.col("page_id").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    key = F.concat(F.coalesce(page, F.lit(" ")), F.substring("digest", 1, 12))
    chosen = F.pmod(F.xxhash64("page_id", "digest"), F.lit(1 << 30)) < int(min(1, SAMPLED * shards / count) * (1 << 30))
    sample = sorted(rows.where(chosen).select(key, size).collect())  # about SAMPLED * shards rows
    sampled, held, bounds = sum(weight for _, weight in sample), 0, []
    for text, weight in sample:
        if held * shards >= sampled * (len(bounds) + 1) and text not in bounds[-1:]:
            bounds.append(text)
        held += weight
    if not bounds:
        return rows.withColumn("shard", F.lit(0)), 1

    table = F.split(F.lit(",".join(bounds)), ",")
    steps = F.lit([1 << i for i in reversed(range(len(bounds).bit_length()))])

    def search(at: Column, step: Column) -> Column:
        return F.when(F.get(table, at + step - 1) <= F.col("_key"), at + step).otherwise(at)

    keyed = rows.withColumn("_key", key)
    return keyed.withColumn("shard", F.aggregate(steps, F.lit(0), search)).drop("_key"), len(bounds) + 1


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder`` and return the manifest.

    ``folder`` is a new folder on storage that all executors share.
    """
    _open(folder)[0].create_dir(_open(folder)[1], recursive=True)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("long")})
    rows, shards = _with_shards(rows, shard_bytes)

    keys = rows.select("shard", "page_id", "digest", "size")
    first = keys.where(F.col("size") >= LEAST_SHARED).groupBy(F.col("digest").alias("_digest")).agg(F.min("page_id").alias("original"))
    origin = keys.join(first, F.col("digest") == F.col("_digest")).select("shard", "page_id", "digest", "original").distinct()
    # each page's origin is sorted in right before the page itself: payloads are shuffled once
    both = rows.withColumn("is_page", F.lit(True)).unionByName(origin.withColumn("is_page", F.lit(False)), allowMissingColumns=True)
    order = ["shard", "page_id", "digest", "is_page"]
    dealt = both.repartitionById(shards, "shard").sortWithinPartitions(*order, "url")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, last, copy, original = None, None, 0, None
        finished = []
        for batch in batches:
            for shard, page_id, digest, is_page, first_id, url, data in zip(*batch.columns, strict=True):
                key = (shard.as_py(), page_id.as_py(), digest.as_py())
                if key != last:
                    last, copy, original = key, 0, None
                if not is_page.as_py():
                    original = first_id.as_py()
                    continue
                if files is None or files.shard != key[0]:
                    if files:
                        files.close()
                        finished += files.done
                    files = _ShardFiles(folder, key[0], file_bytes)
                revisits = original is not None and (key[1] != original or copy > 0)
                files.add(warc_record(key[1], url.as_py(), data.as_py(), key[2], copy, original if revisits else None))
                copy += 1
        if files:
            files.close()
            finished += files.done
        if finished:
            names = [part.split()[0] for part in MANIFEST.split(", ")]
            types = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*finished, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    written = dealt.select(*order, "original", "url", "payload").mapInArrow(run, MANIFEST)
    written.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[tuple]:
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        kind = headers["WARC-Type"]
        page = headers["WARC-Record-ID"].split(":")[2]
        payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
        digest = sha256(payload).hexdigest() if payload is not None else headers["WARC-Payload-Digest"].split(":")[1]
        refers = int(headers["WARC-Refers-To"].split(":")[2]) if kind == "revisit" else None
        size = len(payload) if payload is not None else int(headers["X-Payload-Length"])
        yield int(page) if page else None, headers.get("WARC-Target-URI"), kind, refers, size, digest, payload


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the manifest's files; digests of stored payloads are computed anew."""
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    held, size = [], 0
                    for record in _records(stream):
                        held.append(record)
                        size += record[4]
                        if size > 8 << 20:
                            yield _batch(held, types, names)
                            held, size = [], 0
                    if held:
                        yield _batch(held, types, names)

    shards = manifest.agg(F.coalesce(F.max("shard"), F.lit(0)) + 1).first()[0]
    return manifest.repartitionById(shards, "shard").select("file").mapInArrow(run, RECORDS)


def _batch(records: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = [pa.array(c, t) for c, t in zip(zip(*records, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what they hold for each page."""
    folder = new_run_dir(spark, "archives")
    manifest = write_archives(read(spark, tables_dir, "pages", "page_id", "url", "html"), folder)
    return read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
