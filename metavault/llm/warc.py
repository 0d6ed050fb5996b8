"""Write web pages as WARC archives, and read them back.

Pages are dealt to shards by ranges of page_id and sorted, so the same pages and
number of shards always give the same files.  A shard starts a new file when the
compressed size of the last one reaches a limit.  A payload that occurs more than
once is stored with its smallest page_id; later pages refer to that record.

Tasks write under temporary names and report their files.  Only what successful
tasks reported gets its final name, and the manifest, written last, names the
files that belong to the archive.  A task that is lost or runs twice leaves no
trace in it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metavault.llm.tables import sized, stored

FILE_BYTES = 1_000_000_000

#: Pages looked at for each shard when the ranges are chosen.
SAMPLED = 50

#: Bytes of payloads that a reader sends on at once.
BATCH_BYTES = 8 << 20

RECORD_IDS = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "shard int, number int, temporary string, file string, records long, bytes long"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all tasks can reach: a mounted one, or s3, gs, abfss or hdfs storage."""
    for alias in ("s3a://", "s3n://"):
        if path.startswith(alias):
            path = "s3://" + path[len(alias):]
    return fs.FileSystem.from_uri(path)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, digest: str, copy: int = 0) -> str:
    return f"<urn:uuid:{uuid.uuid5(RECORD_IDS, f'{page_id} {digest} {copy}')}>"


def _record(kind: str, record_id: str, date: str, content_type: str, block: bytes, **more: str | int | None) -> bytes:
    """A record; fields without a value are left out, and line ends in values are escaped."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date, "Content-Type": content_type, "WARC-Block-Digest": "sha1:" + _digest(block)}
    fields |= {name.replace("_", "-"): value for name, value in more.items() if value is not None} | {"Content-Length": len(block)}
    lines = [f"{name}: {str(value).replace(chr(13), '%0D').replace(chr(10), '%0A')}" for name, value in fields.items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, copy: int, date: str) -> bytes:
    """The response with a page's payload, or, if page ``first`` already has that payload, a record that revisits it."""
    digest = _digest(payload)
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    more = {"WARC_Target_URI": url, "WARC_Payload_Digest": "sha1:" + digest, "Page_ID": page_id}
    if first is not None:
        more |= {"WARC_Profile": IDENTICAL, "WARC_Refers_To": _record_id(first, digest), "Refers_To_Page_ID": first}
    return _record("response" if first is None else "revisit", _record_id(page_id, digest, copy), date, "application/http;msgtype=response",
                   head + payload if first is None else head, **more)


def _shard(page_id: Column, bounds: list[int]) -> Column:
    """Number of ``bounds`` that are not above ``page_id``, by halving; 0 for a missing number."""
    steps = F.array(*[F.lit(1 << i) for i in range(len(bounds).bit_length() - 1, -1, -1)])
    known = F.lit(np.array(bounds, dtype=np.int64))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= page_id, at + step).otherwise(at))


def shard_bounds(keys: DataFrame, shards: int) -> list[int]:
    """First page_id of every shard but the first, so that shards hold about as many bytes.

    They come from SAMPLED pages a shard, picked by a hash of page_id: the same
    pages give the same bounds, wherever they are stored.
    """
    every = max(1, keys.count() // (SAMPLED * shards))
    picked = keys.where((F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0) & F.col("page_id").isNotNull())
    rows = picked.groupBy("page_id").agg(F.sum("bytes").alias("bytes")).orderBy("page_id").toPandas()
    until = np.cumsum(rows["bytes"].to_numpy(dtype=np.int64) + 1)
    if not len(until):
        return []
    at = np.searchsorted(until, until[-1] * np.arange(1, shards) / shards, side="right")
    return sorted({int(rows["page_id"][i]) for i in at if i})


class _Files:
    """Files of one task: a new one for each shard and whenever the last is full."""

    def __init__(self, folder: str, date: str, limit: int):
        self.system, self.folder = file_system(folder)
        self.date, self.limit = date, limit
        self.shard, self.number, self.out = None, 0, None
        self.done: list[tuple] = []

    def add(self, shard: int, record: bytes) -> None:
        if self.out is not None and (shard != self.shard or self.bytes >= self.limit):
            self.close()
        if self.out is None:
            self.number = self.number + 1 if shard == self.shard else 0
            self.shard, self.records, self.bytes = shard, 0, 0
            self.temporary, self.file = f"{uuid.uuid4().hex}.warc.gz", f"pages-{shard:06d}-{self.number:05d}.warc.gz"
            self.out = self.system.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)
            self._put(_record("warcinfo", _record_id(None, self.file), self.date, "application/warc-fields", b"format: WARC File Format 1.1\r\n", WARC_Filename=self.file))
        self._put(record)
        self.records += 1

    def _put(self, record: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = packer.compress(record) + packer.flush()
        self.out.write(packed)
        self.bytes += len(packed)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.done.append((self.shard, self.number, self.temporary, self.file, self.records, self.bytes))
            self.out = None

    def reported(self) -> pa.RecordBatch:
        types = [pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        columns = list(zip(*self.done)) or [[]] * len(types)
        self.done = []
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["shard", "number", "temporary", "file", "records", "bytes"])


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0, date: str = "1970-01-01T00:00:00Z", shards: int | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record below the new folder ``path`` and return the manifest.

    Payloads are the pages' UTF-8 bytes, a null being empty.  Of equal payloads
    of at least ``revisit_from`` bytes only that of the smallest page_id is
    stored.  Rows without a page_id, and repeated rows of the page that holds
    the payload, are stored in full.  ``date`` stands in every record, as the
    pages carry none.  ``shards`` is the number of tasks that write, by default
    spark.sql.shuffle.partitions.  Other columns are ignored.
    """
    spark = pages.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    system, root = file_system(path)
    if system.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(f"{path} exists")
    temporary = f"_temporary-{uuid.uuid4().hex}"
    system.create_dir(f"{root}/{temporary}", recursive=True)

    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"))
    keys = stored(rows.select("page_id", F.sha2("html", 256).alias("key"), F.octet_length("html").cast("long").alias("bytes")), "payloads")
    groups = keys.where(F.col("bytes") >= revisit_from).groupBy("key").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    shared = sized(stored(groups.where("n > 1 and first is not null").select("key", "first"), "shared-payloads"))
    links = keys.join(shared, "key").where("page_id > first").select("page_id", "key", "first").distinct()

    # A page's links come before the page, so that texts are moved once and joined with nothing.
    both = rows.withColumn("is_page", F.lit(True)).unionByName(links.withColumn("is_page", F.lit(False)), allowMissingColumns=True)
    dealt = both.withColumn("shard", _shard(F.col("page_id"), shard_bounds(keys, shards))).repartitionById(shards, F.col("shard"))
    folder = f"{path}/{temporary}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, current, known, copies = _Files(folder, date, file_bytes), None, {}, {}
        for batch in batches:
            columns = [batch.column(c) for c in ("shard", "page_id", "is_page", "key", "first", "url", "html")]
            for shard, page_id, is_page, key, first, url, payload in zip(*columns):
                if page_id.as_py() != current:
                    current, known, copies = page_id.as_py(), {}, {}
                if not is_page.as_py():
                    known[key.as_py()] = first.as_py()
                    continue
                data = payload.as_py()
                name = hashlib.sha256(data).hexdigest()
                files.add(shard.as_py(), page_record(current, url.as_py(), data, known.get(name), copies.get(name, 0), date))
                copies[name] = copies.get(name, 0) + 1
            yield files.reported()
        files.close()
        yield files.reported()

    sorted_rows = dealt.sortWithinPartitions("shard", "page_id", "is_page", "url", "html")
    written = stored(sorted_rows.select("shard", "page_id", "is_page", "key", "first", "url", "html").mapInArrow(write, MANIFEST), "written-archives")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(path)
        for batch in batches:
            for old, new in zip(batch.column("temporary").to_pylist(), batch.column("file").to_pylist()):
                # A task that runs again finds the files that it already named.
                if store.get_file_info(f"{base}/{temporary}/{old}").type != fs.FileType.NotFound:
                    store.move(f"{base}/{temporary}/{old}", f"{base}/{new}")
            yield batch

    written.repartition(shards).mapInArrow(name, MANIFEST).drop("temporary").write.parquet(f"{path}/manifest")
    system.delete_dir(f"{root}/{temporary}")
    return spark.read.parquet(f"{path}/manifest")


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an unpacked archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name.lower()] = value
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) != size:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the pages of an archive: page_id, url, record_type, payload_bytes, payload_digest, refers_to and payload.

    The payload is null for revisits, and everywhere without ``payloads``.  A
    stored payload that doesn't have its digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        store, base = file_system(path)
        rows, held = [], 0
        for batch in batches:
            for file in batch.column("file").to_pylist():
                with store.open_input_stream(f"{base}/{file}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for fields, block in read_records(stream):
                        kind = fields["warc-type"]
                        if kind not in ("response", "revisit"):
                            continue
                        head, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        if kind == "response" and _digest(payload) != digest:
                            raise ValueError(f"{file}: record {fields['warc-record-id']} does not have its digest")
                        size = next(int(h.split(b":")[1]) for h in head.split(b"\r\n") if h.lower().startswith(b"content-length:"))
                        numbers = [int(fields[n]) if n in fields else None for n in ("page-id", "refers-to-page-id")]
                        rows.append((numbers[0], fields.get("warc-target-uri"), kind, size, digest, numbers[1], payload if payloads and kind == "response" else None))
                        held += len(payload) if payloads else 100
                        if held >= BATCH_BYTES:
                            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    dealt = spark.read.parquet(f"{path}/manifest").select("file").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return dealt.mapInArrow(read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary")
