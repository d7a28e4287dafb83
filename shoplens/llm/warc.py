"""WARC archives as a Spark data source.

``spark.read.format("warc")`` plans a partition per stretch of an archive file,
parses each record's headers first and inflates the payload only if the record
passes the pushed-down predicates and the payload column is asked for. Writing
makes one gzip member per record that also states its own length, so a reader can
leap over records it doesn't want.
"""

from __future__ import annotations

import base64
import json
import struct
import uuid
import zlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage

from shoplens.llm.common import file_system, join_groups
from shoplens.session import new_work_dir

SCHEMA = "record_id string, record_type string, url string, payload_digest string, payload_bytes long, refers_to string, payload binary"
HEADER_COLUMNS = ("record_id", "record_type", "url", "payload_digest", "refers_to")
#: Bytes of an archive file that one partition reads, about.
SPLIT = 32 << 20
BATCH_ROWS, BATCH_BYTES = 2000, 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def member(data: bytes) -> bytes:
    """A gzip member whose extra field ``SL`` holds its whole length."""
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    length = 10 + 2 + 8 + len(body) + 8
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHI", 8, b"SL", 4, length)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def record(row: dict) -> bytes:
    """A response record with the page, or a revisit record with only its HTTP headers."""
    payload = row["payload"] or b""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    head = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<urn:record:{row['record_id'] or ''}>", "WARC-Date": "1970-01-01T00:00:00Z"}
    if row["url"] is not None:
        head["WARC-Target-URI"] = "".join(row["url"].splitlines())
    head["WARC-Payload-Digest"] = "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    if row["record_type"] == "revisit":
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:record:{row['refers_to']}>"}
    else:
        block += payload
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def headers(text: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    lines = text.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def fields(head: dict[str, str]) -> dict[str, str | None]:
    """Header columns of a record."""
    name = lambda key: (head.get(key) or "").removeprefix("<urn:record:").removeprefix("<").removesuffix(">") or None
    kind, _, digest = head.get("warc-payload-digest", "").partition(":")
    if kind == "sha1" and len(digest) == 32:
        digest = base64.b32decode(digest).hex()
    return {"record_id": name("warc-record-id"), "record_type": head.get("warc-type"), "url": head.get("warc-target-uri"),
            "payload_digest": digest or None, "refers_to": name("warc-refers-to")}


class Inflater:
    """Inflates one gzip member piece by piece."""

    def __init__(self, source, length: int | None):
        self.source, self.left, self.data = source, length, b""
        self.zip, self.fed = zlib.decompressobj(31), b""

    def feed(self, size: int) -> bool:
        if not self.fed and not self.zip.eof:
            self.fed = self.source.read(size if self.left is None else min(size, self.left))
            self.left = None if self.left is None else self.left - len(self.fed)
        return bool(self.fed) and not self.zip.eof

    def more(self) -> bool:
        """Inflate a little further."""
        if not self.feed(8192):
            return False
        self.data += self.zip.decompress(self.fed)
        self.fed = b""
        return True

    def until(self, mark: bytes, start: int = 0) -> int:
        """Position after the next mark, or the end of the data."""
        while (at := self.data.find(mark, start)) < 0:
            if not self.more():
                return len(self.data)
        return at + len(mark)

    def rest(self) -> bytes:
        parts = [self.data]
        while self.feed(1 << 20):
            parts.append(self.zip.decompress(self.fed))
            self.fed = b""
        self.data = b"".join(parts)
        return self.data


@dataclass
class Stretch(InputPartition):
    path: str
    start: int
    end: int | None


@dataclass
class Written(WriterCommitMessage):
    path: str | None
    starts: list[int]
    size: int


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.wanted = path, columns, {}

    def pushFilters(self, filters):
        """Keep equality tests on header columns; Spark applies all others."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column not in HEADER_COLUMNS:
                yield f
                continue
            values = set(f.value if isinstance(f, In) else [f.value])
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self):
        """Stretches that the writer noted, or else whole files."""
        from pyarrow.fs import FileSelector

        system, inner = file_system(self.path)
        names = [f.path for f in system.get_file_info(FileSelector(inner))]
        noted = [p for p in names if p.rpartition("/")[2].startswith("_written-")]
        found = []
        for path in noted:
            with system.open_input_stream(path) as source:
                for file in json.loads(source.read()):
                    found += [Stretch(f"{self.path}/{file['name']}", a, b) for a, b in zip(file["starts"], [*file["starts"][1:], file["size"]])]
        if not noted:
            found = [Stretch(f"{self.path}/{p.rpartition('/')[2]}", 0, None) for p in sorted(names) if p.endswith(".warc.gz")]
        return found or [Stretch("", 0, 0)]

    def read(self, partition: Stretch):
        rows, size = [], 0
        for row in self.records(partition) if partition.path else ():
            rows.append(row)
            size += len(row.get("payload") or b"")
            if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                yield self.batch(rows)
                rows, size = [], 0
        if rows:
            yield self.batch(rows)

    def batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        return pa.record_batch([pa.array([r[c] for r in rows], kinds.get(c, pa.string())) for c in self.columns], names=self.columns)

    def records(self, part: Stretch):
        system, inner = file_system(part.path)
        with system.open_input_file(inner) as source:
            at, end = part.start, part.end if part.end is not None else source.size()
            while at < end:
                source.seek(at)
                start = source.read(20)
                if len(start) < 18:
                    raise ValueError(f"{part.path} ends within a record at byte {at}")
                noted = start[3:4] == b"\x04" and start[12:14] == b"SL"
                length = struct.unpack("<I", start[16:20])[0] if noted else None
                source.seek(at)
                data = Inflater(source, length)
                after = data.until(b"\r\n\r\n")
                head = headers(data.data[:after])
                row = fields(head)
                if all(row[c] in values for c, values in self.wanted.items()):
                    block = int(head.get("content-length", 0))
                    body = data.until(b"\r\n\r\n", after) if "http" in head.get("content-type", "") else after
                    http = headers(data.data[after:body])
                    row["payload_bytes"] = int(http.get("content-length", after + block - body))
                    row["payload"] = None
                    if "payload" in self.columns and row["record_type"] != "revisit":
                        row["payload"] = data.rest()[body : after + block]
                    yield row
                if length is None:  # another writer's file: the member's end must be found by inflating it
                    data.rest()
                    length = source.tell() - at - len(data.zip.unused_data)
                at += length


class WarcWriter(DataSourceArrowWriter):
    """One file per task; only files that finished tasks report are listed and so read."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator):
        name, starts, at, out = f"part-{uuid.uuid4().hex}.warc.gz", [0], 0, None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    system, inner = file_system(f"{self.path}/{name}")
                    out = system.open_output_stream(inner, compression=None)
                if at - starts[-1] >= SPLIT:
                    starts.append(at)
                data = member(record(row))
                out.write(data)
                at += len(data)
        if out is None:
            return Written(None, [], 0)
        out.close()
        return Written(name, starts, at)

    def commit(self, messages):
        files = [{"name": m.path, "starts": m.starts, "size": m.size} for m in messages if m and m.path]
        system, inner = file_system(f"{self.path}/_written-{uuid.uuid4().hex}.json")
        with system.open_output_stream(inner) as out:
            out.write(json.dumps(files).encode())

    def abort(self, messages):
        """Files of an aborted job stay unlisted."""


class WarcDataSource(DataSource):
    """``format("warc")``; give a schema without ``payload`` to leave payloads compressed."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema, overwrite):
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_records(pages: DataFrame, least_bytes: int = 1000, id_col: str = "page_id", url_col: str = "url", text_col: str = "html") -> DataFrame:
    """A record per page. Of equal payloads from ``least_bytes`` on, the largest id is the response and all others revisit it.

    Null pages have an empty payload. Pages with a null id are responses.
    """
    payload = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("same", F.when(F.col("payload_bytes") >= least_bytes, F.sha2("payload", 256)))
    groups = rows.where("same is not null").groupBy("same").agg(F.max("id").alias("first"), F.count("*").alias("size")).where("size > 1")
    revisit = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    return join_groups(rows.where("same is not null"), groups, "same", "size").unionByName(rows.where("same is null"), allowMissingColumns=True).select(
        F.col("id").cast("string").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"), "url",
        F.sha1("payload").alias("payload_digest"), "payload_bytes", F.when(revisit, F.col("first").cast("string")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records without their payloads; length and SHA-1 of a response are those of the payload itself.

    Revisits hold no payload, so theirs are what the header says.
    """
    found = spark.read.format("warc").schema(SCHEMA).load(path)
    held = F.col("record_type") != "revisit"
    return found.withColumns({
        "payload_bytes": F.when(held, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")),
        "payload_digest": F.when(held, F.sha1("payload")).otherwise(F.col("payload_digest"))}).drop("payload")


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Write the pages' archives, then read all records back."""
    spark = pages.sparkSession
    register(spark)
    path = new_work_dir(spark, "archive")
    archive_records(pages).write.format("warc").mode("append").save(path)
    return read_archive(spark, path)
