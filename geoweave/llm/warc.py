"""Web archives (WARC 1.1) as a Spark data source.

``read_archives`` plans partitions from the record offsets that the writer noted,
or one for each file of a foreign archive. Predicates on record type and headers
are pushed into the reader, which parses a record's headers first and moves past
the payload, without reading or unpacking it, unless the record and its payload
are wanted. ``write_archives`` stores equal payloads once and refers to them.
"""

from __future__ import annotations

import io
import json
import time
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

MANIFEST = "_records.json"
SPLIT_BYTES = 16 << 20
BATCH_BYTES = 4 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Column and WARC header of each record attribute.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Length"}
COLUMNS = ", ".join(f"{c} {'long' if c == 'payload_bytes' else 'string'}" for c in HEADERS)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def header_line(name: str, value: str) -> str:
    return f"{name}: " + value.replace("\r", "%0D").replace("\n", "%0A") + "\r\n"


def record_bytes(row: dict, date: str) -> bytes:
    """One record; a revisit has the payload's headers without the payload."""
    revisit = row["record_type"] == "revisit"
    body = b"" if revisit else row["payload"] or b""
    packer = zlib.compressobj(1, wbits=31)
    packed = packer.compress(body) + packer.flush() if body else b""
    block = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" + "Content-Encoding: gzip\r\n" * bool(packed)
             + f"Content-Length: {len(packed)}\r\n\r\n").encode() + packed
    head = "WARC/1.1\r\n" + header_line("WARC-Date", date)
    for column, name in HEADERS.items():
        if row[column] is not None:
            value = str(row[column])
            head += header_line(name, f"<{value}>" if column in ("record_id", "refers_to") else value)
    head += header_line("WARC-Profile", PROFILE) * revisit
    head += f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    name: str
    offsets: list[int]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file of its own; the manifest names those of successful attempts only."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, path = open_folder(self.folder)
        date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
        name, offsets, at = f"part-{uuid.uuid4().hex}.warc", [0], 0
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{name}", buffer_size=1 << 20) as out:
            for batch in iterator:
                for k in range(batch.num_rows):
                    if at - offsets[-1] >= SPLIT_BYTES:
                        offsets.append(at)
                    record = record_bytes({c: batch.column(c)[k].as_py() for c in batch.schema.names}, date)
                    out.write(record)
                    at += len(record)
        return Written(name, [*offsets, at])

    def commit(self, messages: list[Written | None]) -> None:
        system, path = open_folder(self.folder)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{MANIFEST}") as out:
            out.write(json.dumps({m.name: m.offsets for m in messages if m}).encode())


@dataclass
class Stretch(InputPartition):
    """Whole records of one file, from one offset to another (to the end if None)."""

    path: str
    start: int = 0
    end: int | None = None


@dataclass
class WarcReader(DataSourceReader):
    folder: str
    payload: bool
    wanted: dict[str, set] = field(default_factory=dict)

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes over equality and membership on header columns; the rest stays with Spark."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) else None
            if column in HEADERS and column != "payload_bytes":
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[Stretch]:
        system, path = open_folder(self.folder)
        if system.get_file_info(f"{path}/{MANIFEST}").type == fs.FileType.File:
            with system.open_input_stream(f"{path}/{MANIFEST}") as f:
                files = json.loads(f.read())
            found = [Stretch(f"{path}/{n}", a, b) for n, ends in files.items() for a, b in zip(ends, ends[1:]) if a < b]
        else:
            found = [Stretch(f.path) for f in system.get_file_info(fs.FileSelector(path, recursive=True))
                     if f.path.endswith((".warc", ".warc.gz"))]
        return found or [Stretch("")]

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        names = [*HEADERS, *["payload"] * self.payload]
        schema = pa.schema([(n, {"payload_bytes": pa.int64(), "payload": pa.binary()}.get(n, pa.string())) for n in names])
        rows, held = [], 0
        for row in self.records(partition):
            rows.append(row)
            held += 200 + len(row.get("payload") or b"")
            if held > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, partition: Stretch) -> Iterator[dict]:
        system, _ = open_folder(self.folder)
        packed = partition.path.endswith(".gz")
        source = system.open_input_stream(partition.path) if packed else system.open_input_file(partition.path)
        with io.BufferedReader(source, 1 << 16) as f:
            if not packed:
                f.seek(partition.start)
            while partition.end is None or f.tell() < partition.end:
                headers = read_headers(f)
                if headers is None:
                    return
                length = int(headers.get("content-length", 0))
                row = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
                row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
                for c in ("record_id", "refers_to"):
                    row[c] = row[c].strip("<>") if row[c] else None
                keep = all(row[c] in values for c, values in self.wanted.items())
                if keep and self.payload and row["record_type"] != "revisit":
                    row["payload"] = unpack(f.read(length), headers)
                    row["payload_bytes"] = len(row["payload"])
                elif packed:
                    f.read(length)
                else:
                    f.seek(length, io.SEEK_CUR)
                if keep:
                    yield row


def read_headers(f: io.BufferedReader) -> dict[str, str] | None:
    """Named fields of the next record or HTTP message, names in lower case; None at the end of the file."""
    first = f.readline()
    while first in (b"\r\n", b"\n"):
        first = f.readline()
    if not first:
        return None
    found = {}
    while (line := f.readline().decode("utf-8", "replace").rstrip("\r\n")):
        name, _, value = line.partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def unpack(block: bytes, headers: dict[str, str]) -> bytes:
    """The payload of a record's block: the body of an HTTP message, else the block itself."""
    if headers.get("content-type", "").startswith("application/http"):
        message = io.BufferedReader(io.BytesIO(block))
        encoding = (read_headers(message) or {}).get("content-encoding")
        block = message.read()
        if encoding == "gzip":
            block = zlib.decompress(block, wbits=31)
    return block


class WarcSource(DataSource):
    """Format ``warc``; options ``path`` and, for reading, ``payload`` (default true)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS + ", payload binary" * self.with_payload

    @property
    def with_payload(self) -> bool:
        return self.options.get("payload", "true").lower() == "true"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.with_payload)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """Records of all archives in a folder; without ``payload`` no payload is read.

    Payloads are binary, as stored, and ``payload_bytes`` is then their real length; else it is
    what the writer noted, null in archives of other writers.

    Turns on the session's filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_bytes: int = 100) -> None:
    """Write one record for each row to a new folder that all executors reach.

    Of equal payloads of at least ``least_bytes`` the row with the least key is a
    response and the others are revisits that refer to it; rows that repeat that key are
    all responses. Null payloads are empty. Records are named ``urn:page:`` and the key; a
    row without key has nothing behind the colon, and is a response only if no equal
    payload has a key. Null URLs have no target header. Other columns are left out."""
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("target_uri"),
                        F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.select("*", F.octet_length("payload").cast("long").alias("payload_bytes"),
                       F.sha2("payload", 256).alias("digest"))
    copies = rows.filter(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    rows = rows.join(copies, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first"))
    named = F.concat(F.lit("urn:page:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    records = rows.select(named.alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                          "target_uri", F.when(revisit, F.concat(F.lit("urn:page:"), "first")).alias("refers_to"),
                          F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), "payload_bytes",
                          F.when(~revisit, F.col("payload").cast("binary")).alias("payload"))
    pages.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(folder)
