"""WARC archives as a Spark data source, for reading and writing.

``register(spark)`` makes ``spark.read.format("warc")`` and ``df.write.format("warc")``
available. A folder's files are the partitions of a read. Filters on header columns are
applied while reading: a record's headers are parsed first, and the payload of a record that
isn't wanted is neither decoded nor, where the file says how long the record is, decompressed.

Every record is a gzip member of its own, as archives usually have it. Files written here
state each member's length in the gzip header (subfield ``sl``); others are read as well.
Folders may lie in any store that Arrow's file systems reach.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from shopfloor.llm.staging import new_folder, open_store, spread

SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, payload binary"
)
# Columns that stand in a record's WARC headers.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 256 << 20
BATCH_BYTES = 16 << 20
CHUNK_BYTES = 64 << 10
# Inflated at first, which is enough for the headers of nearly all records.
HEADER_BYTES = 2 << 10


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(data: bytes) -> bytes:
    """``data`` as one gzip member whose header states its compressed and its full length."""
    deflate = zlib.compressobj(wbits=-15)
    body = deflate.compress(data) + deflate.flush()
    length = 24 + len(body) + 8
    head = struct.pack("<4BIBBH2sHII", 31, 139, 8, 4, 0, 0, 255, 12, b"sl", 8, length, len(data) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _stated_lengths(head: bytes) -> tuple[int, int] | None:
    """Compressed and full length that a member's header states, if it does."""
    if len(head) < 24 or not head[3] & 4 or head[12:14] != b"sl":
        return None
    return struct.unpack_from("<II", head, 16)


def _record(row: dict, date: str) -> bytes:
    """One record of an HTTP response; a revisit has the response's headers only."""
    payload = row.get("payload") or b""
    revisit = row["record_type"] == "revisit"
    size = row.get("payload_bytes") if revisit else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size or 0}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": row.get("record_id") and f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": row.get("target_uri"),
        "WARC-Refers-To": row.get("refers_to") and f"<{row['refers_to']}>",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Payload-Digest": f"sha1:{row.get('payload_digest') or sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    # A line break within a value would start a header of its own.
    plain = {k: re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", str(v)) for k, v in fields.items() if v is not None}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in plain.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _parse_headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines if name}


def _header_values(fields: dict[str, str]) -> dict[str, str | None]:
    values = {column: fields.get(name) for column, name in HEADERS.items()}
    for column in ("record_id", "refers_to"):
        values[column] = values[column] and values[column].removeprefix("<").removesuffix(">")
    values["payload_digest"] = values["payload_digest"] and values["payload_digest"].rpartition(":")[2]
    return values


class _Inflated:
    """The content of a gzip file in its order, of which parts can be passed over."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        self.data = bytearray()
        self.at = self.member = self.base = 0
        self.window = b""
        self.stated: tuple[int, int] | None = None
        self.inflate = None

    def more(self, most: int = 0) -> bool:
        """Add to ``data``, about ``most`` bytes if given; false at the end of the file."""
        if not self.base <= self.at < self.base + len(self.window) or self.inflate is None and self.base + len(self.window) - self.at < 24:
            self.file.seek(self.at)
            self.base, self.window = self.at, self.file.read(CHUNK_BYTES)
        raw = self.window[self.at - self.base :]
        if self.inflate is None:
            if not raw:
                return False
            self.inflate = zlib.decompressobj(wbits=31)
            self.member, self.stated = self.at, _stated_lengths(raw)
        before = len(self.data)
        self.data += self.inflate.decompress(raw, most)
        self.at += len(raw) - len(self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail)
        if self.inflate.eof:
            self.inflate = None
        elif not raw and len(self.data) == before:
            raise ValueError("the archive ends within a compressed record")
        return True

    def skip(self, n_bytes: int, is_whole_member: bool) -> None:
        """Pass over the next ``n_bytes``, without inflating them if they are the rest of a member."""
        if is_whole_member and self.inflate is not None:
            self.at, self.inflate = self.member + self.stated[0], None
            self.data.clear()
            return
        while n_bytes > len(self.data):
            n_bytes -= len(self.data)
            self.data.clear()
            if not self.more():
                raise ValueError("the archive ends within a record")
        del self.data[:n_bytes]


def read_records(file: pa.NativeFile, wanted: Callable[[dict], bool]) -> Iterator[dict]:
    """The records of an open ``.warc.gz`` file whose header values are ``wanted``.

    A compressed member may hold one record, as this module writes them, or any number. An
    archive that ends before its last record does is an error.
    """
    content = _Inflated(file)
    while True:
        while (end := content.data.find(b"\r\n\r\n")) <= 0:
            # Line breaks that close the record before.
            del content.data[: len(content.data) - len(content.data.lstrip(b"\r\n"))]
            if content.data.find(b"\r\n\r\n") > 0:
                continue
            if not content.more(HEADER_BYTES):
                if content.data:
                    raise ValueError("the archive ends within a record's headers")
                return
        fields = _parse_headers(bytes(content.data[:end]))
        values = _header_values(fields)
        length = int(fields.get("content-length", 0))
        del content.data[: end + 4]
        if not wanted(values):
            content.skip(length, content.stated is not None and content.stated[1] == end + 4 + length + 4)
            continue
        while len(content.data) < length:
            if not content.more():
                raise ValueError(f"the archive ends within record {values['record_id']}")
        payload = block = bytes(content.data[:length])
        del content.data[:length]
        stated = ""
        if fields.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            stated = _parse_headers(http).get("content-length", "")
        revisit = values["record_type"] == "revisit"
        values["payload_bytes"] = int(stated) if revisit and stated.isdigit() else len(payload)
        values["payload"] = None if revisit else payload
        yield values


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        self.names = schema.names
        self.path = options["path"]
        self.verify = options.get("verify", "false").lower() == "true"
        self.allowed: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over tests for one or several values of a header column; leave the rest to Spark."""
        for condition in filters:
            column = condition.attribute[0] if len(getattr(condition, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(condition, (EqualTo, In)):
                values = set(condition.value) if isinstance(condition, In) else {condition.value}
                self.allowed[column] = self.allowed.get(column, values) & values
            elif not (column == "record_type" and isinstance(condition, IsNotNull)):
                yield condition

    def partitions(self) -> list[InputPartition]:
        """One for each archive of the folder, largest first."""
        store, path = open_store(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        files = [f for f in found if f.is_file and f.path.endswith(".warc.gz") and not re.search(r"/[_.][^/]*$", f.path)]
        return [InputPartition(f.path) for f in sorted(files, key=lambda f: (-f.size, f.path))] or [InputPartition(None)]

    def _wanted(self, values: dict) -> bool:
        return all(values[column] in allowed for column, allowed in self.allowed.items())

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        rows: list[dict] = []
        held = 0
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}

        def batch() -> pa.RecordBatch:
            columns = [pa.array([row[name] for row in rows], kinds.get(name, pa.string())) for name in self.names]
            return pa.RecordBatch.from_arrays(columns, names=self.names)

        with open_store(self.path)[0].open_input_file(partition.value) as file:
            for row in read_records(file, self._wanted):
                if self.verify and row["payload"] is not None and row["payload_digest"] != sha1_base32(row["payload"]):
                    raise ValueError(f"{partition.value}: the payload of {row['record_id']} differs from its digest")
                rows.append(row)
                held += len(row["payload"] or b"")
                if held >= BATCH_BYTES or len(rows) >= 10_000:
                    yield batch()
                    rows, held = [], 0
        if rows:
            yield batch()


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Tasks write hidden files; they get their final names once all tasks have succeeded."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, path = open_store(self.path)
        store.create_dir(path, recursive=True)
        files: list[str] = []
        out = None
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None:
                    files.append(f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{path}/_{files[-1]}", compression=None)
                out.write(_member(_record(batch.slice(i, 1).to_pylist()[0], self.date)))
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return _Written(files)

    def commit(self, messages: list[_Written | None]) -> None:
        store, path = open_store(self.path)
        for name in (name for message in messages if message for name in message.files):
            store.move(f"{path}/_{name}", f"{path}/{name}")

    def abort(self, messages: list[_Written | None]) -> None:
        store, path = open_store(self.path)
        for name in (name for message in messages if message for name in message.files):
            store.delete_file(f"{path}/_{name}")


class WarcDataSource(DataSource):
    """Options: ``path``, the folder; ``verify``, to compare every payload read with its digest."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; choose mode('append')")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Rows to write as WARC, one for each page; of equal payloads only one is stored.

    The payload is the html in UTF-8, empty for null. Among pages with equal payloads of at
    least ``min_revisit_bytes`` the one with the largest id is a response and the others
    revisit it. Pages without an id among them revisit it too, unless none has an id; rows
    that repeat the largest id are all responses.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    records = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("target_uri"), payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    stored = records.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1").agg(F.max("id").alias("stored"))
    identifier = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    revisit = F.col("stored").isNotNull() & ~F.col("id").eqNullSafe(F.col("stored"))
    return records.join(spread(stored), "sha1", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        identifier("id").alias("record_id"),
        F.when(revisit, identifier("stored")).alias("refers_to"),
        "target_uri",
        _base32(F.col("sha1")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def _base32(hex_digest: Column) -> Column:
    """Base32 of a hexadecimal SHA-1: eight characters for each ten digits."""
    alphabet = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    characters = []
    for start in range(1, 41, 10):
        number = F.conv(F.substring(hex_digest, start, 10), 16, 10).cast("long")
        for shift in range(35, -1, -5):
            characters.append(F.substring(alphabet, F.shiftright(number, shift).bitwiseAND(31).cast("int") + 1, F.lit(1)))
    return F.concat(*characters)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and report each page's record."""
    register(spark)
    folder = new_folder(spark, "archives")
    page_records(spark.read.parquet(f"{sf_dir}/pages.parquet")).write.format("warc").mode("append").save(folder)
    page = lambda column: F.regexp_extract(column, "(-?[0-9]*)$", 1).try_cast("long")
    return (
        spark.read.format("warc")
        .option("verify", "true")
        .load(folder)
        .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
    )
