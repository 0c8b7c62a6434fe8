"""A Spark data source for WARC archives: ``format("warc")`` reads and appends records.

Reading plans one partition per group of files. Conditions on the record's type and its
other headers are tested on the headers alone; the payload of a record that they turn down
is skipped over, and in archives that give the packed length of each record, as those
written here do, it is not even inflated. Leave ``payload`` out of the schema to skip all
payloads. Archives may be plain or packed record by record with gzip.

Paths are those that ``pyarrow.fs`` opens: local and mounted folders, and object stores.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from io import SEEK_CUR, BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    Filter, In, InputPartition, IsNotNull, IsNull,
                                    StringStartsWith, WriterCommitMessage)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# The headers that are columns of their own; ``headers`` holds all of them.
HEADER_COLUMNS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "date": "warc-date", "content_type": "content-type", "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest"}
SCHEMA = (", ".join(f"{name} string" for name in HEADER_COLUMNS)
          + ", payload_bytes long, headers map<string,string>, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PARTITION_BYTES = 128 << 20  # files up to this size together are one partition
FILE_BYTES = 1 << 30         # a written archive ends after the record that reaches this
BATCH_BYTES = 8 << 20        # payload held before rows go to Spark
CHUNK = 1 << 16


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", path)))


# Reading


class PlainRecords:
    """The bytes of an archive that is not packed."""

    def __init__(self, file: pa.NativeFile):
        self.size, self.file = file.size(), BufferedReader(file, CHUNK)

    def next_record(self) -> bool:
        return self.file.tell() < self.size

    def line(self, most: int) -> bytes:
        return self.file.readline(most)

    def read(self, count: int) -> bytes:
        return self.file.read(count)

    def skip(self, count: int) -> None:
        self.file.seek(count, SEEK_CUR)


class PackedRecords:
    """The bytes of an archive whose records are gzip members, inflated as they are read.

    A member's header may give its packed length in an ``sl`` field (two lengths of four
    bytes); what is skipped at the end of such a member is then never inflated.
    """

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()
        self.next_member = 0
        self.inflater = None
        self.packed = self.ready = b""

    def next_record(self) -> bool:
        """Whether there is another record; goes on to the next member if this one is read."""
        while self.inflater is None or not self.peeked():
            if self.inflater is not None and self.next_member is None:
                self.next_member = self.file.tell() - len(self.inflater.unused_data)
            if self.next_member >= self.size:
                return False
            self.file.seek(self.next_member)
            self.packed, self.ready, self.inflater = self.file.read(CHUNK), b"", zlib.decompressobj(31)
            length = packed_length(self.packed)
            self.next_member = self.next_member + length if length else None
        return True

    def peeked(self) -> bytes:
        if not self.ready:
            self.ready = self.inflated(CHUNK)
        return self.ready

    def inflated(self, count: int) -> bytes:
        while not self.inflater.eof:
            data = self.packed or self.file.read(CHUNK)
            if not data:
                raise EOFError("the archive ends within a record")
            out = self.inflater.decompress(data, count)
            self.packed = self.inflater.unconsumed_tail
            if out:
                return out
        return b""

    def line(self, most: int) -> bytes:
        line = b""
        while len(line) < most and not line.endswith(b"\n") and (ready := self.peeked()):
            end = ready.find(b"\n") + 1 or len(ready)
            line += self.read(min(end, most - len(line)))
        return line

    def read(self, count: int) -> bytes:
        parts = []
        while count and (part := self.peeked()[:count]):
            parts.append(part)
            self.ready = self.ready[len(part):]
            count -= len(part)
        return b"".join(parts)

    def skip(self, count: int) -> None:
        if self.next_member is not None:
            self.inflater, self.ready = None, b""
            return
        while count and (part := self.read(min(count, CHUNK))):
            count -= len(part)


def packed_length(start: bytes) -> int | None:
    """The length of a gzip member by the ``sl`` field of its header, where it has one."""
    if len(start) < 24 or not start[3] & 4:
        return None
    extra, at = start[12:12 + struct.unpack_from("<H", start, 10)[0]], 0
    while at + 4 <= len(extra):
        length = struct.unpack_from("<H", extra, at + 2)[0]
        if extra[at:at + 2] == b"sl" and length == 8 and len(extra) >= at + 12:
            return struct.unpack_from("<I", extra, at + 4)[0]
        at += 4 + length
    return None


def head(source: PlainRecords | PackedRecords, most: int = 1 << 30) -> bytes:
    """The lines up to the first empty one, and that one; never more than ``most`` bytes."""
    lines = []
    while most and (line := source.line(most)):
        lines.append(line)
        most -= len(line)
        if line == b"\r\n":
            break
    return b"".join(lines)


def fields(lines: bytes) -> dict[str, str]:
    """Header lines as lower-case names with their values; the first line is no header.

    A line that starts with white space goes on with the one before it.
    """
    joined = re.sub(r"\r\n[ \t]+", " ", lines.decode("utf-8", "replace"))
    pairs = (line.split(":", 1) for line in joined.split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def columns_of(headers: dict[str, str]) -> dict[str, str | None]:
    """The header columns: URIs without angle brackets, digests without ``sha1:``."""
    row = {column: headers.get(name) for column, name in HEADER_COLUMNS.items()}
    for column in ("record_id", "refers_to"):
        row[column] = row[column] and row[column].removeprefix("<").removesuffix(">")
    row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
    return row


TESTS = {
    EqualTo: lambda value, test: value is not None and value == test.value,
    In: lambda value, test: value is not None and value in test.value,
    StringStartsWith: lambda value, test: value is not None and value.startswith(test.value),
    IsNull: lambda value, test: value is None,
    IsNotNull: lambda value, test: value is not None,
}


def records(source: PlainRecords | PackedRecords, tests: list[Filter], with_size: bool,
            with_payload: bool) -> Iterator[dict]:
    """The records whose headers pass all tests, as rows of ``SCHEMA``."""
    while source.next_record():
        lines = head(source)
        if not lines.strip():
            continue
        if not lines.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {lines[:40]!r}")
        headers = fields(lines)
        row = columns_of(headers) | {"headers": headers, "payload_bytes": None, "payload": None}
        left = int(headers.get("content-length", 0))
        if not all(TESTS[type(test)](row[test.attribute[0]], test) for test in tests):
            source.skip(left + 4)
            continue
        if with_size or with_payload:
            http = headers.get("content-type", "").startswith("application/http")
            answer = head(source, left) if http else b""
            left -= len(answer)
            told = fields(answer).get("content-length", "") if row["record_type"] == "revisit" else ""
            row["payload_bytes"] = int(told) if told.isdigit() else left
            if with_payload and row["record_type"] != "revisit":
                row["payload"] = source.read(left)
                left = 0
        source.skip(left + 4)
        yield row


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, schema
        self.tests: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for test in filters:
            if type(test) in TESTS and test.attribute[0] in HEADER_COLUMNS:
                self.tests.append(test)
            else:
                yield test

    def partitions(self) -> list[InputPartition]:
        system, root = opened(self.path)
        found = system.get_file_info(root)
        if found.type == fs.FileType.Directory:
            files = system.get_file_info(fs.FileSelector(root, recursive=True))
        else:
            files = [found]
        groups, size = [], PARTITION_BYTES
        for file in sorted(files, key=lambda file: file.path):
            hidden = re.search(r"(^|/)[_.]", file.path[len(root):])
            if file.type == fs.FileType.Directory or hidden or not file.size:
                continue
            if size + file.size > PARTITION_BYTES:
                groups.append(Files([]))
                size = 0
            groups[-1].paths.append(file.path)
            size += file.size
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = opened(self.path)
        names, schema = self.schema.fieldNames(), to_arrow_schema(self.schema)
        rows, held = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                packed = file.read(2) == b"\x1f\x8b"
                file.seek(0)
                source = PackedRecords(file) if packed else PlainRecords(file)
                for row in records(source, self.tests, "payload_bytes" in names, "payload" in names):
                    rows.append({name: row[name] for name in names})
                    held += len(row["payload"] or b"") + 1000
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


# Writing


def record(row: dict) -> bytes:
    """One record in the archive's form; see ``WarcWriter`` for the columns."""
    payload, revisit = row.get("payload") or b"", row["record_type"] == "revisit"
    size = row.get("payload_bytes") if revisit else len(payload)
    block = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {size or 0}\r\n\r\n").encode() + (b"" if revisit else payload)
    digest, refers_to = row.get("payload_digest"), row.get("refers_to")
    named = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row.get("date") or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": row.get("target_uri"),
        "WARC-Payload-Digest": digest and f"sha1:{digest}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    # A line feed within a value would end the header.
    lines = [f"{name}: " + value.replace("\r", "%0D").replace("\n", "%0A")
             for name, value in named.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def packed_record(data: bytes) -> bytes:
    """A gzip member whose header tells its packed length, so that readers can pass over it."""
    deflater = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflater.compress(data) + deflater.flush()
    start = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff"
    lengths = struct.pack("<H2sHII", 12, b"sl", 8, len(start) + 14 + len(body) + 8,
                          len(data) & 0xFFFFFFFF)
    return start + lengths + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


@dataclass
class Written(WriterCommitMessage):
    names: list[str] = field(default_factory=list)


class WarcWriter(DataSourceArrowWriter):
    """Appends archives of ``response`` and ``revisit`` records to a folder.

    Columns: record_id and record_type; where present also target_uri, date, refers_to,
    payload_digest (base32 SHA-1), payload (binary) and, for revisits, payload_bytes, the
    size of the payload that they refer to. Tasks write into a hidden folder; the files of
    those that succeeded move to their place together, so a task that is run again
    leaves nothing twice.
    """

    def __init__(self, path: str):
        self.path, self.hidden = path, f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = opened(self.path)
        system.create_dir(f"{root}/{self.hidden}")
        done, file = Written(), None
        try:
            for row in (row for batch in iterator for part in sliced(batch) for row in part.to_pylist()):
                if file is None:
                    done.names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    file = system.open_output_stream(f"{root}/{self.hidden}/{done.names[-1]}",
                                                     compression=None)
                file.write(packed_record(record(row)))
                if file.tell() >= FILE_BYTES:
                    file.close()
                    file = None
        finally:
            if file is not None:
                file.close()
        return done

    def commit(self, messages: list[Written | None]) -> None:
        system, root = opened(self.path)
        for name in (name for message in messages if message for name in message.names):
            system.move(f"{root}/{self.hidden}/{name}", f"{root}/{name}")
        self.drop_hidden(system, root)

    def abort(self, messages: list[Written | None]) -> None:
        self.drop_hidden(*opened(self.path))

    def drop_hidden(self, system: fs.FileSystem, root: str) -> None:
        if system.get_file_info(f"{root}/{self.hidden}").type == fs.FileType.Directory:
            system.delete_dir(f"{root}/{self.hidden}")


def sliced(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch small enough to turn into Python objects."""
    step = max(1, batch.num_rows * BATCH_BYTES // max(batch.nbytes, 1))
    return (batch.slice(at, step) for at in range(0, batch.num_rows, step))


class WarcSource(DataSource):
    """``format("warc")``; the only option is the path."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended; write to a new folder instead")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session, and let Spark hand it conditions."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records of all archives under ``path``; ``columns`` defaults to all of ``SCHEMA``."""
    register(spark)
    whole = _parse_datatype_string(SCHEMA)
    schema = StructType([whole[name] for name in columns or whole.fieldNames()])
    return spark.read.format("warc").schema(schema).load(path)


def write_warc(rows: DataFrame, path: str) -> None:
    """Append the rows to the folder ``path`` as archives; see ``WarcWriter``."""
    register(rows.sparkSession)
    rows.write.format("warc").mode("append").save(path)
