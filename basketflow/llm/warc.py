r"""Web archives (WARC 1.1): written by Spark's text writer, read by a Python data source.

Writing: a record is one value of the text writer, whose line separator is the
blank lines that end a record, so archives land with Spark's commit protocol
on any storage Spark can write to. A payload seen before is not stored again:
its record is a ``revisit`` that refers to the first one.

Reading: ``spark.read.format("warc")`` plans a task per archive. Filters on
the record type and on headers are pushed into the reader, which parses the
headers first and decodes a payload only if the record is wanted and the
requested schema has the ``payload`` column.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith
from pyspark.sql.types import StructType

from basketflow.session import new_work_dir
from basketflow.sources.tables import read_table

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Columns of the data source and the WARC header that each one comes from.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_length long, payload binary"

#: Bytes of payload handed to Spark at a time.
BATCH_BYTES = 4 << 20


def base32_sha1(payload: Column) -> Column:
    """The upper-case base-32 SHA-1 of a binary or string: 20 bits, five hex digits, make four characters."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _urn(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def page_id(urn: Column) -> Column:
    """The page a record id names (null for a page without an id)."""
    return F.nullif(F.regexp_extract(urn, "^<urn:page:(.*)>$", 1), F.lit("")).cast("long")


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and ``first``: the smallest page id with an equal payload.

    ``first`` is null for payloads under ``least_bytes``. A null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    read = pages.select("page_id", "url", html.alias("payload"), base32_sha1(html).alias("digest"))
    firsts = (
        pages.where(F.octet_length(html) >= least_bytes)
        .select("page_id", base32_sha1(html).alias("digest"))
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"))
    )
    return read.join(firsts, "digest", "left")


def warc_record(date: str) -> Column:
    """One record, without the blank lines that end it, from the columns of ``with_first_copies``."""
    revisit = F.coalesce(F.col("first") != F.coalesce("page_id", F.lit(-1)), F.lit(False))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(CRLF * 2),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _urn(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}{CRLF}"),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", _urn(F.col("first"))), F.lit(f"WARC-Profile: {REVISIT_PROFILE}{CRLF}"))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(CRLF),
        block,
    )


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write rows of (page_id, url, html) as compressed archives into the new folder ``path``."""
    records = with_first_copies(pages, least_bytes).select(warc_record(date).alias("value"))
    records.write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)


@dataclass
class Archive(InputPartition):
    path: str


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to a blank line, by lower-case name."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _skip(stream: io.BufferedIOBase, n: int) -> None:
    while n > 0 and (got := len(stream.read(min(n, 1 << 20)))):
        n -= got


def storage_uri(path: str) -> str:
    """``path`` as Arrow names it: Hadoop's connectors for S3 go by s3a and s3n, Arrow's by s3."""
    return re.sub(r"^s3[an]://", "s3://", path)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]) -> None:
        self.path, self.columns, self.wanted = storage_uri(path), columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in HEADERS and isinstance(f, (EqualTo, In, StringStartsWith)):
                kind = "starts" if isinstance(f, StringStartsWith) else "in"
                self.wanted.append((name, kind, tuple(f.value) if isinstance(f, In) else (f.value,)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, root = fs.FileSystem.from_uri(self.path)
        files = store.get_file_info(fs.FileSelector(root, recursive=True))
        shown = [f.path for f in files if f.is_file and f.size and not re.match(r"[._]", f.base_name)]
        return [Archive(p) for p in sorted(shown)]

    def _keeps(self, row: dict) -> bool:
        for name, kind, values in self.wanted:
            value = row[name]
            if value is None or not (value.startswith(values) if kind == "starts" else value in values):
                return False
        return True

    def _records(self, stream: io.BufferedIOBase) -> Iterator[dict]:
        while version := stream.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no WARC record starts with {version[:40]!r}")
            headers = _headers(stream)
            left = int(headers.get("content-length", 0))
            row = {c: headers.get(h) for c, h in HEADERS.items()}
            if not self._keeps(row):
                _skip(stream, left)
                continue
            row["payload_length"] = left
            if headers.get("content-type", "").startswith("application/http"):
                before = stream.count
                stream.readline()
                inner = _headers(stream)
                left -= stream.count - before
                row["payload_length"] = int(inner.get("content-length", left))
            if "payload" in self.columns and row["record_type"] != "revisit":
                row["payload"] = stream.read(left)
            else:
                _skip(stream, left)
            yield row

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        kinds = {"payload_length": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(c, kinds.get(c, pa.string())) for c in self.columns])
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_stream(partition.path, compression=None) as raw:
            plain = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            rows, size = [], 0
            for row in self._records(_Counted(plain)):
                rows.append({c: row.get(c) for c in self.columns})
                size += 200 + len(row.get("payload") or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


class _Counted:
    """A buffered stream that counts the bytes taken from it."""

    def __init__(self, stream: io.IOBase) -> None:
        self.stream, self.count = io.BufferedReader(stream, 1 << 18), 0

    def readline(self) -> bytes:
        line = self.stream.readline()
        self.count += len(line)
        return line

    def read(self, n: int) -> bytes:
        data = self.stream.read(n)
        self.count += len(data)
        return data


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``; a schema given to the reader chooses the columns."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)


def read_warc(spark: SparkSession, path: str, schema: str = SCHEMA) -> DataFrame:
    """Records of all archives under ``path``.

    Spark pushes filters into Python data sources only where the session
    allows it, so this turns ``spark.sql.python.filterPushdown.enabled`` on.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").schema(schema).load(path)


def archived_pages(records: DataFrame) -> DataFrame:
    """What archives hold of each page: payload size and digest, record type and the page a revisit refers to.

    Stored payloads are measured anew; a revisit's figures are those of its headers.
    """
    stored = F.col("record_type") == "response"
    return records.select(
        page_id(F.col("record_id")).alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, base32_sha1(F.col("payload"))).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type",
        page_id(F.col("refers_to")).alias("refers_to"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives on the shared folder, and report what reading them back gives."""
    path = new_work_dir(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), path)
    return archived_pages(read_warc(spark, path))
