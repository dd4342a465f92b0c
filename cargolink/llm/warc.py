"""Read and write WARC 1.1 archives on any file system that Spark supports."""

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat_ws,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_type

_MEMBER_START = re.compile(b"\x1f\x8b\x08")
_PLAIN_START = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER = re.compile(
    _PLAIN_START.pattern + rb"((?:(?:[\w-]+:|[ \t])[^\r\n]*\r\n)++)\r\n"
)
_FIELD = re.compile(rb"^([\w-]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_RECORD_END = b"\r\n\r\n"
# Gzip members are decompressed in chunks of _INFLATE_BYTES, keeping only the first _HEAD_BYTES.
_INFLATE_BYTES, _HEAD_BYTES = 1 << 13, 1 << 16

# The archive name is the file name, or the partition value for ``write_archives`` output.
_ARCHIVE_NAME = r"^.*/archive=([^/]+)/part-[^/]+$|^.*/([^/]+)$"

_RECORD = pa.struct(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "readable": pa.bool_(),
        "target_uri": pa.string(),
    }
)


class Extent(NamedTuple):
    """A record's byte range and header fields. ``fields`` is None for an unparseable range."""

    start: int
    end: int
    fields: dict[bytes, bytes] | None


def build_resource_record(
    record_key: Column, url: Column, html: Column, captured_at: str
) -> Column:
    """Build a page's WARC resource record as a separate gzip member. Nulls are treated as empty.

    The record id is derived from ``record_key``, and ``captured_at`` is an ISO 8601 timestamp.
    """

    @arrow_udf("binary")
    def compress(records: pa.Array) -> pa.Array:
        return pa.array(
            [_compress_member(record.as_py()) for record in records], pa.binary()
        )

    payload = coalesce(html, lit(""))
    digest = md5(concat_ws("", record_key.cast("string")))
    uuid = regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-8$3-8$4-$5"
    )
    record = format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\n"
        "WARC-Target-URI: %s\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n",
        uuid,
        lit(captured_at),
        regexp_replace(coalesce(url, lit("")), r"[\r\n]", ""),
        octet_length(payload),
        payload,
    )
    return compress(record.cast("binary"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write one file per ``archive``, containing its ``member`` values sorted by ``position``.

    The folder must not exist. Spark's text writer commits the files, so losing an executor leaves
    no partial archive. The writer appends a line separator to each row, so every member's trailing
    zero byte is stripped and written back as that separator.
    """
    sorted_records = records.repartition("archive").sortWithinPartitions(
        "archive", "position", "member"
    )
    content = substring("member", 1, F.length("member") - 1).cast("string")
    sorted_records.select("archive", content).write.partitionBy("archive").text(
        folder, lineSep="\0"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``archive`` name and ``content`` of each file in a folder (under 2 GB per file)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.select(
        regexp_replace("path", _ARCHIVE_NAME, "$1$2").alias("archive"), "content"
    )


def hash_records(archives: DataFrame) -> DataFrame:
    """Return each record's ``archive``, ``offset``, ``length``, ``sha256`` and ``target_uri``.

    Archives may be uncompressed or gzipped per record; hashes cover the stored bytes. Unparseable
    ranges produce rows with ``readable`` set to false, so every byte is covered exactly once. Null
    or empty content produces no rows.
    """

    def build_row(name: str, content: memoryview, extent: Extent) -> tuple:
        start, end, fields = extent
        uri = (fields or {}).get(b"warc-target-uri", b"").decode(errors="replace")
        digest = hashlib.sha256(content[start:end]).digest()
        return name, start, end - start, digest, fields is not None, uri or None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, blob in zip(batch["archive"].to_pylist(), batch["content"]):
                content = memoryview(blob.as_buffer()).cast("B")
                rows = [
                    build_row(name, content, extent) for extent in iter_extents(content)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD))

    non_empty = archives.select("archive", "content").where(F.length("content") > 0)
    return non_empty.mapInArrow(parse, from_arrow_type(_RECORD))


def iter_extents(content: memoryview) -> Iterator[Extent]:
    """Split an archive into extents, resuming at the next complete record after corrupt data."""
    compressed = not _PLAIN_START.match(content) and any(
        _scan_records(content, compressed=True)
    )
    previous_end = 0
    for record in _scan_records(content, compressed):
        if record.start > previous_end:
            yield Extent(previous_end, record.start, None)
        yield record
        previous_end = record.end
    if previous_end < len(content):
        yield Extent(previous_end, len(content), None)


def _scan_records(content: memoryview, compressed: bool) -> Iterator[Extent]:
    start, read_record = (
        (_MEMBER_START, _read_gzip_record)
        if compressed
        else (_PLAIN_START, _read_plain_record)
    )
    position = 0
    while match := start.search(content, position):
        if record := read_record(content, match.start()):
            yield record
        position = record.end if record else match.end()


def _compress_member(record: bytes) -> bytes:
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return member if member.endswith(b"\0") else member + _padding_member()


def _padding_member() -> bytes:
    """Return an empty gzip member to pad records of 16 MB or more, whose last byte is nonzero."""
    return gzip.compress(b"", mtime=0)


def _parse_header(content: bytes | memoryview, start: int) -> Extent | None:
    """Return the record extent declared by the header at ``start``, or None if it is invalid."""
    header = _HEADER.match(content, start)
    fields = (
        {name.lower(): value for name, value in _FIELD.findall(header[1])}
        if header
        else {}
    )
    length = fields.get(b"content-length", b"").strip()
    if not length.isdigit() or len(length) > 18:
        return None
    return Extent(start, header.end() + int(length) + len(_RECORD_END), fields)


def _read_plain_record(content: memoryview, start: int) -> Extent | None:
    record = _parse_header(content, start)
    is_complete = (
        record and content[record.end - len(_RECORD_END) : record.end] == _RECORD_END
    )
    return record if is_complete else None


def _read_gzip_record(content: memoryview, start: int) -> Extent | None:
    inflater = zlib.decompressobj(wbits=31)
    head = b""
    size = 0
    position = start
    try:
        while not inflater.eof and (
            chunk := content[position : position + _INFLATE_BYTES]
        ):
            inflated = inflater.decompress(chunk)
            head += inflated[: _HEAD_BYTES - len(head)]
            size, position = size + len(inflated), position + len(chunk)
    except zlib.error:
        return None
    record = _parse_header(head, 0)
    if not inflater.eof or record is None or record.end != size:
        return None
    end = position - len(inflater.unused_data)
    if (
        content[end - 1]
        and content[end : end + len(_padding_member())] == _padding_member()
    ):
        end += len(_padding_member())
    return Extent(start, end, record.fields)
