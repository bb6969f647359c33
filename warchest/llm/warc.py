"""Read, write, parse and build WARC records (ISO 28500) stored in a binary column."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    btrim,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rpad,
    substring,
    substring_index,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

VERSION = "WARC/1.1"
LINE_END = "\r\n"
BLANK_LINE = 2 * LINE_END

BATCH_BYTES = 8 << 20
MAX_HEADER_BYTES = 1 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record": pa.binary(),
        "error": pa.string(),
    }
)
_CONTENT_LENGTH = re.compile(rb"^content-length:[ \t]*(\d+)", re.I | re.M)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per ``record``, with its ``path`` and uncompressed ``offset``.

    Files are streamed, so memory usage scales with the largest record. A corrupt file yields the records before the
    corruption, followed by one row with an ``error``. An empty file yields no rows.
    """
    files_df = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return files_df.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))


def write_warc(records_df: DataFrame, path: str, *partition_by: str) -> None:
    """Write the ``record`` column to gzipped WARC files in the new directory ``path``, skipping null records."""
    # Spark's text writer passes bytes through unchanged, and its line separator restores each record's terminator.
    body = substring("record", 1, length("record") - len(BLANK_LINE)).cast("string")
    lines_df = records_df.where("record IS NOT NULL").select(
        *partition_by, body.alias("record")
    )
    lines_df.write.partitionBy(*partition_by).text(
        path, compression="gzip", lineSep=BLANK_LINE
    )


def extract_head(message: Column) -> Column:
    """Return a WARC record or HTTP message up to its first blank line, as a string without UTF-8 validation."""
    return substring_index(
        substring_index(message.cast("string"), "\n\r\n", 1), "\n\n", 1
    )


def extract_body(message: Column, head: Column) -> Column:
    """Return the bytes of ``message`` after its ``head`` and the blank line."""
    separator_pos = octet_length(head) + 2
    separator_length = when(
        substring(message, separator_pos, 1) == lit(b"\r"), 2
    ).otherwise(1)
    return substring(message, separator_pos + separator_length, length(message))


def normalise_headers(head: Column) -> Column:
    """Convert ``head`` to valid UTF-8 and unfold continuation lines so that each field is on one line."""
    return regexp_replace(make_valid_utf8(head), r"\r?\n[ \t]+", " ")


def field(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null if missing or empty."""
    value = btrim(regexp_extract(headers, rf"(?i)\n{name}:([^\r\n]*)", 1), lit(" \t"))
    return nullif(value, lit(""))


def fields(headers: Column) -> Column:
    """Return the ``name`` and ``value`` of every header field in order, including duplicate names."""
    names, values = (
        regexp_extract_all(headers, lit(r"\n([^:\s]++):[ \t]*+([^\r\n]*)"), group)
        for group in (1, 2)
    )
    return arrays_zip(names.alias("name"), values.alias("value"))


def hex_to_base32(hex_digest: Column, num_digits: int = 40) -> Column:
    """Convert a hexadecimal digest of length ``num_digits`` to unpadded Base32 (RFC 4648)."""
    groups = (
        rpad(substring(hex_digest, start, 10), 10, "0")
        for start in range(1, num_digits + 1, 10)
    )
    converted = concat(*(lpad(conv(group, 16, 32), 8, "0") for group in groups))
    converted = substring(converted, 1, -(-4 * num_digits // 5))
    return translate(
        converted,
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def format_warc_digest(sha1: Column) -> Column:
    """Format a hexadecimal SHA-1 digest as a WARC header value (``sha1:<base32>``)."""
    return concat(lit("sha1:"), hex_to_base32(sha1))


def record_id(*name_parts: Column) -> Column:
    """Build a record ID from a name-based UUID, which is deterministic across runs and task retries."""
    digest = md5(concat_ws(" ", *name_parts))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_record(headers: Mapping[str, Column], block: Column) -> Column:
    """Serialise the non-null ``headers`` and the binary ``block`` as a WARC record, adding ``Content-Length``."""
    headers = {**headers, "Content-Length": length(block).cast("string")}
    lines = (concat(lit(f"{name}: "), value) for name, value in headers.items())
    head = concat_ws(LINE_END, lit(VERSION), *lines).cast("binary")
    blank_line = lit(BLANK_LINE.encode())
    return concat(head, blank_line, block, blank_line)


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        with io.BufferedReader(
            file_system.open_input_stream(path, compression=None), 1 << 20
        ) as file:
            for row in _stream_records(
                gzip.GzipFile(fileobj=file) if file.peek(2)[:2] == b"\x1f\x8b" else file
            ):
                rows.append(row | {"path": uri})
                buffered_bytes += len(row.get("record", b""))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _stream_records(stream: BinaryIO) -> Iterator[dict]:
    offset = 0
    try:
        while line := stream.readline(MAX_HEADER_BYTES):
            if line.strip():
                record = _read_record(stream, line)
                yield {"offset": offset, "record": record + BLANK_LINE.encode()}
                offset += len(record)
            else:
                offset += len(line)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"offset": offset, "error": str(error)}


def _read_record(stream: BinaryIO, first_line: bytes) -> bytes:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("no record starts here")
    record, line = bytearray(first_line), first_line
    while line.strip(b"\r\n") and len(record) < MAX_HEADER_BYTES:
        record += (line := stream.readline(MAX_HEADER_BYTES))
    if line not in (b"\r\n", b"\n") or not (
        length_match := _CONTENT_LENGTH.search(bytes(record))
    ):
        raise ValueError("the record's header is incomplete")
    end = len(record) + int(length_match[1])
    while len(record) < end:
        if not (chunk := stream.read(min(end - len(record), BATCH_BYTES))):
            raise ValueError("the record is cut short")
        record += chunk
    return bytes(record)
