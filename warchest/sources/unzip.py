"""Decompress ZIP archives inside tasks, since Spark has no ZIP codec.

A ZIP member is not splittable, so its task does minimal work: it decompresses the member once and chunks the bytes
into blocks of complete lines. All per-line processing happens downstream, in parallel and in the JVM.
"""

from __future__ import annotations

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Serialize this module's code with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 32 << 10
BATCH_BYTES = 4 << 20
READ_AHEAD_BYTES = 1 << 20

# Each line becomes one row, so a member with a line longer than this is treated as unreadable.
MAX_LINE_BYTES = 256 << 20

MEMBER_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "archive_path": pa.string(),
        "uri": pa.string(),
        "member_no": pa.int32(),
    }
)
BLOCK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "archive_path": pa.string(),
        "member": pa.string(),
        "first_line": pa.int64(),
        "block": pa.binary(),
        "error": pa.string(),
    }
)

# Raised for corrupt, encrypted or unsupported content. Storage errors propagate so that Spark retries the task.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"


def list_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per top-level member, indexed by ``member_no``, or one row if the ZIP directory is unreadable."""

    def iter_member_rows(zip_file: zipfile.ZipFile) -> Iterator[dict]:
        return (
            {"member_no": member_no}
            for member_no in range(len(_list_top_level_members(zip_file)))
        )

    for batch in batches:
        rows = []
        for archive in batch.to_pylist():
            with _open_archive(archive) as file:
                rows += [
                    archive | member_row
                    for member_row in _read_or_report_corruption(file, iter_member_rows)
                ]
        yield pa.RecordBatch.from_pylist(rows, MEMBER_SCHEMA)


def inflate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress archives (``zip_bytes``) or members (``uri`` and ``member_no``) using ``read_archive_blocks``."""
    rows, buffered_bytes = [], 0
    for batch in batches:
        for row_index in range(batch.num_rows):
            (archive,) = batch.slice(row_index, 1).to_pylist()
            with _open_archive(archive) as file:
                for row in read_archive_blocks(file, archive.get("member_no")):
                    rows.append(
                        {name: archive[name] for name in ("archive_id", "archive_path")}
                        | row
                    )
                    buffered_bytes += len(row.get("block", b""))
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)
                        rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)


def read_archive_blocks(file: BinaryIO, member_no: int | None = None) -> Iterator[dict]:
    """Yield blocks of lines from all top-level members of an archive, or only from ``member_no``.

    Checksums are verified at the end of a member, so corruption yields a final ``error`` that invalidates all blocks.
    """

    def iter_blocks(zip_file: zipfile.ZipFile) -> Iterator[dict]:
        members = _list_top_level_members(zip_file)
        for member in members if member_no is None else [members[member_no]]:
            first_line = 1
            with io.BufferedReader(zip_file.open(member), BLOCK_BYTES) as stream:
                while block := stream.read(BLOCK_BYTES) + stream.readline(
                    MAX_LINE_BYTES
                ):
                    if len(block) == BLOCK_BYTES + MAX_LINE_BYTES:
                        raise ValueError(
                            f"{member.filename} has a line of more than {MAX_LINE_BYTES} bytes"
                        )
                    yield {
                        "member": member.filename,
                        "first_line": first_line,
                        "block": block.removesuffix(b"\n"),
                    }
                    first_line += block.count(b"\n")

    return _read_or_report_corruption(file, iter_blocks)


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _list_top_level_members(zip_file: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [member for member in zip_file.infolist() if "/" not in member.filename]


def _read_or_report_corruption(
    file: BinaryIO, read_fn: Callable[[zipfile.ZipFile], Iterator[dict]]
) -> Iterator[dict]:
    try:
        yield from read_fn(zipfile.ZipFile(file))
    except (*_CORRUPTION_ERRORS, OSError) as error:
        # zipfile wraps I/O errors on the central directory in BadZipFile, with the original error as its context.
        cause = error.__context__ or error
        if isinstance(cause, OSError) and str(cause) != _BZIP2_CORRUPTION_MESSAGE:
            raise cause from None
        yield {"error": f"{type(error).__name__}: {error}"}


def _open_archive(archive: dict) -> BinaryIO:
    if "zip_bytes" in archive:
        return io.BytesIO(archive["zip_bytes"])
    file_system, path = resolve_uri(archive["uri"])
    return _ReadAheadReader(file_system.open_input_file(path), READ_AHEAD_BYTES)


class _ReadAheadReader(io.BufferedReader):
    """A buffered reader that clamps seeks to the file bounds, so a corrupt offset is not mistaken for a storage error."""

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        size = self.raw.size()
        return super().seek(min(max(offset + (0, self.tell(), size)[whence], 0), size))
