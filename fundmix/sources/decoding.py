"""Decode file bytes into lists of fields, the only read step that has no Spark built-in.

Spark's CSV reader cannot read ZIP archives or binary columns, maps columns by position even when the files
in a scan have different headers, and exposes neither record numbers nor field counts.
These functions run on executors and stream each file as *chunks* of bounded size. Validation and casting
are left to Spark expressions.
"""

import csv
import io
import logging
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

# Buffered chunks are flushed once they hold this many records.
BATCH_RECORDS = 4096

CHUNK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "arrived_at": pa.timestamp("us"),
        "file_size": pa.int64(),
        "file_uri": pa.string(),
        "member_name": pa.string(),
        "missing_members": pa.list_(pa.string()),
        "error": pa.string(),
        "header": pa.list_(pa.string()),
        "first_record_no": pa.int64(),
        "columns": pa.list_(pa.string()),
        "field_counts": pa.list_(pa.int32()),
        "records": pa.list_(pa.list_(pa.string())),
    }
)

# Archives up to this uncompressed size are decompressed once, into memory.
UNPACKED_BYTES = 64 * 2**20

# Exceptions raised for corrupt or encrypted archives and unsupported compression methods.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
)
_CORRUPT_ARCHIVE_ERRORS += (OSError, ValueError)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StorageError(Exception):
    """A storage I/O failure. It does not imply a corrupt file, so the task must fail and be retried."""


def to_chunks(
    batches: Iterable[pa.RecordBatch],
    read: Callable,
    split: Callable,
    missing_tokens: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Apply a ``read_`` function to each file, buffering its chunks and yielding them as record batches."""
    buffer = []
    buffer_size = 0
    empty_array = np.zeros(0, np.int64)
    empty_chunk = {
        "field_counts": empty_array,
        "widths": empty_array,
        "fields": pa.array([], pa.string()),
    }
    for file in (file for batch in batches for file in batch.to_pylist()):
        chunk_defaults = {
            name: file.get(name) for name in CHUNK_SCHEMA.names
        } | empty_chunk
        for chunk in read(file, split):
            buffer.append(chunk_defaults | chunk)
            buffer_size += 1 + len(buffer[-1]["widths"])
            if buffer_size >= BATCH_RECORDS:
                yield _to_record_batch(buffer, missing_tokens)
                buffer, buffer_size = [], 0
    if buffer:
        yield _to_record_batch(buffer, missing_tokens)


def _to_record_batch(
    chunks: list[dict], missing_tokens: Sequence[str]
) -> pa.RecordBatch:
    def to_list_array(lengths: Sequence[int], values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
        )

    fields = pa.concat_arrays([chunk["fields"] for chunk in chunks])
    record_counts = [len(chunk["widths"]) for chunk in chunks]
    field_counts, widths = (
        np.concatenate([chunk[name] for chunk in chunks])
        for name in ("field_counts", "widths")
    )
    values = pc.if_else(
        pc.is_in(fields, pa.array(missing_tokens, pa.string())), None, fields
    )
    metadata_arrays = [
        pa.array([chunk[field.name] for chunk in chunks], field.type)
        for field in list(CHUNK_SCHEMA)[:-2]
    ]
    data_arrays = to_list_array(
        record_counts, pa.array(field_counts, pa.int32())
    ), to_list_array(record_counts, to_list_array(widths, values))
    return pa.RecordBatch.from_arrays(
        [*metadata_arrays, *data_arrays], schema=CHUNK_SCHEMA
    )


def read_loose_file(file: dict, split: Callable) -> Iterator[dict]:
    """Yield the chunks of an unzipped CSV file."""
    with open_file(file) as stream:
        yield from split(stream)


def read_range(file: dict, split: Callable) -> Iterator[dict]:
    """Yield the chunks in the record-aligned byte range from ``start`` to ``stop`` of an unzipped file.

    Parsing is strict because a stray quote would invalidate the boundaries of all later ranges.
    """
    with open_file(file) as stream:
        header = stream.read(file["header_bytes"])
        stream.seek(file["start"])
        content = header + stream.read(file["stop"] - file["start"])
    try:
        for chunk in split(io.BytesIO(content), lenient=False):
            yield chunk | {
                "first_record_no": file["records_before"] + chunk["first_record_no"]
            }
    except csv.Error as error:
        raise ValueError(
            f"{file['file_path']} cannot be cut into ranges after byte {file['start']}"
        ) from error


def read_archive(file: dict, split: Callable) -> Iterator[dict]:
    """Yield the chunks of an archive's ``wanted_members``, defaulting to all its CSV members.

    The first row has no member name and represents the archive itself. If any member cannot be decompressed,
    only that row is emitted, with ``error`` set.
    """
    with open_file(file) as stream:
        try:
            archive = zipfile.ZipFile(stream)
            open_member = _unpack(archive)
        except _CORRUPT_ARCHIVE_ERRORS as error:
            logging.getLogger(__name__).warning(
                "Unreadable archive %s: %r", file["file_path"], error
            )
            yield {"error": str(error) or type(error).__name__}
            return
        available_members = set(archive.namelist())
        requested_members = file["wanted_members"] or sorted(
            name for name in available_members if name.endswith(".csv")
        )
        archive_metadata = {
            "missing_members": [
                name for name in requested_members if name not in available_members
            ]
        }
        yield archive_metadata
        for name in filter(available_members.__contains__, requested_members):
            for chunk in split(open_member(name)):
                yield archive_metadata | chunk | {"member_name": name}


def read_member(file: dict, split: Callable) -> Iterator[dict]:
    """Yield the chunks of one member listed by :func:`read_archive`. The archive-level row passes through."""
    if file["member_name"] is None:
        yield {}
        return
    with open_file(file) as stream:
        yield from split(zipfile.ZipFile(stream).open(file["member_name"]))


def open_file(file: dict) -> BinaryIO:
    """Open a file as a binary stream, from either its inline bytes or its storage URI."""
    if file["file_uri"] is None:
        return io.BytesIO(file["file_bytes"])
    return io.BufferedReader(_StoredFile(file["file_uri"]), 2**20)


class _StoredFile(io.RawIOBase):
    """A stored file that handles invalid offsets like ``BytesIO`` and wraps read failures in ``StorageError``."""

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(
            quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
        )
        self._uri = uri
        self._file = filesystem.open_input_file(path)
        self._position = 0
        self._size = self._file.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if offset < 0 and whence == io.SEEK_SET:
            raise ValueError(f"negative seek value {offset}")
        self._position = max((0, self._position, self._size)[whence] + offset, 0)
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        try:
            content = (
                self._file.read_at(len(buffer), self._position)
                if self._position < self._size
                else b""
            )
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"{self._uri} could not be read") from error
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)


def _unpack(archive: zipfile.ZipFile) -> Callable[[str], BinaryIO]:
    """Decompress every member to verify its checksum, and return a function that opens a member by name."""
    if sum(info.file_size for info in archive.infolist()) <= UNPACKED_BYTES:
        return {
            info.filename: io.BytesIO(archive.read(info)) for info in archive.infolist()
        }.pop
    for info in archive.infolist():
        with archive.open(info) as member:
            while member.read(2**20):
                pass
    return archive.open
