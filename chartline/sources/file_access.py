"""Executor-side listing and reading of source files. Parsing is left to the JVM.

Spark's built-in file sources are unsuitable here: they hold the whole file index in one process,
skip empty files and names that start with '_' or '.', and fail on names that contain ':'.
"""

import bz2
import gzip
import io
import json
import os
import re
import sys
import time
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The only files not treated as data: marker and checksum files from Hadoop's writers.
MARKER_NAME = re.compile(r"_SUCCESS|\..+\.crc|.*_\$folder\$")

LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
CONTENT_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_at": pa.timestamp("us"), "content": pa.string()}
)

_BUFFER_BYTES = 1024 * 1024
_CHUNK_CHARS = 16 * 1024
_BATCH_ROWS = 10_000
# A worker needs many times this much memory to build and send a batch, and does not release it.
_BATCH_BYTES = 512 * 1024
# Once a task has this many subfolders queued, it defers any more to other tasks.
_MAX_PENDING_FOLDERS = 10_000

# Keyed by the magic bytes of each compression format.
_DECOMPRESSORS = {
    b"\x1f\x8b": gzip.open,
    b"BZh": bz2.open,
    b"\x28\xb5\x2f\xfd": lambda stream: pa.input_stream(stream, compression="zstd"),
}


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def walk(
    uri: str, folders: Iterable[str], timeout_seconds: float
) -> Iterator[pa.RecordBatch]:
    """Recursively list files under `folders`, plus subfolders deferred by the time or queue limit.

    Paths are relative to the root `uri`, and folder paths end in a slash.
    """
    entries = _walk_entries(uri, folders, timeout_seconds)
    while rows := list(islice(entries, _BATCH_ROWS)):
        yield _build_batch(rows, LISTING_SCHEMA)
        rows.clear()


def _walk_entries(
    uri: str, folders: Iterable[str], timeout_seconds: float
) -> Iterator[tuple]:
    filesystem, root = open_filesystem(uri)
    pending = deque()
    deadline = time.monotonic() + timeout_seconds

    def drain_pending() -> Iterator[str]:
        while pending and time.monotonic() < deadline:
            yield pending.popleft()

    for folder in chain(folders, drain_pending()):
        for entry in _iter_children(filesystem, f"{root}/{folder}"):
            path = folder + entry.base_name
            if entry.type == fs.FileType.Directory:
                pending.append(f"{path}/")
                if len(pending) > _MAX_PENDING_FOLDERS:
                    yield pending.pop(), None, 0, True
            elif entry.is_file and not MARKER_NAME.fullmatch(entry.base_name):
                yield path, entry.mtime_ns // 1000, entry.size, False
    yield from ((folder, None, 0, True) for folder in pending)


def _iter_children(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries, lazily if it is local. Arrow can only list other folders eagerly."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder.encode()) as entries:
            yield from (
                filesystem.get_file_info(entry.path.decode()) for entry in entries
            )
    else:
        yield from filesystem.get_file_info(fs.FileSelector(folder))


def read(
    uri: str, files: Iterable[dict], line_delimited: bool
) -> Iterator[pa.RecordBatch]:
    """Read the listed files into batches of bounded size, with one row per file or per line.

    A row that exceeds the batch size limit is sent unsplit, in its own batch.
    """
    filesystem, root = open_filesystem(uri)
    rows, batch_bytes = [], 0
    for file in files:
        with filesystem.open_input_stream(
            f"{root}/{file['path']}", compression=None
        ) as stream:
            for content in _read_contents(stream, line_delimited):
                row_bytes = len(content or b"")
                if rows and (
                    len(rows) == _BATCH_ROWS or batch_bytes + row_bytes > _BATCH_BYTES
                ):
                    yield _build_text_batch(rows)
                    rows, batch_bytes = [], 0
                rows.append((file["path"], file["modified_at"], content))
                batch_bytes += row_bytes
    yield _build_text_batch(rows)


def _read_contents(stream: BinaryIO, line_delimited: bool) -> Iterable[bytes | None]:
    """Return a file's full text, or each of its lines, as UTF-8, with None for unreadable content.

    The full text is never held in one str: a single wide character would make every character
    take four bytes.
    """
    chunks = decode(stream, line_delimited)
    if line_delimited:
        return (None if line is None else line.encode() for line in chunks)
    buffer = io.BytesIO()
    for chunk in chunks:
        if chunk is None:
            return [None]
        buffer.write(chunk.encode())
    return [buffer.getvalue()]


def decode(stream: BinaryIO, line_delimited: bool = False) -> Iterator[str | None]:
    """Yield a file's text as chunks or non-blank lines, ending with None if decoding fails.

    Compression and encoding (UTF-8, UTF-16 or UTF-32) are detected from the leading bytes. In
    line-delimited mode every file yields at least one line, so no file goes unaccounted for.
    """
    try:
        reader = io.BufferedReader(_FailFastStream(stream), _BUFFER_BYTES)
        header = reader.peek(4)[:4]
        for magic, decompressor in _DECOMPRESSORS.items():
            if header.startswith(magic):
                reader = io.BufferedReader(decompressor(reader))
        text = io.TextIOWrapper(
            reader, json.detect_encoding(reader.peek(4)[:4]), newline="\n"
        )
        if line_delimited:
            lines = (line for line in text if line.strip(" \t\r\n"))
            yield next(lines, "")
            yield from lines
        else:
            while chunk := text.read(_CHUNK_CHARS):
                yield chunk
    except (OSError, EOFError, UnicodeError, zlib.error):
        yield None


class _FailFastStream(io.RawIOBase):
    """A stream whose I/O errors fail the task instead of being mistaken for file corruption."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        chunk = self._fetch(len(buffer))
        buffer[: len(chunk)] = chunk
        return len(chunk)

    def _fetch(self, size: int) -> bytes:
        try:
            return self._stream.read(size)
        except OSError as error:
            raise RuntimeError(
                "the store failed while a source file was being read"
            ) from error


def _build_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _build_text_batch(rows: list[tuple]) -> pa.RecordBatch:
    """Build a batch from raw buffers, so the content of a single-row batch is not copied."""
    paths, mtimes, contents = (
        [row[column] for row in rows] for column in range(len(CONTENT_SCHEMA))
    )
    validity = pa.array([content is not None for content in contents], pa.bool_())
    end_offsets = accumulate(len(content or b"") for content in contents)
    offsets = pa.array([0, *end_offsets], pa.int32())
    data = pa.py_buffer(b"".join(filter(None, contents)))
    buffers = [validity.buffers()[1], offsets.buffers()[1], data]
    content_array = pa.Array.from_buffers(pa.string(), len(rows), buffers)
    return pa.record_batch([paths, mtimes, content_array], schema=CONTENT_SCHEMA)
