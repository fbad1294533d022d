"""Chunked file I/O inside Spark tasks, using PyArrow file systems."""

import errno
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 4 << 20
# Spark's size limit for a single value.
LONGEST_VALUE_BYTES = 2**31 - 2**20

# Errors caused by an invalid path. Any other error fails the task so that Spark retries it.
_BAD_NAME_ERRORS = (errno.EEXIST, errno.EISDIR, errno.ENAMETOOLONG, errno.ENOTDIR)


def is_permanent_error(error: OSError) -> bool:
    """Return True for non-retryable errors: file not found, permission denied or invalid path."""
    return (
        isinstance(error, FileNotFoundError | PermissionError)
        or error.errno in _BAD_NAME_ERRORS
    )


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_file_system(uri)
    return file_system.open_input_file(path)


def is_file(uri: str) -> bool:
    file_system, path = resolve_file_system(uri)
    try:
        return "\0" not in path and file_system.get_file_info(path).is_file
    except OSError as error:
        if error.errno not in _BAD_NAME_ERRORS:
            raise
        return False


def iter_chunks(stream: BinaryIO, chunk_size: int = CHUNK_BYTES) -> Iterator[bytes]:
    with stream:
        while chunk := stream.read(chunk_size):
            yield chunk


def put(folder_uri: str, path: str, chunks: Iterable[bytes]) -> bool:
    """Write to a temporary file, then move it into place so readers never see a partial file.

    Returns False if the path is not a valid file path.
    """
    file_system, root = resolve_file_system(folder_uri)
    target_path = posixpath.normpath(f"{root}/{path}")
    parent_dir = posixpath.dirname(target_path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.partial"
    try:
        file_system.create_dir(parent_dir)
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        file_system.move(temp_path, target_path)
    except OSError as error:
        if error.errno not in _BAD_NAME_ERRORS:
            raise
        with suppress(OSError):
            file_system.delete_file(temp_path)
        return False
    return True
