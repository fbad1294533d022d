"""Streaming readers for ZIP archives of any size, processed one member and chunk at a time.

Each archive is read from its row's ``file_uri``, falling back to the base64 in ``file_text``.
"""

import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Container, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldlake.functions.text import from_base64
from fieldlake.operators.row_streams import expand_rows
from fieldlake.sinks.files import is_unsafe_path
from fieldlake.storage import Location, stage
from fieldlake.task_io import LONGEST_VALUE_BYTES, iter_chunks, open_file, put

_MEMBER_SCHEMA = """
    member_no int, member_path string, size_bytes bigint, md5_hex string, content binary,
    content_fault string, fault string"""

# Raised for corrupt or encrypted archives and for unsupported compression methods.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

MemberSelector = Callable[[list[str]], Container[int]]


@contextmanager
def _open_archive(
    stream: io.IOBase,
) -> Iterator[tuple[zipfile.ZipFile, list[zipfile.ZipInfo]]]:
    with stream, zipfile.ZipFile(stream) as archive:
        yield archive, [member for member in archive.infolist() if not member.is_dir()]


def _open_stream(uri: str | None, content: bytes | None) -> io.IOBase:
    return open_file(uri) if uri else io.BytesIO(content)


def _members(
    choose: MemberSelector, uri: str | None, content: bytes | None
) -> Iterator[tuple]:
    # Open outside the try block so that unreachable storage fails the task instead of marking the
    # archive as corrupt.
    stream = _open_stream(uri, content)
    try:
        with _open_archive(stream) as (archive, members):
            digests = [
                hashlib.file_digest(archive.open(m), "md5").hexdigest() for m in members
            ]
            selected = choose([member.filename for member in members])
            for index, (member, digest) in enumerate(zip(members, digests)):
                metadata = index + 1, member.filename, member.file_size, digest
                if index in selected and member.file_size > LONGEST_VALUE_BYTES:
                    yield *metadata, None, "too_large", None
                else:
                    yield *metadata, (
                        archive.read(member) if index in selected else None
                    ), None, None
        if not members:
            yield None, None, None, None, None, None, "no_members"
    except _ARCHIVE_READ_ERRORS:
        yield None, None, None, None, None, None, "corrupt"


def read_members(
    archives: DataFrame, choose: MemberSelector = lambda paths: ()
) -> DataFrame:
    """Return one row per member: ``member_no``, ``member_path``, ``size_bytes`` and ``md5_hex``.

    ``choose`` takes the member paths and returns the zero-based indices of those whose ``content``
    should be loaded. A selected member over ``LONGEST_VALUE_BYTES`` gets the ``content_fault``
    ``too_large``. An archive that cannot be fully read produces one row with the fault ``corrupt``.
    """
    input_cols = ["file_uri", from_base64("file_text")]
    return expand_rows(
        archives, partial(_members, choose), input_cols, _MEMBER_SCHEMA, ["file_text"]
    )


def convert_members(
    archives: DataFrame,
    choose: MemberSelector,
    convert: Callable[[list[tuple[str, bytes]]], Iterable],
    result_schema: StructType,
    row_bytes: int,
) -> DataFrame:
    """Apply ``convert`` to the selected members' paths and contents; return one row per archive.

    A task holds one archive's contents in memory at a time. An archive that cannot be fully read is
    treated as empty. A member over ``LONGEST_VALUE_BYTES`` is skipped and sets ``fault`` to
    ``too_large``.
    """

    def convert_archive(uri: str | None, archive: bytes | None) -> Iterator[tuple]:
        contents, fault = [], None
        for _, path, _, _, content, content_fault, _ in _members(choose, uri, archive):
            fault = fault or content_fault
            if content is not None:
                contents.append((path, content))
        yield *convert(contents), fault

    input_cols = ["file_uri", from_base64("file_text")]
    schema = StructType([*result_schema]).add("fault", "string")
    return expand_rows(
        archives, convert_archive, input_cols, schema, ["file_text"], row_bytes
    )


def extract_members(archives: DataFrame, members: DataFrame, folder: str) -> DataFrame:
    """Stream each ``(file_id, member_no, path)`` member to ``folder``, like ``write_files``."""
    root = Location(archives.sparkSession, folder).uri()

    def extract(
        uri: str | None, content: bytes | None, requested: list[dict]
    ) -> Iterator[tuple]:
        with _open_archive(_open_stream(uri, content)) as (archive, zip_infos):
            for member_no, path, is_unsafe in (member.values() for member in requested):
                if is_unsafe:
                    yield path, "unsafe_path"
                elif not put(
                    root, path, iter_chunks(archive.open(zip_infos[member_no - 1]))
                ):
                    yield path, "unusable_name"

    # Each row collects the member names of just one archive, like its ZIP central directory.
    member = F.struct("member_no", "path", is_unsafe_path("path").alias("unsafe"))
    requested_df = stage(
        members.groupBy("file_id").agg(F.collect_list(member).alias("wanted"))
    )
    joined_df = archives.join(requested_df, "file_id")
    input_cols = ["file_uri", from_base64("file_text"), "wanted"]
    return expand_rows(
        joined_df, extract, input_cols, "path string, fault string", joined_df.columns
    )
