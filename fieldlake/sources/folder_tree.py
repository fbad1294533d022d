"""List folder trees of any size breadth-first, distributing each level's folders across tasks.

Unlike Spark's built-in listing, this includes empty and hidden files and does not collect file
names to the driver.
"""

import os
from collections.abc import Iterator
from datetime import UTC, datetime

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.operators.faults import rejected
from fieldlake.operators.projection import union_all
from fieldlake.operators.row_streams import repartition_evenly, expand_rows
from fieldlake.storage import Location, stage
from fieldlake.task_io import resolve_file_system, is_permanent_error

_ENTRY_SCHEMA = """
    file_uri string, file_path string, kind string, size_bytes bigint, modified_at timestamp,
    fault string"""


def _local_entries(path: str) -> Iterator[tuple]:
    """List a local folder without Arrow, which follows symlink cycles and buffers all entries."""
    with os.scandir(path.encode()) as entries:
        for entry in entries:
            name = entry.name.decode(errors="replace")
            if name.encode() != entry.name:
                yield name, None, None, None, "name_not_utf8"
            elif entry.is_dir(follow_symlinks=False):
                yield name, "folder", None, None, None
            elif os.path.isfile(entry):
                file_stat = entry.stat()
                yield name, "file", file_stat.st_size, datetime.fromtimestamp(
                    file_stat.st_mtime, UTC
                ), None
            else:
                yield name, None, None, None, "not_a_file"


def _list_filesystem_entries(file_system: fs.FileSystem, path: str) -> Iterator[tuple]:
    for entry in file_system.get_file_info(fs.FileSelector(path)):
        yield entry.base_name, (
            "file" if entry.is_file else "folder"
        ), entry.size, entry.mtime, None


def _entries(uri: str, relative: str) -> Iterator[tuple]:
    """Yield the direct children of a folder, or the root itself if it is a file."""
    file_system, path = resolve_file_system(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    try:
        if not relative and (root := file_system.get_file_info(path)).is_file:
            yield uri, root.base_name, "file", root.size, root.mtime, None
            return
        for name, *metadata in (
            _local_entries(path)
            if is_local
            else _list_filesystem_entries(file_system, path)
        ):
            yield f"{uri.rstrip('/')}/{name}", (
                f"{relative}/{name}" if relative else name
            ), *metadata
    except OSError as error:
        if not is_permanent_error(error):
            raise
        yield uri, relative, None, None, None, "unreadable"


def list_tree(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list a folder or the matches of a glob pattern. ``kind`` is file or folder.

    ``file_path`` is relative to the root. Entries that cannot be listed have a null ``kind`` and a
    ``fault``: ``unreadable`` (for a folder), ``name_not_utf8``, or ``not_a_file`` (such as a
    symlink to a folder).
    """
    location = Location(spark, path)
    roots = [location.uri()] if location.exists() else location.glob()
    if not roots:
        raise FileNotFoundError(f"Nothing at {path}")
    folders = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(roots)).alias("file_uri"), F.lit("").alias("file_path")
    )
    levels = []
    while not levels or not folders.isEmpty():
        frontier = repartition_evenly(folders) if levels else folders
        levels.append(
            stage(
                expand_rows(
                    frontier, _entries, ["file_uri", "file_path"], _ENTRY_SCHEMA
                )
            )
        )
        folders = levels[-1].filter("kind = 'folder'").select("file_uri", "file_path")
    return union_all(levels)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the files from ``list_tree``. Raise ``OSError`` if any entry cannot be listed."""
    tree = list_tree(spark, path)
    if failed_entry := rejected(tree).first():
        raise OSError(f"Cannot list {failed_entry.file_uri}: {failed_entry.fault}")
    return tree.filter("kind = 'file'").drop("kind", "fault")
