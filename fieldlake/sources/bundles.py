"""Unpack app-exported bundles into the individual files that the load jobs expect."""

import sqlite3
import uuid
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.text import has_extension
from fieldlake.operators.faults import accepted
from fieldlake.operators.projection import union_all
from fieldlake.operators.row_streams import expand_rows
from fieldlake.sources.archives import extract_members, read_members
from fieldlake.sources.plain_files import (
    ARCHIVE_EXTENSIONS,
    assign_file_ids,
    with_upload_contents,
)
from fieldlake.sources.sqlite_files import (
    iter_csv_chunks,
    open_sqlite_uri,
    list_table_names,
    table_rows,
)
from fieldlake.storage import stage, create_temp_folder
from fieldlake.task_io import put

UNREADABLE_CATALOG = "unreadable_catalog"


def _unzip_uploads(uploads: DataFrame) -> DataFrame:
    """Extract readable archives to a temp folder and return their members plus all other files."""
    folder = create_temp_folder(uploads.sparkSession, "members")
    archives = uploads.filter(has_extension("file_path", *ARCHIVE_EXTENSIONS))
    members = stage(accepted(read_members(archives))).withColumn(
        "path", F.concat_ws("/", "file_id", "member_no")
    )
    if not stage(extract_members(archives, members, folder)).isEmpty():
        raise OSError(f"Cannot create files in {folder}")
    extracted = members.withColumns(
        {
            "file_path": F.col("member_path"),
            "file_uri": F.concat(F.lit(f"{folder}/"), "path"),
        }
    ).select(*(name for name in uploads.columns if name != "file_text"), "member_no")
    return union_all(
        [with_upload_contents(extracted), uploads.join(members, "file_id", "left_anti")]
    )


def _export_catalog_tables(folder: str, path: str, uri: str) -> Iterator[tuple]:
    """Stream each table to a CSV file. Yield nothing unless the entire catalog is readable."""
    tables = []
    with suppress(sqlite3.Error, OverflowError), open_sqlite_uri(uri) as catalog:
        for table_no, table in enumerate(list_table_names(catalog), 1):
            file_name = uuid.uuid4().hex
            if not put(folder, file_name, iter_csv_chunks(table_rows(catalog, table))):
                raise OSError(f"Cannot create files in {folder}")
            tables.append(
                (
                    table_no,
                    f"{path[: path.rfind('/') + 1]}{table}.csv",
                    f"{folder}/{file_name}",
                )
            )
        yield from tables


def unpack_bundles(uploads: DataFrame) -> DataFrame:
    """Replace each readable archive with its members and assign new file IDs.

    A SQLite camera-trap catalog (``.ddb``) is followed by one CSV file per table. If no tables are
    exported, its ``text_fault`` is set to ``UNREADABLE_CATALOG``.
    """
    files = stage(_unzip_uploads(uploads))
    is_catalog = has_extension("file_path", "ddb") & F.col("file_uri").isNotNull()
    exported = expand_rows(
        files.filter(is_catalog).drop("file_text"),
        partial(
            _export_catalog_tables, create_temp_folder(uploads.sparkSession, "tables")
        ),
        ["file_path", "file_uri"],
        "table_no int, file_path string, file_uri string",
    )
    tables = stage(with_upload_contents(stage(exported))).fillna(0, ["member_no"])
    readable_catalogs = tables.filter("table_no = 1").select(
        "file_id", "member_no", F.lit(True).alias("is_read")
    )
    catalog_fault = F.when(is_catalog & F.col("is_read").isNull(), UNREADABLE_CATALOG)
    validated = files.fillna(0, ["member_no"]).join(
        readable_catalogs, ["file_id", "member_no"], "left"
    )
    validated = validated.withColumns(
        {"text_fault": F.coalesce(catalog_fault, "text_fault"), "table_no": F.lit(0)}
    )
    unpacked = union_all([validated, tables])
    sort_keys = ["bundle_id", "member_no", "table_no"]
    return assign_file_ids(
        unpacked.withColumnRenamed("file_id", "bundle_id"), *sort_keys
    ).select(*uploads.columns)
