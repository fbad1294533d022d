"""Convert ordinary files and tables to landing table schemas, for use as ``Landing`` overrides."""

import codecs
import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import cells
from fieldlake.functions.cells import ID_COLUMN
from fieldlake.functions.expressions import ColumnOrName, quote_identifier
from fieldlake.functions.text import from_base64, has_extension
from fieldlake.operators.ordered import with_ordinal
from fieldlake.operators.row_streams import repartition_evenly, expand_rows
from fieldlake.sources import pieces
from fieldlake.sources.folder_tree import list_files
from fieldlake.storage import Location, stage
from fieldlake.task_io import (
    LONGEST_VALUE_BYTES,
    iter_chunks,
    resolve_file_system,
    is_file,
    is_permanent_error,
    open_file,
)

# Landing tables store the ``file_text`` of these formats as base64.
ARCHIVE_EXTENSIONS = ("zip", "kmz")
# These formats are read from their URI in splits, so large files do not need ``file_text``.
LINE_DELIMITED_EXTENSIONS = ("geojsonl", "geojsons", "jsonl", "ld", "ndjson")
_SPLITTABLE_EXTENSIONS = (
    "csv",
    "geojson",
    "gpx",
    "json",
    "kml",
    "xml",
    *LINE_DELIMITED_EXTENSIONS,
)


def decode_file_bytes(path: str) -> Column:
    """Decode ``file_text`` to bytes, returning null for an archive that is not valid base64."""
    is_archive = has_extension(path, *ARCHIVE_EXTENSIONS)
    return F.when(is_archive, from_base64("file_text")).otherwise(
        F.col("file_text").cast("binary")
    )


def decode_file_bytes_or_raw(path: str) -> Column:
    """Like ``decode_file_bytes``, but fall back to the raw bytes if decoding fails."""
    return F.coalesce(decode_file_bytes(path), F.col("file_text").cast("binary"))


def compute_upload_md5() -> Column:
    """Return an upload's ``file_md5``, falling back to the MD5 of its ``file_text``."""
    return F.coalesce("file_md5", F.md5("file_text"))


def _read_contents(
    with_text: bool, piece_bytes: int, uri: str | None, piecewise: bool
) -> Iterator[tuple]:
    if uri is None or not is_file(uri):
        yield None, None, None, None
        return
    file = open_file(uri)
    digest = hashlib.md5()
    decoder = codecs.getincrementaldecoder("utf-8")()
    size, text_chunks = file.size(), []
    is_inline = with_text and size <= (
        piece_bytes if piecewise else LONGEST_VALUE_BYTES
    )
    fault = "too_large" if with_text and not (is_inline or piecewise) else None
    for chunk in chain(iter_chunks(file), [b""]):
        digest.update(chunk)
        try:
            text = (
                decoder.decode(chunk, final=not chunk)
                if with_text and not fault
                else ""
            )
        except UnicodeDecodeError:
            is_inline, fault = False, "not_utf8"
        if is_inline:
            text_chunks.append(text)
    yield size, digest.hexdigest(), "".join(text_chunks) if is_inline else None, fault


def with_contents(
    files: DataFrame, with_text: bool = True, piecewise: Column | None = None
) -> DataFrame:
    """Add ``size_bytes``, ``file_md5`` and ``file_text`` for each ``file_uri``.

    If the text cannot be loaded, ``text_fault`` is ``not_utf8`` or ``too_large``. A file that is
    only deferred to be read in splits (``piecewise``) has no fault.
    """
    output_schema = (
        "size_bytes bigint, file_md5 string, file_text string, text_fault string"
    )
    input_columns = ["file_uri", F.lit(False) if piecewise is None else piecewise]
    return expand_rows(
        files,
        partial(_read_contents, with_text, pieces.PIECE_BYTES),
        input_columns,
        output_schema,
    )


def with_upload_contents(files: DataFrame) -> DataFrame:
    """Apply ``with_contents``, deferring large files in splittable formats to be read in splits."""
    return with_contents(
        repartition_evenly(files),
        piecewise=has_extension("file_path", *_SPLITTABLE_EXTENSIONS),
    )


def _hash_file(uri: str) -> str | None:
    try:
        with open_file(uri) as file:
            return hashlib.file_digest(file, "md5").hexdigest()
    except OSError as error:
        if not is_permanent_error(error):
            raise
        return None


def compute_file_md5(uri: ColumnOrName) -> Column:
    """Return the MD5 of the file at a URI, or null if it is unreadable.

    No files are read unless the column is used.
    """

    @F.arrow_udf("string")
    def checksum(uris: pa.Array) -> pa.Array:
        return pa.array(
            [uri and _hash_file(uri) for uri in uris.to_pylist()], pa.string()
        )

    return checksum(uri)


def _with_file_uri(files: DataFrame, folder: str) -> DataFrame:
    uri = F.concat(F.lit(f"{Location(files.sparkSession, folder).uri()}/"), "path")
    return repartition_evenly(files.withColumn("file_uri", uri))


def read_folder_contents(
    files: DataFrame, folder: str, with_text: bool = True
) -> DataFrame:
    """Apply ``with_contents`` to each ``path`` under a folder; missing files yield nulls."""
    return with_contents(_with_file_uri(files, folder), with_text)


def with_exists_flag(files: DataFrame, folder: str) -> DataFrame:
    """Add an ``exists`` column indicating whether each ``path`` under a folder is a file."""
    return expand_rows(
        _with_file_uri(files, folder),
        lambda uri: [(is_file(uri),)],
        ["file_uri"],
        "exists boolean",
    )


def _create_uri_df(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(uris))).alias("root")
    )


def list_entries(
    spark: SparkSession, folder: str, subfolders: Sequence[str]
) -> DataFrame:
    """List the direct children of the given subfolders, with ``path`` relative to ``folder``."""
    root = Location(spark, folder).uri()

    def list_subfolder(subfolder: str) -> Iterator[tuple]:
        file_system, path = resolve_file_system(f"{root}/{subfolder}")
        for entry in file_system.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        ):
            yield (f"{subfolder}/{entry.base_name}",)

    return expand_rows(
        _create_uri_df(spark, subfolders),
        list_subfolder,
        ["root"],
        "path string",
        ["root"],
    )


def assign_file_ids(files: DataFrame, *order_by: str) -> DataFrame:
    """Add a sequential ``file_id`` by the unique key ``order_by``, without sorting file contents."""
    ordinals_df = with_ordinal(files.select(*order_by), *order_by)
    return files.join(
        ordinals_df.select(*order_by, (F.col("place") + 1).alias("file_id")),
        list(order_by),
    )


def read_uploads(
    spark: SparkSession,
    path: str,
    target_name: str,
    *,
    data_source: str | None = None,
    id_column: str | None = None,
    lon_column: str | None = None,
    lat_column: str | None = None,
) -> DataFrame:
    """Read a file, glob pattern or folder as one upload in ``upload_files``, ordered by path.

    Each file keeps its ``file_uri``, from which it is ingested regardless of extension, size or
    encoding.
    """
    listing_df = list_files(spark, path).withColumnRenamed("modified_at", "landed_at")
    options = {
        "channel": None,
        "target_name": target_name,
        "data_source": data_source,
        "id_column": id_column,
        "lon_column": lon_column,
        "lat_column": lat_column,
    }
    return stage(with_upload_contents(assign_file_ids(listing_df, "file_uri"))).select(
        "file_id",
        F.lit(1).cast("bigint").alias("upload_id"),
        *(F.lit(value).cast("string").alias(name) for name, value in options.items()),
        "file_path",
        "landed_at",
        "file_text",
        "file_uri",
        "file_md5",
        "size_bytes",
        "text_fault",
    )


def to_binary_uploads(uploads_df: DataFrame) -> DataFrame:
    """Convert the output of ``read_uploads`` to the ``binary_uploads`` schema."""
    return uploads_df.drop("file_text", "size_bytes", "text_fault")


def as_bucket_objects(files: DataFrame) -> DataFrame:
    """Convert a file listing with contents and ``landed_at`` to the ``bucket_objects`` schema."""
    return files.select(
        F.col("file_path").alias("object_path"),
        "size_bytes",
        F.base64(F.unhex("file_md5")).alias("md5_base64"),
        "landed_at",
        "file_text",
        "file_uri",
    )


def read_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alert provider's bucket, or a copy of it, as ``bucket_objects``."""
    files = stage(with_contents(repartition_evenly(list_files(spark, folder))))
    return as_bucket_objects(files.withColumnRenamed("modified_at", "landed_at"))


def read_lake_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List a lake folder as ``lake_files``. Contents are read only by jobs that compare checksums."""
    files = repartition_evenly(list_files(spark, folder))
    return files.select(
        "file_path",
        "size_bytes",
        compute_file_md5("file_uri").alias("md5_hex"),
        "modified_at",
    )


def to_warehouse_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Convert a wide table with an ``_id`` column (e.g. read over JDBC) to ``warehouse_rows``."""
    columns_by_name = {column: F.col(quote_identifier(column)) for column in df.columns}
    return df.select(
        F.lit(table_name).alias("table_name"),
        columns_by_name.pop(ID_COLUMN).cast("string").alias("row_id"),
        cells.of(**columns_by_name).alias("cells"),
    )
