"""Export the warehouse to a folder with one CSV file per table, and restore it from that folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import cells
from fieldlake.functions.cells import ID_COLUMN
from fieldlake.functions.csv_text import join_cells
from fieldlake.functions.expressions import alias_columns
from fieldlake.functions.text import has_extension, last_segment, stem
from fieldlake.operators.changes import ROW_KEY, distinct_column_names
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.operators.latest import latest_with_faults
from fieldlake.operators.ordered import with_ordinal
from fieldlake.operators.projection import (
    explode_non_empty_cells,
    union_all,
    with_id_in_cells,
)
from fieldlake.run import Run
from fieldlake.sinks.documents import LINES_PER_PART
from fieldlake.sources.csv_files import read_csv
from fieldlake.sources.folder_tree import list_files
from fieldlake.sources.landing import Source
from fieldlake.sources.plain_files import assign_file_ids
from fieldlake.storage import stage

# Characters that must be percent-encoded when a table name is used as a file name.
_ESCAPES = (("%", "%25"), ("/", "%2F"), ("\0", "%00"))


def _table_to_file_name(table: Column) -> Column:
    for char, escaped in _ESCAPES:
        table = F.replace(table, F.lit(char), F.lit(escaped))
    return F.concat(table, F.lit(".csv"))


def _path_to_table_name(path: str) -> Column:
    name = stem(last_segment(path))
    for char, escaped in reversed(_ESCAPES):
        name = F.replace(name, F.lit(escaped), F.lit(char))
    return name


def write_download(run: Run, folder: str) -> DataFrame:
    """Write each table to ``folder/NAME.csv`` sorted by row ID, and return paths and columns."""
    rows = run.warehouse.rows()
    path = _table_to_file_name(F.col("table_name")).alias("path")
    column_names = F.array_remove(
        F.sort_array(F.collect_list("column_name")), ID_COLUMN
    )
    tables = stage(
        distinct_column_names(rows, "table_name")
        .groupBy("table_name", path)
        .agg(column_names.alias("columns"))
    )
    header = join_cells(F.array_prepend("columns", ID_COLUMN))
    line = join_cells(
        F.array_prepend(cells.values_at("cells", "columns"), F.col("row_id"))
    )
    lines = union_all(
        [
            tables.select("path", header.alias("line")),
            rows.join(tables, "table_name").select(
                "path", "row_id", line.alias("line")
            ),
        ]
    )
    numbered_lines = with_ordinal(lines, "path", F.asc_nulls_first("row_id")).select(
        "path",
        "line",
        *alias_columns(part=F.floor(F.col("place") / LINES_PER_PART), position="place"),
    )
    run.land_documents(numbered_lines, folder)
    return tables


def warehouse_download(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Write every table as a single CSV file, regardless of size, for ``warehouse_restore``.

    Returns each table's file name and column count.
    """
    run = Run(spark, "warehouse_download", source, destination)
    with run.versions("exports", "tables").new() as version_dir:
        tables = write_download(run, f"{version_dir}/tables")
    return tables.select(
        "table_name", *alias_columns(file_name="path", columns=F.size("columns") + 1)
    )


def warehouse_restore(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Restore the warehouse from a source folder containing one CSV file of any size per table.

    The file name determines the table, and each header becomes a string column with the exact same
    name. Empty cells become null. The row ID is the ``_id`` cell, falling back to the ``row_no`` in
    the file. For duplicate IDs, the last row is kept without merging cells. Non-CSV files,
    non-UTF-8 files and files with no rows are quarantined. Returns the non-empty cells of the
    restored rows, read back from the warehouse.
    """
    run = Run(spark, "warehouse_restore", source, destination)
    file_listing = list_files(spark, run.landing.folder).select("file_uri", "file_path")
    files = assign_file_ids(file_listing, "file_uri").withColumn(
        "file_text", F.lit(None).cast("string")
    )
    is_csv = has_extension("file_path", "csv")
    row = F.col("row")
    parsed_rows = (
        read_csv(files.filter(is_csv))
        .withColumn("row", cells.empties_to_null(cells.from_row("header", "values")))
        .select(
            "fault",
            *alias_columns(
                table_name=_path_to_table_name("file_path"),
                row_id=F.coalesce(row[ID_COLUMN], F.col("row_no").cast("string")),
                cells=cells.drop_keys(row, ID_COLUMN),
                position=F.struct(
                    "file_path", F.col("row_no").cast("bigint").alias("row_no")
                ),
            ),
        )
    )
    rows = stage(latest_with_faults(parsed_rows, ROW_KEY, "position"))
    validation_results = union_all(
        [
            rows.select("position.file_path", "fault"),
            flag_faults(file_listing, not_csv=~is_csv),
        ]
    )
    run.together(
        lambda: run.warehouse.upsert_named(accepted(rows)),
        lambda: run.quarantine(validation_results, "file_path"),
    )
    row_numbers = accepted(rows).select(*ROW_KEY, "position.row_no")
    restored_rows = with_id_in_cells(run.warehouse.rows().join(row_numbers, ROW_KEY))
    return explode_non_empty_cells(restored_rows, *ROW_KEY, "row_no").withColumnRenamed(
        "field", "column_name"
    )
