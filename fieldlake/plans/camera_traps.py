"""Camera-trap catalogs, exported as one CSV file per catalog table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import cells
from fieldlake.functions.cells import ID_COLUMN
from fieldlake.functions.expressions import lookup_value
from fieldlake.functions.identifiers import unique_table_name, snake_case
from fieldlake.functions.text import empty_to_null, has_extension, stem
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.operators.latest import latest_with_faults
from fieldlake.operators.projection import (
    compute_once,
    explode_non_empty_cells,
    union_all,
)
from fieldlake.run import Run
from fieldlake.sources.bundles import UNREADABLE_CATALOG
from fieldlake.sources.csv_files import READ_FAULTS, read_csv_chunks, data_rows
from fieldlake.sources.landing import Source
from fieldlake.storage import stage

# Catalog tables to import, keyed by file stem, and the columns to keep for the two template tables.
_CATALOG_TABLE_NAMES = {
    "DataTable": "data",
    "TemplateTable": "data_template",
    "FolderDataInfo": "folder_metadata",
    "FolderDataTemplateTable": "folder_metadata_template",
}
_TEMPLATE_COLUMNS = ["Id", "Type", "Label", "DataLabel", "Tooltip", "List"]
_COLUMNS_BY_TABLE = {
    "data_template": _TEMPLATE_COLUMNS,
    "folder_metadata_template": [*_TEMPLATE_COLUMNS, "Level"],
}
_LEVEL_TABLE_PATTERN = r"^Level0*(\d+)\z"
_ROW_KEY = ["upload_id", "catalog_table", "row_id"]


def _catalog_table_name(path: str) -> Column:
    file_stem = F.when(has_extension(path, "csv"), stem(path))
    level_table = F.when(
        file_stem.rlike(_LEVEL_TABLE_PATTERN),
        F.regexp_replace(file_stem, _LEVEL_TABLE_PATTERN, "level_$1"),
    )
    return F.coalesce(lookup_value(_CATALOG_TABLE_NAMES, file_stem), level_table)


def _column_name(field: Column) -> Column:
    """Map a header field to its column name, or null if the row's catalog table excludes it."""
    name = F.when(F.lower(field) == "id", ID_COLUMN).otherwise(snake_case(field))
    for table, allowed_fields in _COLUMNS_BY_TABLE.items():
        name = F.when(
            (F.col("catalog_table") != table) | field.isin(allowed_fields), name
        )
    return name


def _read_table_chunks(uploads: DataFrame) -> DataFrame:
    """Read CSV chunks of known tables, adding ``catalog_table`` and normalised ``columns``."""
    files = compute_once(uploads, catalog_table=_catalog_table_name("file_path"))
    chunks = read_csv_chunks(files.filter("catalog_table IS NOT NULL"))
    return compute_once(chunks, columns=F.transform("header", _column_name))


def _parse_table_rows(chunks: DataFrame) -> DataFrame:
    entries = F.transform(
        "columns", lambda name, index: cells.entry(name, F.get("values", index))
    )
    selected_cells = cells.from_entries(
        F.filter(entries, lambda entry: entry["key"].isNotNull())
    )
    rows = (
        data_rows(chunks)
        .filter("row_no IS NOT NULL")
        .withColumns(
            {"cells": selected_cells, "position": F.struct("file_id", "row_no")}
        )
        .withColumn("row_id", empty_to_null(F.col("cells")[ID_COLUMN]))
        .select(*_ROW_KEY, "target_name", "cells", "position")
    )
    return flag_faults(rows, no_id=F.col("row_id").isNull())


def camera_catalog_load(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Upsert each catalog's known tables by id, with snake-case columns; return a row per cell.

    The whole catalog is rejected if any table is unreadable or has column names that collide after
    normalisation.
    """
    run = Run(spark, "camera_catalog_load", source, destination)
    uploads = run.landing.uploads("camera")
    non_backup_files = uploads.filter(~F.col("file_path").rlike("(?:^|/)Backups/"))
    chunks = _read_table_chunks(uploads)
    column_names = F.array_compact("columns")
    with_read_faults = chunks.withColumn(
        "fault", F.when(F.col("fault").isin(*READ_FAULTS), F.col("fault"))
    )
    validated = flag_faults(
        with_read_faults,
        column_names_collide=F.size(F.array_distinct(column_names))
        < F.size(column_names),
    )
    unreadable_catalogs = non_backup_files.withColumnRenamed(
        "text_fault", "fault"
    ).filter(F.col("fault") == UNREADABLE_CATALOG)
    files = union_all([validated, unreadable_catalogs]).select(
        "upload_id", "file_id", "catalog_table", "fault"
    )
    rejected_files = run.quarantine(files.distinct(), name="catalogs")
    parsed_rows = _parse_table_rows(
        chunks.join(rejected_files, "upload_id", "left_anti")
    )
    rows = stage(latest_with_faults(parsed_rows, _ROW_KEY, "position"))
    records = accepted(rows).withColumns(
        {
            "table_name": unique_table_name(
                "target_name", F.concat(F.lit("_"), "catalog_table")
            ),
            "cells": cells.drop_keys("cells", ID_COLUMN),
        }
    )
    run.together(
        lambda: run.warehouse.upsert(records),
        lambda: run.land_uploads(non_backup_files),
        lambda: run.quarantine(rows, "upload_id", "position.*", "cells"),
    )
    return explode_non_empty_cells(accepted(rows), *_ROW_KEY).withColumnRenamed(
        "field", "column_name"
    )
