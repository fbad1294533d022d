"""Acoustic monitoring bundles: five CSV tables that together make one project."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import cells, geo
from fieldlake.functions.cells import ID_COLUMN
from fieldlake.functions.expressions import first_true_name, lookup_value, alias_columns
from fieldlake.functions.identifiers import unique_table_name
from fieldlake.functions.text import empty_to_null, has_extension, strip, to_double
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.operators.latest import latest_with_faults
from fieldlake.operators.projection import explode_non_empty_cells, with_id_in_cells
from fieldlake.run import Run
from fieldlake.sources.csv_files import read_csv
from fieldlake.sources.landing import Landing, Source
from fieldlake.storage import stage

# Bundle tables and their id columns (None means keyed by row number). A file maps to the first
# table whose name appears in its path, so ``human_readable_labels`` must come before ``labels``.
BUNDLE_TABLES = {
    "deployments": "deployment_id",
    "human_readable_labels": None,
    "labels": None,
    "sites": "site_id",
    "sound_file_summary": "deployment_id",
}
_BUNDLE_KEY = ["upload_id", "target_name"]
_ROW_KEY = ["target_name", "bundle_table", "row_id"]


def _bundle_files(landing: Landing) -> DataFrame:
    path = F.col("file_path")
    matched_table = first_true_name(
        **{name: path.contains(name) for name in BUNDLE_TABLES}
    )
    is_top_level_csv = ~path.contains("/") & has_extension(path, "csv")
    return landing.uploads("acoustic").withColumn(
        "bundle_table", F.when(is_top_level_csv, matched_table)
    )


def _validate_bundles(files: DataFrame) -> DataFrame:
    def list_tables_where(condition: Callable[[Column], Column]) -> Column:
        file_counts = {
            name: F.count_if(F.col("bundle_table") == name) for name in BUNDLE_TABLES
        }
        return F.concat_ws(
            ", ",
            *(F.when(condition(count), name) for name, count in file_counts.items()),
        )

    bundles = files.groupBy(*_BUNDLE_KEY).agg(
        list_tables_where(lambda count: count > 1).alias("duplicate_tables"),
        list_tables_where(lambda count: count == 0).alias("missing_tables"),
        F.min(F.when(F.col("bundle_table").isNotNull(), F.col("text_fault"))).alias(
            "text_fault"
        ),
    )
    has_duplicates = F.col("duplicate_tables") != ""
    has_missing = F.col("missing_tables") != ""
    valid_bundles = bundles.filter(
        ~has_duplicates & ~has_missing & F.col("text_fault").isNull()
    )
    name_owners = stage(
        valid_bundles.groupBy("target_name").agg(F.min("upload_id").alias("owner"))
    )
    rejection_reason = first_true_name(
        name_taken=F.col("owner") < F.col("upload_id"),
        duplicate_table=has_duplicates,
        missing_table=has_missing,
    )
    status = F.coalesce(rejection_reason, "text_fault", F.lit("accepted"))
    return bundles.join(name_owners, "target_name", "left").select(
        *_BUNDLE_KEY, status.alias("status"), "duplicate_tables", "missing_tables"
    )


def _project_table_name(prefix: str) -> Column:
    project = F.concat(F.lit(f"{prefix}_"), "target_name")
    return unique_table_name(project, F.concat(F.lit("_"), "bundle_table"))


def _reject_existing_names(
    statuses: DataFrame, stored_tables: DataFrame, prefix: str
) -> DataFrame:
    """Reject a bundle as ``name_taken`` if an earlier run stored any of its project's tables."""
    conflicts = (
        statuses.filter("status = 'accepted'")
        .withColumn("bundle_table", F.explode(F.lit(list(BUNDLE_TABLES))))
        .join(
            stored_tables,
            _project_table_name(prefix) == F.col("table_name"),
            "left_semi",
        )
        .select(*_BUNDLE_KEY, F.lit("name_taken").alias("refusal"))
        .distinct()
    )
    joined = statuses.join(conflicts, _BUNDLE_KEY, "left")
    return joined.withColumn("status", F.coalesce("refusal", "status")).drop("refusal")


def _filter_accepted_files(files: DataFrame, statuses: DataFrame) -> DataFrame:
    return files.join(statuses.filter("status = 'accepted'"), _BUNDLE_KEY, "left_semi")


def _read_table_rows(files: DataFrame) -> DataFrame:
    """Read the bundle tables into rows with ``row_id`` and ``cells``."""
    id_column = lookup_value(BUNDLE_TABLES, "bundle_table")
    natural_id = empty_to_null(strip(F.col("cells")[id_column]))
    row_id = F.when(id_column.isNull(), (F.col("row_no") - 1).cast("string")).otherwise(
        natural_id
    )
    rows = (
        read_csv(files.filter("bundle_table IS NOT NULL"))
        .filter("row_no IS NOT NULL")
        .withColumn("cells", cells.from_row("header", "values"))
        .withColumns({"row_id": row_id, "position": F.struct("file_id", "row_no")})
        .select(*_ROW_KEY, "cells", "position")
    )
    return flag_faults(rows, no_id=F.col("row_id").isNull())


def acoustic_bundle_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each bundle has its five tables exactly once, in UTF-8, and an unused name."""
    return _validate_bundles(_bundle_files(Landing.of(spark, source)))


def acoustic_bundle_load(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    table_prefix: str = "acoustic",
) -> DataFrame:
    """Load each valid bundle into five project tables, with sites as points; return a row per cell.

    For a rejected bundle, only the rejection reason is written. A project is loaded only once: its
    tables are written together in the final step, after which its name cannot be reused.
    """
    run = Run(spark, "acoustic_bundle_load", source, destination)
    uploads = _bundle_files(run.landing)
    statuses = _reject_existing_names(
        _validate_bundles(uploads), run.warehouse.tables(), table_prefix
    )
    files = _filter_accepted_files(uploads, run.report(statuses, "bundles"))
    cells_col = F.col("cells")
    is_site = F.col("bundle_table") == "sites"
    location = F.when(
        is_site,
        geo.place(to_double(cells_col["longitude"]), to_double(cells_col["latitude"])),
    )
    latest_rows = latest_with_faults(
        _read_table_rows(files), _ROW_KEY, "position"
    ).withColumn("place", location)
    rows, _ = run.together(lambda: stage(latest_rows), lambda: run.land_uploads(files))
    run.quarantine(rows, "position.*", "target_name", "bundle_table", "cells")
    geometry = F.when(
        is_site, geo.geometry_to_cells(geo.point("place.lon", "place.lat"))
    )
    records = accepted(rows).withColumns(
        {
            "table_name": _project_table_name(table_prefix),
            "cells": cells.merge_cells(cells.drop_keys(cells_col, ID_COLUMN), geometry),
        }
    )
    run.warehouse.upsert(records)
    return explode_non_empty_cells(
        with_id_in_cells(accepted(rows)), *_ROW_KEY, repeat=["place.lon", "place.lat"]
    )


def acoustic_detections_by_site(spark: SparkSession, source: Source) -> DataFrame:
    """Count detections per project, site and call label, with site names and readable labels."""
    files = _bundle_files(Landing.of(spark, source))
    is_required = F.col("bundle_table").isin("labels", "sites", "human_readable_labels")
    cells_col = F.col("cells")
    text_columns = ("label", "datetime", "site_name", "human_readable")
    rows = stage(
        _read_table_rows(
            _filter_accepted_files(
                files.filter(is_required), stage(_validate_bundles(files))
            )
        ).select(
            "target_name",
            "bundle_table",
            "position.row_no",
            empty_to_null(strip(cells_col["site_id"])).alias("site_id"),
            *(empty_to_null(cells_col[name]).alias(name) for name in text_columns),
        )
    )

    def join_lookup(df: DataFrame, table: str, key: str, value: str) -> DataFrame:
        table_rows = rows.filter(F.col("bundle_table") == table)
        lookup = table_rows.groupBy("target_name", key).agg(
            F.max_by(value, "row_no").alias(value)
        )
        return df.join(lookup, ["target_name", key], "left")

    group_keys = ["target_name", "site_id", "label"]
    metrics = {
        "detections": F.count("*"),
        "active_days": F.count_distinct(F.substring("datetime", 1, 10)),
        "first_heard": F.min("datetime"),
        "last_heard": F.max("datetime"),
    }
    detections = rows.filter("bundle_table = 'labels'").dropna(subset=group_keys)
    counts = detections.groupBy(*group_keys).agg(*alias_columns(**metrics))
    counts = join_lookup(counts, "sites", "site_id", "site_name")
    counts = join_lookup(counts, "human_readable_labels", "label", "human_readable")
    return counts.select(*group_keys, "site_name", "human_readable", *metrics)
