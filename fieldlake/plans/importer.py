"""Detect the format of uploaded datasets, parse them and load them into the warehouse."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import cells, geo
from fieldlake.functions.cells import ID_COLUMN
from fieldlake.functions.identifiers import identifier
from fieldlake.functions.ids import fingerprint
from fieldlake.functions.text import has_extension, last_segment, stem
from fieldlake.operators.changes import ROW_KEY, preview_changes
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.operators.projection import union_all
from fieldlake.plans.file_loads import read_identified_features
from fieldlake.plans.form_sources import (
    FORM_SOURCES,
    FormSource,
    apply_form_sources,
    with_source_tags,
)
from fieldlake.plans.tabular_uploads import (
    has_chosen_coordinates,
    with_chosen_coordinates,
)
from fieldlake.plans.upload_copies import (
    explode_copy_lines,
    feature_copies,
    table_copies,
)
from fieldlake.run import Run
from fieldlake.sources.archives import read_members
from fieldlake.sources.csv_files import read_sniffed_csv
from fieldlake.sources.formats import (
    UNREADABLE_FORMATS,
    output_format,
    with_file_format,
)
from fieldlake.sources.gpx import read_gpx
from fieldlake.sources.json_files import read_json_records
from fieldlake.sources.kml import read_kml
from fieldlake.sources.landing import Source
from fieldlake.sources.patrols import read_patrols
from fieldlake.sources.plain_files import ARCHIVE_EXTENSIONS, compute_upload_md5
from fieldlake.sources.sessions import read_sessions
from fieldlake.storage import stage

Reader = Callable[[DataFrame], DataFrame]


def _to_import_records(rows: DataFrame) -> DataFrame:
    """Project rows to the schema shared by all readers.

    Each row holds a warehouse record and its output lines for the file's ``copies``.
    """
    geometry_cells = F.when(F.col("is_spatial"), geo.geometry_to_cells("geometry"))
    return rows.select(
        "table_name",
        "file_id",
        "row_id",
        cells.merge_cells(
            geometry_cells, cells.drop_keys("properties", ID_COLUMN)
        ).alias("cells"),
        F.struct("file_id", "written_at").alias("position"),
        "copy_stem",
        "copies",
        "fault",
    )


def table_records(
    rows: DataFrame, sources: Mapping[str, FormSource] = FORM_SOURCES
) -> DataFrame:
    """Convert rows with ``header`` and ``values`` to import records.

    User-selected coordinate columns take precedence over the form source's coordinates.
    """
    parsed = with_chosen_coordinates(rows).withColumn(
        "properties", cells.from_row("header", "values")
    )
    has_user_coordinates = has_chosen_coordinates()
    transformed = (
        with_source_tags(apply_form_sources(parsed, sources))
        .withColumn(
            "place",
            F.when(has_user_coordinates, F.col("chosen_place")).otherwise(
                F.col("place")
            ),
        )
        .withColumns(
            {
                "written_at": F.array("row_no"),
                "is_spatial": has_user_coordinates | F.col("place").isNotNull(),
                "geometry": geo.point("place.lon", "place.lat"),
            }
        )
    )
    return _to_import_records(
        transformed.withColumn("copies", table_copies(transformed))
    )


def feature_records(features: DataFrame, index_column: str = "feature_no") -> DataFrame:
    """Convert features to import records.

    ``index_column`` supplies the row ID and the position in the file if those columns are missing.
    """
    defaults = {
        "row_id": F.col(index_column).cast("string"),
        "written_at": F.array(index_column),
        "dataset_name": F.lit(None).cast("string"),
        "is_spatial": F.lit(True),
        "parsed": F.col("properties"),
    }
    missing_columns = {
        name: value for name, value in defaults.items() if name not in features.columns
    }
    transformed = with_source_tags(features.withColumns(missing_columns))
    return _to_import_records(
        transformed.withColumn("copies", feature_copies(transformed))
    )


def _readers_by_format(sources: Mapping[str, FormSource]) -> dict[str, Reader]:
    is_missing_geometry = F.col("geometry_type").isNull()
    return {
        "csv": lambda files: table_records(read_sniffed_csv(files), sources),
        "json": lambda files: table_records(read_json_records(files), sources),
        "geojson": lambda files: feature_records(read_identified_features(files)),
        "gpx": lambda files: feature_records(read_gpx(files)),
        "kml": lambda files: feature_records(
            flag_faults(read_kml(files), no_geometry=is_missing_geometry)
        ),
        "smart": lambda files: feature_records(read_patrols(files)),
        "cybertracker": lambda files: feature_records(
            read_sessions(files), "session_no"
        ),
    }


def with_targets(files: DataFrame) -> DataFrame:
    """Add the target ``table_name`` and ``copy_stem``, the path prefix for the file's copies.

    The folder name is derived from the file ID, ``file_md5`` and import options, so uploads cannot
    overwrite each other.
    """
    upload_hash = fingerprint(
        "file_md5", "target_name", "data_source", "lon_column", "lat_column"
    )
    folder = F.concat_ws("-", "file_id", F.substring(upload_hash, 1, 16))
    return files.withColumn("table_name", identifier("target_name")).withColumn(
        "copy_stem",
        F.concat_ws("/", "table_name", folder, stem(last_segment("file_path"))),
    )


def _detect_formats(uploads: DataFrame) -> DataFrame:
    """Add ``file_format`` and the target columns, replacing readable archives with their first member."""
    files = uploads.withColumn("file_md5", compute_upload_md5())
    is_archive = has_extension("file_path", *ARCHIVE_EXTENSIONS)
    member_columns = {
        "file_path": F.coalesce("member_path", "file_path"),
        "file_text": F.try_validate_utf8(F.col("content").cast("string")),
        "file_uri": F.lit(None).cast("string"),
        "text_fault": F.col("content_fault"),
    }
    members = read_members(files.filter(is_archive), choose=lambda paths: {0})
    first_members = members.filter("coalesce(member_no, 1) = 1").withColumns(
        member_columns
    )
    unpacked_files = files.filter(~is_archive).union(
        first_members.select(*files.columns)
    )
    return with_targets(with_file_format(unpacked_files))


def read_importer_uploads(
    run: Run,
    sources: Mapping[str, FormSource] = FORM_SOURCES,
    formats: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the per-file outcomes and records of importer uploads in ``formats`` (default: all).

    Each format is read in a separate job to keep the query plans small.
    """
    files = stage(_detect_formats(run.landing.uploads("importer")), "file_format")
    readers = _readers_by_format(sources)

    def read_format(file_format: str) -> DataFrame:
        return stage(
            readers[file_format](files.filter(F.col("file_format") == file_format))
        )

    records = union_all(
        run.together(*(partial(read_format, fmt) for fmt in formats or readers))
    )
    selected_files = (
        files.filter(F.col("file_format").isin(*formats)) if formats else files
    )
    return _summarize_outcomes(selected_files, records), records


def _target_columns(run: Run, records: DataFrame) -> DataFrame:
    return run.warehouse.columns(records.select("table_name").distinct()).drop(
        "data_type"
    )


def import_records(run: Run, records: DataFrame) -> None:
    """Upsert the valid records and write their file copies to the lake.

    The change preview is committed before the upsert.
    """
    valid_records = accepted(records).drop("copy_stem", "copies")
    existing_columns = _target_columns(run, valid_records)

    def report_preview(catalog: DataFrame, existing_rows: DataFrame) -> None:
        run.report(
            preview_changes(
                valid_records, catalog, existing_rows, existing_columns, "file_id"
            ),
            "preview",
        )

    run.together(
        lambda: run.warehouse.upsert(valid_records, before_commit=report_preview),
        lambda: run.land_documents(
            explode_copy_lines(records), run.folder("lake", "copies")
        ),
    )


def _summarize_outcomes(files: DataFrame, records: DataFrame) -> DataFrame:
    counts = records.groupBy("file_id").agg(
        F.count_if(F.col("fault").isNull()).alias("records"),
        F.min("fault").alias("fault"),
    )
    file_format = F.col("file_format")
    is_imported = F.col("records") > 0
    status = (
        F.when(is_imported, "imported")
        .when(file_format.isin(*UNREADABLE_FORMATS), "unsupported")
        .otherwise("refused")
    )
    read_fault = F.when(status == "refused", F.col("text_fault"))
    target_format = F.when(has_chosen_coordinates(), "geojson").otherwise(
        output_format(file_format)
    )
    return (
        files.join(counts, "file_id", "left")
        .fillna({"records": 0, "fault": "unsupported_format"})
        .select(
            "file_id",
            "target_name",
            "file_format",
            status.alias("status"),
            "records",
            F.when(is_imported, target_format).alias("output_format"),
            "copy_stem",
            F.when(~is_imported, F.coalesce(read_fault, "fault")).alias("fault"),
        )
    )


def dataset_import(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    sources: Mapping[str, FormSource] = FORM_SOURCES,
) -> DataFrame:
    """Import uploads of any supported format into the tables that their dataset names resolve to.

    Returns one row per file with its format, status (``imported``, ``refused`` or ``unsupported``)
    and record count. Files that are not imported are quarantined with a reason and do not block the
    rest. Each upload is written to the lake as a raw copy, a parsed copy, and a transformed copy in
    its ``output_format``.
    """
    run = Run(spark, "dataset_import", source, destination)

    def read_and_import() -> DataFrame:
        outcomes, records = read_importer_uploads(run, sources)
        run.together(
            lambda: import_records(run, records),
            lambda: run.quarantine(outcomes, "file_id", "target_name", "file_format"),
        )
        return outcomes.drop("copy_stem", "fault")

    return run.together(
        read_and_import, lambda: run.land_uploads(run.landing.uploads("importer"))
    )[0]


def dataset_import_preview(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    sources: Mapping[str, FormSource] = FORM_SOURCES,
) -> DataFrame:
    """Count the rows and columns that each upload would add or change if imported on its own.

    This is the dry run that a user confirms before ``dataset_import``; nothing is written.
    Unreadable files are omitted from the result.
    """
    run = Run(spark, "dataset_import_preview", source, destination)
    records = accepted(read_importer_uploads(run, sources)[1])
    catalog = stage(run.warehouse.catalog_after(records))
    existing_rows = run.warehouse.rows_matching(records.select(*ROW_KEY).distinct())
    return preview_changes(
        records, catalog, existing_rows, _target_columns(run, records), "file_id"
    )
