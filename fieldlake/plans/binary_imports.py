"""Import binary uploads: spreadsheets, shapefiles and GeoPackages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import geo
from fieldlake.functions.text import from_base64, has_extension
from fieldlake.operators.faults import accepted
from fieldlake.operators.projection import explode_table_cells
from fieldlake.plans.importer import (
    feature_records,
    import_records,
    table_records,
    with_targets,
)
from fieldlake.run import Run
from fieldlake.sources.binary_layers import read_binary_layers
from fieldlake.sources.landing import Source
from fieldlake.sources.plain_files import compute_upload_md5
from fieldlake.sources.spreadsheets import read_spreadsheets
from fieldlake.storage import stage

_SPREADSHEET_EXTENSIONS = ("xlsx", "xls")


def _read_uploads(run: Run) -> DataFrame:
    files = run.landing.table("binary_uploads").withColumnRenamed(
        "file_base64", "file_text"
    )
    return with_targets(files.withColumn("file_md5", compute_upload_md5()))


def _import_uploads(run: Run, uploads: DataFrame, records: DataFrame) -> None:
    content = F.coalesce(from_base64("file_text"), F.col("file_text").cast("binary"))
    run.together(
        lambda: import_records(run, records),
        lambda: run.land_uploads(uploads, content),
        lambda: run.quarantine(records.select("file_id", "fault").distinct()),
    )


def spreadsheet_import(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Import single-sheet ``.xlsx`` uploads like CSV files, and return their trimmed text cells.

    Workbooks with multiple sheets or no data are quarantined, as are files in the legacy ``.xls``
    format.
    """
    run = Run(spark, "spreadsheet_import", source, destination)
    uploads = _read_uploads(run).filter(
        has_extension("file_path", *_SPREADSHEET_EXTENSIONS)
    )
    rows = stage(read_spreadsheets(uploads))
    _import_uploads(run, uploads, stage(table_records(rows)))
    return explode_table_cells(accepted(rows)).select(
        "file_id", "row_no", "column_no", "field", "value"
    )


def binary_layer_import(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Import shapefile and GeoPackage uploads, zipped or not; return each feature's non-null cells.

    GeoPackage layers are merged and tagged with their layer names. If an archive contains multiple
    datasets, only one is imported and the others are reported as ignored.
    """
    run = Run(spark, "binary_layer_import", source, destination)
    uploads = _read_uploads(run).filter(
        ~has_extension("file_path", *_SPREADSHEET_EXTENSIONS)
    )
    features, ignored_datasets = read_binary_layers(uploads)
    run.together(
        lambda: _import_uploads(run, uploads, stage(feature_records(features))),
        lambda: run.report(ignored_datasets, "ignored_datasets"),
    )
    exploded_cells = F.explode(geo.feature_to_cells("geometry", "properties")).alias(
        "field", "value"
    )
    return (
        accepted(features)
        .select("file_id", "feature_no", exploded_cells)
        .filter("value IS NOT NULL")
    )
