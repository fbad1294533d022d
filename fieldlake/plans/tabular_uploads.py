"""Assign IDs and coordinates to rows from tabular uploads."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import cells, geo
from fieldlake.functions.text import to_double
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.plans.form_sources import (
    FORM_SOURCES,
    FormSource,
    apply_form_sources,
    with_source_tags,
)
from fieldlake.run import Run
from fieldlake.sources.csv_files import read_sniffed_csv
from fieldlake.sources.formats import plain_json_files
from fieldlake.sources.json_files import read_json_records
from fieldlake.sources.landing import Source
from fieldlake.storage import stage


def has_chosen_coordinates() -> Column:
    return F.col("lon_column").isNotNull() & F.col("lat_column").isNotNull()


def with_chosen_coordinates(rows: DataFrame) -> DataFrame:
    """Add ``chosen_place`` from the user-selected coordinate columns, or null for invalid values.

    If either column is missing from the header, every row in the file is flagged with the
    ``no_coordinate_column`` fault.
    """
    positions = [
        F.array_position("header", F.col(name)) for name in ("lon_column", "lat_column")
    ]
    coordinates = geo.place(
        *(to_double(F.get("values", (pos - 1).cast("int"))) for pos in positions)
    )
    validated_rows = flag_faults(
        rows, no_coordinate_column=has_chosen_coordinates() & (F.least(*positions) == 0)
    )
    return validated_rows.withColumn("chosen_place", coordinates)


def tabular_points(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Convert uploaded CSV and JSON rows to points using the selected coordinate columns.

    Rows with invalid coordinates are kept with a null geometry. Every column becomes a string
    property, and the result includes each feature's non-null property count.
    """
    run = Run(spark, "tabular_points", source, destination)

    def get_uploads(extension: str) -> DataFrame:
        return run.landing.uploads("importer", extension).filter(
            has_chosen_coordinates()
        )

    csv_rows = read_sniffed_csv(get_uploads("csv")).drop("delimiter")
    json_rows = read_json_records(plain_json_files(get_uploads("json")))
    rows = stage(
        with_chosen_coordinates(csv_rows.unionByName(json_rows)).select(
            "file_id",
            "target_name",
            "row_no",
            "header",
            "values",
            "chosen_place.*",
            "fault",
        )
    )
    features = accepted(rows).withColumns(
        {
            "dataset": F.col("target_name"),
            "row_id": F.col("row_no").cast("string"),
            "geometry": geo.point("lon", "lat"),
            "properties": cells.from_row("header", "values"),
        }
    )
    run.together(
        lambda: run.land_geojson(features),
        lambda: run.quarantine(rows.filter("coalesce(row_no, 1) = 1"), "file_id"),
    )
    return features.select(
        "file_id",
        F.col("row_id").alias("feature_id"),
        F.when(F.col("lon").isNotNull(), "Point").alias("geometry_type"),
        "lon",
        "lat",
        F.size(F.array_compact(F.slice("values", 1, F.size("header")))).alias(
            "properties"
        ),
    )


def form_export_import(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    sources: Mapping[str, FormSource] = FORM_SOURCES,
) -> DataFrame:
    """Derive the ID, tags and point geometry of uploaded CSV rows based on their declared source."""
    run = Run(spark, "form_export_import", source, destination)
    csv_rows = read_sniffed_csv(run.landing.uploads("importer", "csv"))
    parsed_rows = csv_rows.withColumn("properties", cells.from_row("header", "values"))
    transformed_rows = apply_form_sources(parsed_rows, sources)
    summary_columns = ["file_id", "row_no", "row_id", "data_source", "dataset_name"]
    rows = stage(
        transformed_rows.select(
            *summary_columns, "place.*", "target_name", "properties", "fault"
        )
    )
    features = with_source_tags(accepted(rows)).withColumns(
        {"dataset": F.col("target_name"), "geometry": geo.point("lon", "lat")}
    )
    run.together(
        lambda: run.land_geojson(features), lambda: run.quarantine(rows, "file_id")
    )
    return accepted(rows).select(*summary_columns, "lon", "lat")
