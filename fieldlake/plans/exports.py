"""Export warehouse tables to files. Each run writes a new version that replaces the previous."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import geo, json_nodes
from fieldlake.functions.cells import ID_COLUMN, values_at
from fieldlake.functions.expressions import let, alias_columns
from fieldlake.functions.identifiers import folder_name
from fieldlake.operators.changes import distinct_column_names
from fieldlake.operators.projection import explode_table_cells
from fieldlake.run import Run
from fieldlake.sinks.documents import LINES_PER_PART
from fieldlake.sources.landing import Source
from fieldlake.storage import stage


def _export_csv(run: Run, rows: DataFrame) -> DataFrame:
    export_rows = rows.withColumns(
        {"dataset": F.col("table_name"), "position": F.col("row_id")}
    )
    return run.land_and_reread_csv(export_rows, "exports")


def table_csv_export(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    table: str = "survey_01",
) -> DataFrame:
    """Export one table as CSV and return every cell, read back from the export.

    Nulls are written as empty fields and empty strings as ``""``, so the round trip is lossless.
    """
    run = Run(spark, "table_csv_export", source, destination)
    exported_rows = _export_csv(run, run.warehouse.rows([table]))
    exploded_cells = explode_table_cells(
        exported_rows.withColumn("row_id", F.col("values")[0])
    )
    return exploded_cells.select("row_id", F.col("field").alias("column_name"), "value")


def warehouse_export_all(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Export every table as CSV into one folder and return a manifest of the written files."""
    run = Run(spark, "warehouse_export_all", source, destination)
    value = F.col("value")
    manifest = (
        explode_table_cells(_export_csv(run, run.warehouse.rows()))
        .groupBy(F.col("dataset").alias("table_name"))
        .agg(
            F.count_if(F.col("column_no") == 1).alias("data_rows"),
            F.max("column_no").cast("bigint").alias("header_columns"),
            F.count_if(value.isNull()).alias("null_cells"),
            F.count_if(value == "").alias("empty_cells"),
            F.sum(F.length(value)).alias("total_chars"),
        )
    )
    return run.report(manifest, "manifest")


def _json_array_or_null(column: str) -> Column:
    """Return the cell as compact JSON if it holds a valid JSON array, otherwise null."""
    parsed = json_nodes.parse(F.col("cells")[column])
    return let(
        parsed, lambda node: F.when(json_nodes.is_array(node), json_nodes.text(node))
    )


def _rows_to_features(rows: DataFrame) -> DataFrame:
    geometry_type = F.col("cells")[geo.TYPE_COLUMN]
    column_name = F.col("column_name")
    is_property = ~column_name.isin(ID_COLUMN, geo.TYPE_COLUMN, geo.COORDINATES_COLUMN)
    property_schemas = stage(
        distinct_column_names(rows, "table_name")
        .groupBy("table_name")
        .agg(
            F.sort_array(F.collect_list(F.when(is_property, column_name))).alias(
                "columns"
            )
        )
    )
    geometry = geo.geometry(geometry_type, _json_array_or_null(geo.COORDINATES_COLUMN))
    properties = F.map_from_arrays("columns", values_at("cells", "columns"))
    return rows.join(property_schemas, "table_name").select(
        "table_name",
        F.col("row_id").alias("feature_id"),
        F.when(geometry_type != "", geo.geometry_json(geometry)).alias("geometry"),
        F.to_json(properties).alias("properties"),
    )


def _export_collections(run: Run, lines: DataFrame) -> None:
    part_counts = lines.groupBy("dataset").agg(
        F.ceil(F.count("*") / LINES_PER_PART).alias("parts")
    )
    partitioned_lines = lines.join(stage(part_counts), "dataset").withColumns(
        {
            "path": F.concat(folder_name("dataset"), F.lit(".geojson")),
            "part": F.pmod(F.xxhash64("position"), F.col("parts")),
        }
    )
    with run.versions("exports", "collections").new() as version_dir:
        run.land_documents(partitioned_lines, version_dir)


def table_geojson_export(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    tables: list[str] | None = None,
    collections: bool = False,
) -> DataFrame:
    """Export tables (all by default) as GeoJSON features and return their geometry and properties.

    All columns other than the ID and geometry become properties. A row whose stored geometry is
    missing or invalid becomes a feature with a null geometry. Features are written one per line, or
    as one FeatureCollection per table if ``collections`` is set.
    """
    run = Run(spark, "table_geojson_export", source, destination)
    features = stage(_rows_to_features(run.warehouse.rows(tables)))
    line = geo.feature_to_json(
        json_nodes.quote("feature_id"), F.col("geometry"), F.col("properties")
    )
    lines = features.select(
        *alias_columns(dataset="table_name", position="feature_id", line=line)
    )
    if collections:
        _export_collections(run, lines)
    else:
        run.land_lines(lines, "geojson", "exports", "geojsonl")
    return features
