"""Export layers from public feature services, which use their own Web Mercator geometry format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import cells, geo, json_nodes
from fieldlake.functions.identifiers import slug
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.operators.ordered import with_offset
from fieldlake.operators.projection import explode_vertices, explode_table_cells
from fieldlake.plans.paged_loads import quarantine_records
from fieldlake.run import Run
from fieldlake.sources.landing import Landing, Source
from fieldlake.sources.pages import read_records
from fieldlake.storage import stage

# Reserved for the export's internal columns; source attributes with this prefix are dropped.
_INTERNAL_PREFIX = "__"
_ROW_NO, _GEOMETRY = "__row_no", "__geometry"


def _read_layers(landing: Landing) -> DataFrame:
    """Return each dataset's ``layer_name`` and ``dataset`` folder, flagging missing layers."""
    available_layers = json_nodes.rows(json_nodes.parse("definition_json"), "layers")
    matching_layers = F.filter(
        available_layers, lambda x: x["id"] == F.col("source_key")
    )
    layer = F.col("layer")
    layers = (
        landing.datasets("public_layer")
        .withColumn("layer", F.get(matching_layers, 0))
        .withColumn(
            "layer_name",
            F.coalesce(layer["name"], F.concat(F.lit("layer_"), "source_key")),
        )
        .withColumn("dataset", F.concat_ws("--", "table_name", slug("layer_name")))
    )
    validated_layers = flag_faults(layers, layer_not_found=layer.isNull())
    return stage(
        validated_layers.select("dataset_id", "dataset", "layer_name", "fault")
    )


def _read_layer_records(landing: Landing, layers: DataFrame) -> DataFrame:
    """Read records with their public ``properties`` and raw geometry (the ``shape`` JSON node)."""
    records = read_records(landing.table("api_pages"), accepted(layers), "public_layer")
    attributes = json_nodes.cells(F.col("nodes")["attributes"])
    return records.withColumn("nodes", json_nodes.members("record")).select(
        "dataset_id",
        "dataset",
        "position",
        F.map_filter(
            attributes, lambda key, _: ~key.startswith(_INTERNAL_PREFIX)
        ).alias("properties"),
        json_nodes.literals(json_nodes.members(F.col("nodes")["attributes"])).alias(
            "literals"
        ),
        F.col("nodes")["geometry"].alias("shape"),
        "fault",
    )


def _mercator_to_vertex(x: Column, y: Column) -> Column:
    return geo.place(
        geo.mercator_to_lon(json_nodes.number(x)),
        geo.mercator_to_lat(json_nodes.number(y)),
    )


def _parse_vertices(line: Column) -> Column:
    xy_pairs = F.transform(
        json_nodes.elements(line), lambda node: json_nodes.elements(node)
    )
    return F.transform(
        xy_pairs, lambda xy: _mercator_to_vertex(F.get(xy, 0), F.get(xy, 1))
    )


def _with_lines(records: DataFrame) -> DataFrame:
    """Add ``geometry_type`` and ``lines`` (vertices in degrees); a point is a one-vertex line."""
    shape = F.col("shape")
    paths = F.col("paths")
    rings = F.col("rings")
    is_point = shape["x"].isNotNull() & shape["y"].isNotNull()
    geometry_type = (
        F.when(is_point, "Point")
        .when(F.size(paths) == 1, "LineString")
        .when(paths.isNotNull(), "MultiLineString")
        .when(rings.isNotNull(), "Polygon")
    )
    lines = F.when(
        is_point, F.array(F.array(_mercator_to_vertex(shape["x"], shape["y"])))
    ).otherwise(F.transform(F.coalesce(paths, rings), _parse_vertices))
    return (
        records.withColumn("shape", json_nodes.members(shape))
        .withColumns(
            {name: json_nodes.elements(shape[name]) for name in ("paths", "rings")}
        )
        .withColumns({"geometry_type": geometry_type, "lines": lines})
        .drop("shape", "paths", "rings")
    )


def public_layer_download(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Convert each public layer to GeoJSON in longitude/latitude and return one row per vertex.

    Features with an unrecognized geometry type are written with a null geometry.
    """
    run = Run(spark, "public_layer_download", source, destination)
    layers = _read_layers(run.landing)
    records = stage(_with_lines(_read_layer_records(run.landing, layers)))
    features = accepted(records).withColumns(
        {
            "row_id": F.concat_ws(":", "position.page_id", "position.record_no"),
            "geometry": geo.geometry_from_lines(F.col("geometry_type"), F.col("lines")),
        }
    )
    run.together(
        lambda: run.land_geojson(features),
        lambda: quarantine_records(run, records),
        lambda: run.quarantine(layers, "dataset_id", name="datasets"),
    )
    return explode_vertices(records).select(
        "position.*", "line_no", "vertex_no", "dataset_id", "geometry_type", "vertex.*"
    )


def public_layer_csv_export(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Export each public layer's attributes to CSV, read it back and return the non-empty cells.

    Rows are numbered in pull order, and the raw geometry is kept as JSON in its own column.
    """
    run = Run(spark, "public_layer_csv_export", source, destination)
    layers = _read_layers(run.landing)
    geometry_cell = cells.of(**{_GEOMETRY: json_nodes.text("shape")})
    records = stage(
        _read_layer_records(run.landing, layers)
        .filter("position.record_no IS NOT NULL")
        .select(
            "dataset",
            "position.*",
            cells.merge_cells("properties", geometry_cell).alias("cells"),
        )
    )
    page_counts = records.groupBy("dataset", "page_id").agg(
        F.count("*").alias("records")
    )
    page_offsets = with_offset(page_counts, ["dataset"], "page_id", "records").select(
        "page_id", "offset"
    )
    row_number = F.col("offset") + F.col("record_no")
    rows = records.join(stage(page_offsets), "page_id").withColumns(
        {"position": row_number, "row_id": row_number.cast("string")}
    )
    exported_rows = run.land_and_reread_csv(rows, "exports", _ROW_NO)
    return (
        explode_table_cells(
            exported_rows.withColumn("row_no", F.col("values")[0].cast("bigint"))
        )
        .filter(~F.col("field").startswith(_INTERNAL_PREFIX) & (F.col("value") != ""))
        .join(layers, "dataset")
        .select("dataset_id", "row_no", "field", "layer_name", "value")
    )
