"""Export line-delimited GeoJSON, the source format that map tile services expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import json_nodes
from fieldlake.functions.identifiers import is_tileset_id
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.operators.projection import explode_numbered
from fieldlake.run import Run
from fieldlake.sources.geojson import split_into_chunks, is_feature_collection
from fieldlake.sources.landing import Source
from fieldlake.storage import stage


def tileset_source_export(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    account: str = "maps",
) -> DataFrame:
    """Convert uploaded GeoJSON to one feature per line, and write each tileset's latest file.

    Returns the lines from all files, marking which file creates each tileset and which is the
    current version. Nothing is uploaded to the tile service.
    """
    run = Run(spark, "tileset_source_export", source, destination)
    root, file_id = F.col("root"), F.col("file_id")
    chunks = split_into_chunks(run.landing.uploads("tileset")).drop("fault")
    validated_chunks = flag_faults(
        chunks.withColumn("root", json_nodes.parse("file_text")),
        invalid_tileset_id=~is_tileset_id("target_name"),
        malformed=root.isNull(),
    )
    feature_nodes = (
        F.when(F.col("fault").isNotNull(), None)
        .when(
            is_feature_collection(json_nodes.get_member(root, "type")),
            json_nodes.elements(root, "features"),
        )
        .otherwise(F.array(root))
    )
    features = stage(
        explode_numbered(
            validated_chunks, feature_nodes, "line_no", "node", outer=True
        ).select(
            "file_id",
            (F.col("features_before") + F.col("line_no")).alias("line_no"),
            F.col("target_name").alias("dataset"),
            json_nodes.compact("node").alias("line"),
            "fault",
        )
    )
    file_id_ranges = stage(
        accepted(features)
        .groupBy("dataset")
        .agg(F.min(file_id).alias("first"), F.max(file_id).alias("last"))
    )
    lines = features.filter("line_no IS NOT NULL").join(file_id_ranges, "dataset")
    is_current = file_id == F.col("last")
    run.together(
        lambda: run.land_lines(
            lines.filter(is_current), "sources", "exports", "geojsonl"
        ),
        lambda: run.quarantine(features, "file_id", "dataset"),
    )
    return lines.select(
        "file_id",
        "line_no",
        F.concat(F.lit(f"{account}."), "dataset").alias("tileset_id"),
        F.when(file_id == F.col("first"), "create").otherwise("update").alias("action"),
        is_current.alias("is_current"),
        "line",
    )
