"""Merge datasets that consist of multiple spatial layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import cells, geo, json_nodes
from fieldlake.functions.expressions import alias_columns
from fieldlake.functions.identifiers import folder_name
from fieldlake.functions.text import has_extension, stem
from fieldlake.operators.ordered import with_offset
from fieldlake.operators.projection import explode_numbered
from fieldlake.run import Run
from fieldlake.sinks.documents import LINES_PER_PART
from fieldlake.sinks.lines import feature_line
from fieldlake.sources.geojson import feature_columns, split_into_chunks
from fieldlake.sources.geopackages import LAYER_COLUMN
from fieldlake.sources.landing import Source
from fieldlake.storage import stage


def _read_layer_features(files: DataFrame) -> DataFrame:
    """Read the features that have a geometry, numbering them in ``place_in_layer``.

    An unreadable layer yields one row with a ``fault``. ``place_in_layer`` is null for rows that
    are not features.
    """
    all_features = json_nodes.objects(json_nodes.parse("file_text"), "features")
    spatial_features = F.filter(
        all_features, lambda feature: feature["geometry"].isNotNull()
    )
    digest = F.xxhash64("file_id", "file_path", F.coalesce("file_text", "file_md5"))
    chunks = split_into_chunks(files.withColumn("digest", digest))
    layers = chunks.withColumn("drawn", spatial_features).withColumn(
        "is_unread", F.col("drawn").isNull()
    )
    chunk_offset = F.col("features_before") - F.col("null_geometries_before")
    columns = feature_columns(F.col("feature"))
    read_fault = F.coalesce("text_fault", "fault", F.lit("malformed"))
    layer_tag = cells.of(**{LAYER_COLUMN: stem("file_path")})
    return explode_numbered(
        layers, "drawn", "place_in_layer", "feature", outer=True
    ).select(
        "upload_id",
        "target_name",
        "file_id",
        "digest",
        (chunk_offset + F.col("place_in_layer")).alias("place_in_layer"),
        columns["geometry"].alias("geometry"),
        cells.merge_cells(
            cells.drop_null_values(columns["properties"]), layer_tag
        ).alias("properties"),
        columns["literals"].alias("literals"),
        F.when(F.col("is_unread"), read_fault).alias("fault"),
    )


def _feature_collection_lines(features: DataFrame) -> DataFrame:
    """Build the lines of one FeatureCollection per dataset, named by upload ID and content hash."""
    feature_no = F.col("feature_no")
    return features.withColumn("row_id", feature_no.cast("string")).select(
        *alias_columns(
            path=F.format_string(
                "%s/%d-%016x.geojson", folder_name("target_name"), "upload_id", "digest"
            ),
            part=F.floor(feature_no / LINES_PER_PART),
            position=feature_no,
            line=feature_line(features),
        )
    )


def layered_dataset_union(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Merge the layers of each upload into one numbered feature table, tagged by layer.

    Null properties and features without a geometry are dropped, and unreadable layers are
    quarantined. Returns one row per feature and field.
    """
    run = Run(spark, "layered_dataset_union", source, destination)
    files = run.landing.uploads("layers")
    parsed = stage(
        _read_layer_features(files.filter(has_extension("file_path", "geojson")))
    )
    spatial_features = parsed.filter("place_in_layer IS NOT NULL")
    layers = spatial_features.groupBy("upload_id", "file_id", "digest").agg(
        F.count("*").alias("layer_size")
    )
    digests = layers.groupBy("upload_id").agg(F.bit_xor("digest").alias("digest"))
    layer_sizes = layers.select("upload_id", "file_id", "layer_size")
    offsets = with_offset(layer_sizes, ["upload_id"], "file_id", "layer_size").join(
        digests, "upload_id"
    )
    offset_lookup = stage(offsets.select("file_id", "offset", "digest"))
    features = (
        spatial_features.drop("digest", "fault")
        .join(offset_lookup, "file_id")
        .withColumn(
            "feature_no", (F.col("offset") + F.col("place_in_layer")).cast("int")
        )
    )
    datasets = files.select("upload_id", "target_name").distinct()
    empty_datasets = datasets.join(
        layers.select("upload_id").distinct(), "upload_id", "left_anti"
    )
    run.together(
        lambda: run.land_documents(
            _feature_collection_lines(features), run.folder("lake", "collections")
        ),
        lambda: run.quarantine(parsed, "upload_id", "file_id"),
        lambda: run.report(empty_datasets, "without_features"),
    )
    exploded_cells = F.explode(geo.feature_to_cells("geometry", "properties")).alias(
        "field", "value"
    )
    return features.select("upload_id", "feature_no", exploded_cells).filter(
        "value IS NOT NULL"
    )
