"""Reader for the provider's GeoJSON change alert files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import geo, json_nodes
from fieldlake.functions.text import empty_to_null
from fieldlake.operators.faults import flag_faults
from fieldlake.operators.projection import compute_once, explode_numbered


def _parse_feature(node: Column) -> Column:
    geometry = geo.geometry_from_node(node, "geometry")
    return F.struct(node.alias("node"), geometry.alias("geometry"))


def read_alert_features(files_df: DataFrame) -> DataFrame:
    """Return one row per feature: ``feature_no``, ``alert_id``, ``geometry`` and ``properties``.

    ``position`` orders features by landing time, path and index in the file. A file that is not a
    JSON object or contains a geometry collection is rejected entirely, as one row with
    ``feature_no`` 0. A feature without an id gets the fault ``no_id``. ``source_text`` holds the
    text each row was parsed from.
    """
    features = F.transform(json_nodes.elements("root", "features"), _parse_feature)
    parsed_df = flag_faults(
        files_df.withColumn("root", json_nodes.parse("file_text")).withColumn(
            "features", features
        ),
        malformed=~json_nodes.is_object("root"),
        geometry_collection=F.array_contains(
            "features.geometry.type", "GeometryCollection"
        ),
    )
    is_rejected = F.col("fault").isNotNull()
    parsed_df = parsed_df.withColumn(
        "file_text", F.when(is_rejected, F.col("file_text"))
    )
    valid_features = F.when(~is_rejected, F.col("features"))
    features_df = (
        explode_numbered(parsed_df, valid_features, "feature_no", "feature", outer=True)
        .filter(is_rejected | F.col("feature_no").isNotNull())
        .fillna({"feature_no": 0})
    )
    source_text = F.when(is_rejected, F.col("file_text")).otherwise(
        json_nodes.compact("feature.node")
    )
    features_df = compute_once(
        features_df, properties=json_nodes.cells("feature.node", "properties")
    )
    features_df = features_df.withColumns(
        {
            "alert_id": empty_to_null(F.col("properties")["id"]),
            "geometry": F.col("feature.geometry"),
            "position": F.struct("landed_at", "object_path", "feature_no"),
            "source_text": source_text,
        }
    )
    flagged_df = flag_faults(features_df, no_id=F.col("alert_id").isNull())
    return flagged_df.drop("file_text", "root", "features", "feature")
