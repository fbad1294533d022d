"""Read and validate GeoJSON feature collections and line-delimited GeoJSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import geo, json_nodes
from fieldlake.functions.expressions import first_true_name, is_true, alias_columns
from fieldlake.operators.faults import flag_faults
from fieldlake.operators.projection import compute_once, explode_numbered, union_all
from fieldlake.sources.json_ranges import cut_documents, fetch_judged, with_instalment
from fieldlake.sources.pieces import (
    get_file_windows,
    split_inline_and_external,
    read_lines,
)
from fieldlake.storage import stage

# Maps each count column to the column holding its running total over a file's preceding chunks.
_RUNNING_COUNT_COLUMNS = {
    "features": "features_before",
    "null_geometries": "null_geometries_before",
}


def _feature_fault(feature: Column) -> Column:
    coordinates = json_nodes.get_member(feature["geometry"], "coordinates")
    return first_true_name(
        not_object=feature.isNull(),
        not_feature=~json_nodes.equals_string(feature["type"], "Feature"),
        no_geometry=~F.map_contains_key(feature, "geometry"),
        bad_coordinates=feature["geometry"].isNotNull()
        & ~json_nodes.is_array(coordinates),
        no_properties=feature["properties"].isNull(),
    )


def is_feature_collection(type_node: Column) -> Column:
    return json_nodes.equals_string(type_node, "FeatureCollection")


def _validate_geojson_texts(files: DataFrame) -> DataFrame:
    """Return one row per file with its first ``fault``, if any, and ``features`` as maps of nodes.

    ``feature_index`` is the 0-based index of the first invalid feature.
    """
    root_members = F.col("top")
    parsed = flag_faults(
        files.withColumn("root", json_nodes.parse("file_text"))
        .withColumn("top", json_nodes.members("root"))
        .withColumn("features", json_nodes.objects(root_members["features"])),
        malformed=F.col("root").isNull(),
        not_collection=~is_feature_collection(root_members["type"]),
        no_features=~is_true(F.array_size("features") > 0),
    )
    faults = F.transform(
        F.when(F.col("fault").isNull(), F.col("features")),
        lambda feature, index: F.struct(
            _feature_fault(feature).alias("fault"), index.alias("index")
        ),
    )
    return (
        parsed.withColumn(
            "first", F.get(F.filter(faults, lambda x: x["fault"].isNotNull()), 0)
        )
        .withColumn("fault", F.coalesce("fault", "first.fault"))
        .withColumn("feature_index", F.col("first.index"))
        .drop("file_text", "root", "top", "first")
    )


def feature_columns(feature: Column) -> dict[str, Column]:
    """Extract ``feature_id``, ``geometry``, ``properties`` and ``literals`` from a feature."""
    return {
        "feature_id": json_nodes.text(feature["id"]),
        "geometry": geo.geometry_from_node(feature["geometry"]),
        "properties": json_nodes.cells(feature["properties"]),
        "literals": json_nodes.literals(json_nodes.members(feature["properties"])),
    }


def _summarize_texts(texts: DataFrame) -> DataFrame:
    null_geometries = F.filter("features", lambda feature: feature["geometry"].isNull())
    counts = (
        F.array_size(features).cast("bigint")
        for features in ("features", null_geometries)
    )
    return _validate_geojson_texts(texts).withColumns(
        dict(zip(_RUNNING_COUNT_COLUMNS, counts))
    )


def _validate_ranges(external: DataFrame) -> DataFrame:
    """Return each file's byte ranges with their counts and the first ``fault`` in the whole file."""
    (file_window, running_window), fault = get_file_windows(), F.col("fault")
    offsets = {
        name: F.sum(count_col).over(running_window) - F.col(count_col)
        for count_col, name in _RUNNING_COUNT_COLUMNS.items()
    }
    ranges = _summarize_texts(with_instalment(cut_documents(external))).withColumns(
        offsets
    )
    index = F.col("features_before") + F.col("feature_index")
    ranked_fault = F.struct(
        fault != "malformed", "start", *alias_columns(fault=fault, index=index)
    )
    first_fault = F.min(F.when(fault.isNotNull(), ranked_fault)).over(file_window)
    return stage(
        ranges.withColumns(
            {"fault": first_fault["fault"], "feature_index": first_fault["index"]}
        )
    )


def validate_geojson(files: DataFrame) -> DataFrame:
    """Return the first ``fault``, or the ``features`` and ``null_geometries`` counts, per ``file_id``.

    ``feature_index`` is the 0-based index of the first invalid feature.
    """
    inline, external = split_inline_and_external(files)
    summaries = [_summarize_texts(inline)]
    if external is not None:
        totals = {
            name: F.sum(name).over(get_file_windows()[0])
            for name in _RUNNING_COUNT_COLUMNS
        }
        summaries.append(
            _validate_ranges(external).withColumns(totals).filter("start = 0")
        )
    counts = (
        F.when(F.col("fault").isNull(), F.col(name)).alias(name)
        for name in _RUNNING_COUNT_COLUMNS
    )
    return union_all(summaries).select("file_id", "fault", "feature_index", *counts)


def split_into_chunks(files: DataFrame, strict: bool = False) -> DataFrame:
    """Split files into ``file_text`` chunks. A collection with only a ``file_uri`` may have many.

    ``features_before`` and ``null_geometries_before`` are running totals over the file's preceding
    chunks. If an external file cannot be parsed, or has any fault when ``strict`` is set, it
    produces a single row with that ``fault`` and no text.
    """
    inline, external = split_inline_and_external(files)
    defaults = dict.fromkeys(_RUNNING_COUNT_COLUMNS.values(), F.lit(0)) | {
        "fault": F.lit(None).cast("string")
    }
    inline_chunks = inline.withColumns(defaults)
    if external is None:
        return inline_chunks
    is_fatal = F.lit(strict) | F.col("fault").isin("malformed", "too_large")
    ranges = _validate_ranges(external).withColumn(
        "fault", F.when(is_fatal, F.col("fault"))
    )
    return inline_chunks.unionByName(
        fetch_judged(ranges).select(*inline_chunks.columns)
    )


def read_geojson(files: DataFrame) -> DataFrame:
    """Return one row per feature, numbered by ``feature_no``. Files with invalid ones are rejected.

    ``id_json`` and ``properties_json`` hold the original JSON of those members.
    """
    valid_features = F.when(F.col("fault").isNull(), F.col("features"))
    validated = _validate_geojson_texts(split_into_chunks(files, strict=True))
    features = (
        explode_numbered(validated, valid_features, "feature_no", "feature", outer=True)
        .withColumn("feature_no", F.col("features_before") + F.col("feature_no"))
        .drop("feature_index", *_RUNNING_COUNT_COLUMNS.values())
    )
    feature = F.col("feature")
    json_columns = {
        f"{name}_json": json_nodes.compact(feature[name])
        for name in ("id", "properties")
    }
    return features.withColumns(feature_columns(feature) | json_columns).drop(
        "features", "feature"
    )


def read_geojson_lines(files: DataFrame) -> DataFrame:
    """Return one row per ``line`` of line-delimited GeoJSON, validating each line independently.

    ``id_json``, ``geometry_json`` and ``properties_json`` hold the original JSON of those members.
    """
    feature = F.col("feature")
    parsed = compute_once(read_lines(files), root=json_nodes.parse("line"))
    members = F.when(json_nodes.is_object("root"), json_nodes.members("root"))
    syntax_checked = flag_faults(
        compute_once(parsed, feature=members), malformed=F.col("root").isNull()
    )
    validated = syntax_checked.withColumn(
        "fault", F.coalesce("fault", _feature_fault(feature))
    )
    json_columns = {
        f"{name}_json": F.when(
            feature[name].isNotNull(), json_nodes.compact(feature[name])
        )
        for name in ("id", "geometry", "properties")
    }
    return (
        validated.withColumn("feature", F.when(F.col("fault").isNull(), feature))
        .withColumns(feature_columns(feature) | json_columns)
        .drop("root", "feature")
    )
