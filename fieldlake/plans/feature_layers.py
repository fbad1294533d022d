"""Load paginated GeoJSON features from hosted feature layers and imagery-search detections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import cells, geo, json_nodes
from fieldlake.functions.identifiers import identifier, table_name
from fieldlake.operators.faults import accepted
from fieldlake.operators.latest import final_non_empty_cells
from fieldlake.operators.projection import compute_once
from fieldlake.plans.paged_loads import (
    RECORD_KEY,
    attachment_path,
    identify,
    list_missing_files,
    quarantine_records,
)
from fieldlake.run import Run
from fieldlake.sources.geojson import feature_columns
from fieldlake.sources.landing import Landing, Source
from fieldlake.sources.pages import read_records
from fieldlake.storage import stage

DETECTIONS_SOURCE = "Earth Index"
_CONTENT_COLUMNS = ["geometry", "properties", "literals"]
_FEATURE_COLUMNS = [*RECORD_KEY, "table_name", *_CONTENT_COLUMNS, "position", "fault"]


def _read_features(landing: Landing, datasets: DataFrame, kind: str) -> DataFrame:
    return (
        read_records(landing.table("api_pages"), datasets, kind)
        .withColumn("feature", json_nodes.members("record"))
        .withColumns(feature_columns(F.col("feature")))
    )


def _loaded_cells(features: DataFrame) -> DataFrame:
    flattened = accepted(features).withColumn(
        "cells", geo.feature_to_cells("geometry", "properties")
    )
    return final_non_empty_cells(flattened, RECORD_KEY)


def _attachment_entries(attachment: Column) -> Column:
    def build_entry(suffix: str, field: str) -> Column:
        key = F.concat_ws("", attachment["keywords"], F.lit(suffix))
        return cells.entry(key, attachment[field])

    return F.array(
        build_entry("_filename", "name"), build_entry("_content_type", "contentType")
    )


def feature_layer_load(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load hosted feature layers keyed by global ID and list the attachments to fetch.

    Each attachment adds the columns ``KEYWORDS_filename`` and ``KEYWORDS_content_type``. Returns
    one row per non-empty field.
    """
    run = Run(spark, "feature_layer_load", source, destination)
    layers = run.landing.datasets("layer").select("dataset_id", "table_name")
    attachments = F.array_compact(json_nodes.rows(F.col("feature")["attachmentInfos"]))
    entries = F.flatten(F.transform("attachments", _attachment_entries))
    features = stage(
        identify(
            _read_features(run.landing, layers, "layer"),
            F.col("properties")["globalid"],
        )
        .withColumn("attachments", attachments)
        .withColumn(
            "properties", cells.merge_cells("properties", cells.from_entries(entries))
        )
        .withColumn("file_names", F.transform("attachments", lambda x: x["name"]))
        .select(*_FEATURE_COLUMNS, "file_names")
    )
    attachment_refs = (
        accepted(features)
        .withColumn("object_id", F.col("properties")["objectid"])
        .withColumn("file_name", F.explode(F.array_compact("file_names")))
        .withColumn("lake_path", attachment_path(F.col("file_name")))
    )
    run.together(
        lambda: run.load_features(accepted(features)),
        lambda: list_missing_files(run, attachment_refs, "object_id", "file_name"),
        lambda: quarantine_records(run, features),
    )
    return _loaded_cells(features)


def detection_layer_load(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    table_prefix: str = "earthindex",
) -> DataFrame:
    """Load the detections of each imagery search into a table named after the project's title.

    Projects without a layer are skipped. Returns one row per non-empty field.
    """
    run = Run(spark, "detection_layer_load", source, destination)
    definition = json_nodes.members(json_nodes.parse("definition_json"))
    parsed_projects = compute_once(
        run.landing.datasets("detections"), definition=definition
    )
    layers = json_nodes.elements(F.col("definition")["layers"])
    title = json_nodes.text(F.col("definition")["title"])
    prefixed_name = F.concat(
        F.lit(f"{table_prefix}_"), identifier(F.coalesce(title, "table_name"))
    )
    projects = parsed_projects.filter(F.size(layers) > 0).withColumn(
        "table_name", table_name(prefixed_name)
    )
    tags = cells.of(
        layer_id=json_nodes.text(json_nodes.get_member(F.get(layers, 0), "id")),
        data_source=F.lit(DETECTIONS_SOURCE),
        project_id="source_key",
        project_title=title,
    )
    tagged_projects = projects.select("dataset_id", "table_name", tags.alias("tags"))
    features = stage(
        identify(
            _read_features(run.landing, tagged_projects, "detections"),
            F.col("feature_id"),
        )
        .withColumn("properties", cells.merge_cells("properties", "tags"))
        .select(*_FEATURE_COLUMNS)
    )
    run.together(
        lambda: run.load_features(accepted(features)),
        lambda: run.land_definitions(projects),
        lambda: quarantine_records(run, features),
    )
    return _loaded_cells(features)
