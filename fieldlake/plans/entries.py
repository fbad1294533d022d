"""Load EpiCollect5 form entries, whose media answers are file names or download URLs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import cells, geo, json_nodes
from fieldlake.functions.expressions import let
from fieldlake.functions.text import to_double, url_parameter
from fieldlake.operators.faults import accepted
from fieldlake.operators.projection import compute_once, explode_non_empty_cells
from fieldlake.plans.paged_loads import (
    RECORD_KEY,
    attachment_path,
    current_records,
    load_submissions,
    with_to_fetch,
)
from fieldlake.run import Run
from fieldlake.sources.landing import Landing, Source
from fieldlake.sources.pages import read_records
from fieldlake.storage import stage

DATA_SOURCE = "EpiCollect5"
_ID_KEY = "ec5_uuid"
_MEDIA_TYPES = ("photo", "audio", "video")


def _fields_by_input(definition: Column) -> Column:
    """Map input refs to their JSON nodes in the default mapping, falling back to the first one."""

    def select_mapping(mappings: Column) -> Column:
        defaults = F.filter(
            mappings, lambda x: json_nodes.get_member(x, "is_default") == "true"
        )
        return F.get(F.concat(defaults, mappings), 0)

    mapping = let(
        json_nodes.elements(definition, "meta", "project_mapping"), select_mapping
    )
    forms = F.map_values(json_nodes.members(mapping, "forms"))
    entries = F.transform(forms, lambda form: F.map_entries(json_nodes.members(form)))
    return cells.from_entries(F.flatten(F.array_compact(entries)))


def _read_projects(landing: Landing) -> DataFrame:
    """Return each project's first form name and a ``media`` map of field name to media type."""

    def to_field_type_entry(question: Column) -> Column:
        field = json_nodes.text(
            json_nodes.get_member(F.col("mapped")[question["ref"]], "map_to")
        )
        return cells.entry(field, question["type"])

    inputs = F.transform("forms", lambda form: json_nodes.rows(form, "inputs"))
    fields = F.transform(F.flatten(F.array_compact(inputs)), to_field_type_entry)
    media_fields = F.filter(
        fields, lambda x: x["key"].isNotNull() & x["value"].isin(*_MEDIA_TYPES)
    )
    return (
        landing.datasets("entries")
        .withColumn("definition", json_nodes.parse("definition_json"))
        .withColumn(
            "forms", json_nodes.elements("definition", "data", "project", "forms")
        )
        .withColumn("mapped", _fields_by_input(F.col("definition")))
        .select(
            "dataset_id",
            "table_name",
            json_nodes.text(json_nodes.get_member(F.get("forms", 0), "name")).alias(
                "form_name"
            ),
            cells.from_entries(media_fields).alias("media"),
        )
    )


def _read_entry_records(landing: Landing) -> DataFrame:
    projects = landing.datasets("entries").select("dataset_id")
    return read_records(landing.table("api_pages"), projects, "entries")


def _is_media(field: Column) -> Column:
    return F.col("media")[field].isNotNull()


def _media_file_name(answer: Column) -> Column:
    """Return the ``name`` parameter of a download URL, falling back to the answer itself."""
    return F.coalesce(
        F.when(answer.startswith("http"), url_parameter(answer, "name")), answer
    )


def _first_location(nodes: Column) -> Column:
    def parse_location(answer: Column) -> Column:
        return geo.place(to_double(answer["longitude"]), to_double(answer["latitude"]))

    objects = F.filter(F.map_values(nodes), json_nodes.is_object)
    locations = F.transform(
        F.transform(objects, lambda x: json_nodes.cells(x)), parse_location
    )
    return F.get(F.array_compact(locations), 0)


def entry_pages_load(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load the latest version of every entry into its project's table.

    Media URLs are replaced with file names, and the first valid location becomes the entry's point
    geometry. Returns one row per non-empty field.
    """
    run = Run(spark, "entry_pages_load", source, destination)
    answers = F.transform_values(
        json_nodes.nodes_to_cells(cells.drop_keys("nodes", _ID_KEY)),
        lambda field, answer: F.when(
            _is_media(field), _media_file_name(answer)
        ).otherwise(answer),
    )
    tags = cells.drop_null_values(
        cells.of(data_source=F.lit(DATA_SOURCE), dataset_name="form_name")
    )
    row_id = json_nodes.text(json_nodes.get_member("record", _ID_KEY))
    entries = stage(
        current_records(_read_entry_records(run.landing), row_id)
        .join(_read_projects(run.landing).withColumn("tags", tags), "dataset_id")
        .withColumn("nodes", json_nodes.members("record"))
        .withColumn("place", _first_location(F.col("nodes")))
        .withColumn("cells", cells.merge_cells(answers, "tags"))
        .select(*RECORD_KEY, "table_name", "cells", "place.*", "position", "fault")
    )
    run.together(
        lambda: load_submissions(run, entries),
        lambda: run.land_definitions(run.landing.datasets("entries")),
    )
    return explode_non_empty_cells(
        accepted(entries), *RECORD_KEY, repeat=["lon", "lat"]
    )


def entry_media_manifest(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """List the media files referenced by any version of an entry and flag the missing ones."""
    run = Run(spark, "entry_media_manifest", source, destination)
    records = compute_once(
        _read_entry_records(run.landing), nodes=json_nodes.members("record")
    )
    media_answers = F.map_filter("nodes", lambda key, _: _is_media(key))
    media_files = (
        records.join(_read_projects(run.landing), "dataset_id")
        .withColumn("row_id", json_nodes.text(F.col("nodes")[_ID_KEY]))
        .select("*", F.explode(media_answers).alias("field", "node"))
        .withColumn("answer", json_nodes.string("node"))
        .filter("row_id != '' AND answer != ''")
        .withColumn("file_name", _media_file_name(F.col("answer")))
        .select(
            *RECORD_KEY,
            "field",
            "file_name",
            F.col("media")[F.col("field")].alias("media_type"),
            attachment_path(F.col("file_name")).alias("lake_path"),
        )
        .distinct()
    )
    manifest = stage(with_to_fetch(run, media_files))
    run.report(manifest.filter("to_fetch").drop("to_fetch"), "to_fetch")
    return manifest.drop("lake_path")
