"""Load biodiversity observations pulled by project or by user."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import json_nodes
from fieldlake.functions.dates import strict_date
from fieldlake.functions.expressions import is_true
from fieldlake.functions.text import empty_to_null, to_integer, url_file_name
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.operators.projection import explode_numbered
from fieldlake.plans.paged_loads import (
    attachment_path,
    current_records,
    list_missing_files,
    quarantine_records,
)
from fieldlake.run import Run
from fieldlake.sources.landing import Landing, Source
from fieldlake.sources.pages import read_records
from fieldlake.storage import stage

DATA_SOURCE = "iNaturalist"


def _validate_datasets(landing: Landing) -> DataFrame:
    pull_scope = json_nodes.string(
        json_nodes.get_member(json_nodes.parse("definition_json"), "source")
    )
    datasets = landing.datasets("species").select(
        "dataset_id", "table_name", "source_key", pull_scope.alias("pulled_for")
    )
    return flag_faults(
        datasets, unknown_source=~is_true(F.col("pulled_for").isin("project", "user"))
    )


def _read_species_records(landing: Landing) -> DataFrame:
    return read_records(
        landing.table("api_pages"), accepted(_validate_datasets(landing)), "species"
    )


def _observation_id() -> Column:
    return to_integer(json_nodes.text(json_nodes.get_member("record", "id")))


def _photo_url(photo: Column, size: str) -> Column:
    """Build the photo URL for ``size`` by replacing ``square`` in the API's thumbnail URL."""
    return F.replace(empty_to_null(photo["url"]), F.lit("/square."), F.lit(f"/{size}."))


def _photo_file_name(photo: Column) -> Column:
    extension = F.regexp_extract(
        url_file_name(empty_to_null(photo["url"])), r".(\.[^.]++)\z", 1
    )
    return F.concat(photo["id"], F.when(extension == "", ".jpg").otherwise(extension))


def _observation_columns() -> dict[str, Column]:
    nodes = F.col("nodes")
    taxon = F.col("taxon")
    photo = F.col("photo")

    def extract_text_fields(*names: str) -> dict[str, Column]:
        return {name: json_nodes.text(nodes[name]) for name in names}

    return {
        **extract_text_fields("observed_on", "quality_grade", "species_guess"),
        "taxon_id": to_integer(taxon["id"]),
        "scientific_name": taxon["name"],
        "common_name": taxon["preferred_common_name"],
        "observer": json_nodes.text(json_nodes.get_member(nodes["user"], "login")),
        **extract_text_fields("uri", "license_code"),
        "photo_url": _photo_url(photo, "medium"),
        "photo_filename": _photo_file_name(photo),
        "lon": json_nodes.number(F.get("coordinates", 0)),
        "lat": json_nodes.number(F.get("coordinates", 1)),
        "project_id": F.when(F.col("pulled_for") == "project", F.col("source_key")),
        "user_id": F.when(F.col("pulled_for") == "user", F.col("source_key")),
        "data_source": F.lit(DATA_SOURCE),
    }


def species_observations_load(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load the latest version of every observation as a point with taxon, observer and first photo.

    The full raw records are also written to the data lake as JSON Lines.
    """
    run = Run(spark, "species_observations_load", source, destination)
    nodes = F.col("nodes")
    columns = _observation_columns()
    latest_records = stage(
        current_records(
            _read_species_records(run.landing), _observation_id().cast("string")
        )
        .withColumn("nodes", json_nodes.members("record"))
        .withColumns(
            {
                "taxon": json_nodes.cells(nodes["taxon"]),
                "photo": json_nodes.cells(
                    F.get(json_nodes.elements(nodes["photos"]), 0)
                ),
                "coordinates": json_nodes.elements(nodes["geojson"], "coordinates"),
            }
        )
        .withColumns(columns)
        .select(
            "dataset_id",
            "table_name",
            "row_id",
            *columns,
            "record",
            "position",
            "fault",
        )
    )
    observations = accepted(latest_records).withColumn(
        "observation_id", F.col("row_id").cast("bigint")
    )
    property_names = [name for name in columns if name not in ("lon", "lat")]
    jsonl_columns = {"dataset": F.col("table_name"), "line": json_nodes.text("record")}
    run.together(
        lambda: run.load_points(
            observations, property_names, strict_date("observed_on")
        ),
        lambda: run.land_lines(observations.withColumns(jsonl_columns), "records"),
        lambda: quarantine_records(run, latest_records),
        lambda: run.quarantine(_validate_datasets(run.landing), name="datasets"),
    )
    return observations.select("dataset_id", "observation_id", *columns)


def species_photo_manifest(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """List original-size observation photos missing from the data lake, deduplicated by path."""
    run = Run(spark, "species_photo_manifest", source, destination)
    records = _read_species_records(run.landing).withColumn(
        "observation_id", _observation_id()
    )
    photos = explode_numbered(
        records, json_nodes.rows("record", "photos"), "photo_no", "photo"
    )
    photo_refs = photos.select(
        "dataset_id",
        "observation_id",
        attachment_path(_photo_file_name(F.col("photo"))).alias("lake_path"),
        _photo_url(F.col("photo"), "original").alias("download_url"),
        F.struct("page_id", "record_no", "photo_no").alias("position"),
    ).filter("lake_path IS NOT NULL")
    return list_missing_files(run, photo_refs, "observation_id", "download_url").drop(
        "mentions"
    )
