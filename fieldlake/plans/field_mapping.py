"""Load observations, tracks and categories from mapping projects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import cells, geo
from fieldlake.functions.expressions import collect_in_order
from fieldlake.functions.identifiers import identifier, snake_case_columns, table_name
from fieldlake.functions.text import finite_or_null, is_empty
from fieldlake.plans.field_attachments import (
    build_attachment_manifest,
    complete_coordinates,
    current_observations,
    report_missing_attachments,
    write_pull_report,
)
from fieldlake.run import Run
from fieldlake.sources.landing import Landing, Source
from fieldlake.sources.mapping_projects import (
    DOCUMENT_KEY,
    PRESET_KEY,
    read_active_projects,
    get_latest_documents,
    filter_by_projects,
    read_presets,
    resolve_stored_names,
)
from fieldlake.storage import stage

DATA_SOURCE = "CoMapeo"

_VERSION_COLUMNS = ["version_id", "created_at", "updated_at"]
_PRESET_COLUMNS = ["category", "terms", "color"]
_GPS_COLUMNS = {
    "manual_location": "gps.manual_location",
    "position_timestamp": "gps.fix.fix_time",
    "mocked": "gps.fix.mocked",
    **{
        name: f"gps.fix.coords.{name}"
        for name in ("altitude", "altitude_accuracy", "heading", "speed", "accuracy")
    },
}
_OBSERVATION_COLUMNS = [
    *(
        "project_id",
        "project_name",
        "data_source",
        *_VERSION_COLUMNS,
        "deleted",
        "lon",
        "lat",
    ),
    *(*_GPS_COLUMNS, *_PRESET_COLUMNS, "attachments"),
]


class IncompletePull(RuntimeError):
    """Raised when attachments fail. All other data was written, and ``report`` has the counts."""

    def __init__(self, failures: int, report: DataFrame):
        super().__init__(
            f"{failures} attachments could not be fetched; all projects were written."
        )
        self.report = report


def tag_columns() -> Column:
    """Return the snake_case column names for a document's ``tags``."""
    return snake_case_columns(F.map_keys("tags"), reserved=_VERSION_COLUMNS)


def _enrich_documents(
    documents: DataFrame, projects: DataFrame, table_suffix: str
) -> DataFrame:
    """Add the project columns, preset columns and target table name to each document."""
    project_metadata = projects.select(
        "dataset_id",
        table_name("table_name", table_suffix).alias("table_name"),
        F.col("source_key").alias("project_id"),
        F.col("dataset_name").alias("project_name"),
        F.lit(DATA_SOURCE).alias("data_source"),
    )
    presets = read_presets(projects).drop("icon_url")
    return documents.join(project_metadata, "dataset_id").join(
        presets, PRESET_KEY, "left"
    )


def _documents_to_features(
    documents: DataFrame, geometry: Column, columns: list[str]
) -> DataFrame:
    """Convert documents to features, merging their tags into the properties.

    A tag with the same name as a fixed column is used only when that column is null.
    """
    fixed_cells = F.col("fixed")
    tags = F.map_filter(
        F.map_from_arrays(tag_columns(), F.map_values("tags")),
        lambda key, _: fixed_cells[key].isNull(),
    )
    non_string_columns = [
        name for name, dtype in documents.select(*columns).dtypes if dtype != "string"
    ]
    literals = F.map_filter(
        cells.of(*non_string_columns), lambda _, value: ~value.rlike("NaN|Infinity")
    )
    return documents.withColumn("fixed", cells.of(*columns)).withColumns(
        {
            "row_id": F.col("doc_id"),
            "geometry": geometry,
            "properties": cells.merge_cells(fixed_cells, tags),
            "literals": literals,
            "position": F.col("seq"),
        }
    )


def _load(run: Run, documents: DataFrame, geometry: Column, columns: list[str]) -> None:
    features = _documents_to_features(documents, geometry, columns)
    output_columns = [
        "table_name",
        "row_id",
        "geometry",
        "properties",
        "literals",
        "position",
    ]
    run.load_features(stage(features.select(*output_columns)), unique=True)


def _observation_detail_columns() -> list[Column | str]:
    gps_columns = [F.col(path).alias(name) for name, path in _GPS_COLUMNS.items()]
    return [
        *_VERSION_COLUMNS,
        "deleted",
        *complete_coordinates(),
        *gps_columns,
        "preset_doc_id",
        "tags",
        "attachments",
    ]


def _with_attachment_names(observations: DataFrame, manifest: DataFrame) -> DataFrame:
    attachment_names = manifest.groupBy(*DOCUMENT_KEY).agg(
        F.array_join(collect_in_order("file_name", "attachment_no"), ", ").alias(
            "attachments"
        )
    )
    return observations.drop("attachments").join(attachment_names, DOCUMENT_KEY, "left")


def _load_observations(run: Run) -> tuple[DataFrame, DataFrame]:
    """Load the current observations and return them with the pull report."""
    projects = read_active_projects(run.landing)
    current = current_observations(run.landing, *_observation_detail_columns())
    current = stage(_enrich_documents(current, projects, "_observations"))
    manifest = stage(build_attachment_manifest(run.landing, current))
    observations = _with_attachment_names(current, manifest)
    *_, report = run.together(
        lambda: _load(run, observations, geo.point("lon", "lat"), _OBSERVATION_COLUMNS),
        lambda: run.land_definitions(projects),
        lambda: report_missing_attachments(run, current, manifest),
        lambda: write_pull_report(run, current, manifest),
    )
    return observations.select(*DOCUMENT_KEY, *_OBSERVATION_COLUMNS), report


def upsert_observations(run: Run, updates: DataFrame) -> None:
    """Upsert observations and set the stale columns listed in ``former_tags`` to null.

    ``updates`` must contain only one version of each observation.
    """
    current = updates.select(
        *DOCUMENT_KEY, "seq", "former_tags", *_observation_detail_columns()
    )
    current = stage(
        _enrich_documents(current, read_active_projects(run.landing), "_observations")
    )
    manifest = build_attachment_manifest(run.landing.with_empty("lake_files"), current)
    observations = _with_attachment_names(current, manifest)
    features = _documents_to_features(
        observations, geo.point("lon", "lat"), _OBSERVATION_COLUMNS
    )
    null_cells = cells.from_row("former_tags", F.array().cast("array<string>"))
    merged_cells = cells.merge_cells(
        null_cells, geo.feature_to_cells("geometry", "properties")
    )
    rows = features.select(
        "table_name",
        "row_id",
        cells.drop_keys(merged_cells, cells.ID_COLUMN).alias("cells"),
        "position",
    )
    run.warehouse.upsert(stage(rows), unique=True)


def field_observations_load(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load the latest version of each observation in the active projects as a point feature.

    Observations are enriched with their category, GPS details and attachment names. Failed
    attachments are reported but do not block the load.
    """
    observations, _ = _load_observations(
        Run(spark, "field_observations_load", source, destination)
    )
    return observations


def field_observation_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per tag of the current observations, with the column name it maps to."""
    tags = F.arrays_zip(
        F.map_keys("tags").alias("tag_key"),
        tag_columns().alias("column_name"),
        F.map_values("tags").alias("value"),
    )
    observations = current_observations(Landing.of(spark, source), "tags")
    return observations.select(*DOCUMENT_KEY, F.inline(tags))


def field_tracks_load(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load the latest version of each GPS track as a LineString with a timestamp per point."""
    run = Run(spark, "field_tracks_load", source, destination)
    projects = read_active_projects(run.landing)
    track_versions = filter_by_projects(run.landing.table("field_tracks"), projects)
    current = get_latest_documents(
        track_versions, "created_at", "deleted", "preset_doc_id", "tags", "locations"
    )

    valid_locations = F.filter(
        "locations",
        lambda loc: (
            finite_or_null(loc["longitude"]) + finite_or_null(loc["latitude"])
        ).isNotNull(),
    )
    positions = F.transform(
        "locations", lambda loc: geo.position(loc["longitude"], loc["latitude"])
    )
    has_points = F.size("locations") > 0
    line_columns = {
        "points": F.size("locations"),
        geo.TYPE_COLUMN: F.when(has_points, "LineString"),
        geo.COORDINATES_COLUMN: F.when(has_points, geo.json_array(positions)),
        "timestamps": F.to_json("locations.fix_time"),
    }
    lines = (
        current.withColumn("locations", F.coalesce(valid_locations, F.array()))
        .withColumns(line_columns)
        .drop("locations")
    )
    tracks = stage(_enrich_documents(lines, projects, "_tracks"))

    common_columns = ["project_id", "data_source", "created_at", "deleted"]
    geometry = geo.geometry(F.col(geo.TYPE_COLUMN), F.col(geo.COORDINATES_COLUMN))
    _load(
        run,
        tracks,
        geometry,
        [*common_columns, "project_name", "timestamps", *_PRESET_COLUMNS],
    )
    return tracks.select(
        *DOCUMENT_KEY, *common_columns, *line_columns, *_PRESET_COLUMNS
    )


def preset_catalog_load(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load each project's presets into its category table and report icons not yet in the lake."""
    run = Run(spark, "preset_catalog_load", source, destination)
    projects = read_active_projects(run.landing)
    file_stem = F.col("file_stem")
    stored_name = F.col("stored_name")
    has_icon = file_stem.isNotNull() & ~is_empty("icon_url")
    extension = F.when(F.lower("icon_url").contains(".svg"), ".svg").otherwise(".png")
    icon_name = F.coalesce(stored_name, F.concat(file_stem, extension))
    icon_file = F.when(has_icon, icon_name).otherwise(file_stem)
    icons = resolve_stored_names(run.landing.table("lake_files"), projects, "icons")
    catalog = stage(
        read_presets(projects)
        .withColumn(
            "file_stem", F.when(F.col("category") != "", identifier("category"))
        )
        .join(icons, ["dataset_id", "file_stem"], "left")
        .join(projects.select("dataset_id", "table_name"), "dataset_id")
        .withColumns(
            {"icon_file": icon_file, "to_fetch": has_icon & stored_name.isNull()}
        )
    )
    columns = [*_PRESET_COLUMNS, "icon_file"]
    categories = catalog.select(
        table_name("table_name", "_categories").alias("table_name"),
        F.col("preset_doc_id").alias("row_id"),
        *columns,
    )
    lake_path = F.concat_ws("/", "table_name", F.lit("icons"), "icon_file").alias(
        "lake_path"
    )
    run.together(
        lambda: run.warehouse.upsert_typed(categories),
        lambda: run.report(
            catalog.filter("to_fetch").select(*PRESET_KEY, "icon_url", lake_path),
            "to_fetch",
        ),
    )
    return catalog.select(*PRESET_KEY, *columns, "to_fetch")


def field_pull(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load the categories, tracks and observations of all projects and return the pull report.

    Raises ``IncompletePull`` if any attachments failed, but only after all writes complete.
    """
    run = Run(spark, "field_observations_load", source, destination)
    (_, report), *_ = run.together(
        lambda: _load_observations(run),
        lambda: field_tracks_load(spark, source, run.destination),
        lambda: preset_catalog_load(spark, source, run.destination),
    )
    first_row = report.first()
    if first_row and first_row.run_failures:
        raise IncompletePull(first_row.run_failures, report)
    return report
