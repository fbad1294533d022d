"""Report stored, missing and orphaned photo and audio attachments of field observations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import geo
from fieldlake.functions.expressions import collect_in_order, alias_columns
from fieldlake.functions.text import last_segment, stem
from fieldlake.operators.projection import explode_numbered
from fieldlake.run import Run
from fieldlake.sources.landing import Landing, Source
from fieldlake.sources.mapping_projects import (
    DOCUMENT_KEY,
    read_active_projects,
    get_latest_documents,
    filter_by_projects,
    list_project_files,
    resolve_stored_names,
)
from fieldlake.storage import stage

_STEM_KEY = ["dataset_id", "file_stem"]


def current_observations(landing: Landing, *columns: Column | str) -> DataFrame:
    """Select the given columns from the latest version of each observation in active projects."""
    return get_latest_documents(
        filter_by_projects(
            landing.table("field_observations"), read_active_projects(landing)
        ),
        *columns,
    )


def complete_coordinates() -> list[Column]:
    """Return the ``lon`` and ``lat`` columns, with both set to null if either is null."""
    has_coordinates = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return [F.when(has_coordinates, F.col(axis)).alias(axis) for axis in ("lon", "lat")]


def build_attachment_manifest(landing: Landing, observations: DataFrame) -> DataFrame:
    """Return one row per attachment with its ``status`` and ``file_name``.

    Attachment URLs have no file extension, so lake files are joined on the file stem. For files
    not yet in the lake, the extension is inferred from the media type in the URL path.
    """
    stored_files = resolve_stored_names(
        landing.table("lake_files"), read_active_projects(landing), "attachments"
    )
    url = F.lower("url")
    extension = (
        F.when(url.contains("/photo/"), ".jpg")
        .when(url.contains("/audio/"), ".m4a")
        .otherwise("")
    )
    status = (
        F.when(F.col("stored_name").isNotNull(), "skipped")
        .when(F.col("http_status") == 200, "fetched")
        .otherwise("failed")
    )
    return (
        explode_numbered(observations, "attachments", "attachment_no", "attachment")
        .select(*DOCUMENT_KEY, "attachment_no", "attachment.*")
        .filter("url IS NOT NULL")
        .withColumn("file_stem", stem(last_segment("url")))
        .join(stored_files, _STEM_KEY, "left")
        .select(
            *DOCUMENT_KEY,
            "attachment_no",
            "url",
            status.alias("status"),
            F.coalesce("stored_name", F.concat(last_segment("url"), extension)).alias(
                "file_name"
            ),
        )
    )


def report_missing_attachments(
    run: Run, observations: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Write observations with failed attachments as GeoJSON per project and return them."""
    failures = (
        manifest.filter("status = 'failed'")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_in_order("url", "attachment_no").alias("urls"))
    )
    errors = F.transform(
        "urls", lambda url: F.concat(F.lit("Failed to download from "), url)
    )
    error_columns = {
        "attachment_download_url": F.array_join("urls", "; "),
        "attachment_download_error": F.array_join(errors, "; "),
    }
    affected_observations = stage(
        observations.select(*DOCUMENT_KEY, "lon", "lat")
        .join(failures, DOCUMENT_KEY)
        .join(read_active_projects(run.landing), "dataset_id")
        .select(
            *DOCUMENT_KEY,
            F.col("dataset_name").alias("project_name"),
            "lon",
            "lat",
            *alias_columns(
                failed=F.size("urls"), **error_columns, dataset="table_name"
            ),
        )
    )
    features = affected_observations.withColumns(
        {
            "row_id": F.col("doc_id"),
            "geometry": geo.point("lon", "lat"),
            "properties": F.struct("project_name", *error_columns),
        }
    )
    run.land_geojson(features, "missing_attachments")
    return affected_observations.drop("dataset")


def write_pull_report(
    run: Run, observations: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Write and return the pull counts for each active project, including those with no data."""
    projects = read_active_projects(run.landing).select("dataset_id")
    tracks = run.landing.table("field_tracks").select(*DOCUMENT_KEY).distinct()
    is_failed = F.col("status") == "failed"
    attachment_counts = manifest.groupBy("dataset_id").agg(
        F.count("*").alias("attachments_attempted"),
        F.count_if(F.col("status") == "skipped").alias("attachments_skipped"),
        F.count_if(is_failed).alias("attachments_failed"),
        F.count_distinct(F.when(is_failed, F.col("doc_id"))).alias(
            "observations_affected"
        ),
    )

    def count_by_dataset(documents: DataFrame, count_column: str) -> DataFrame:
        return documents.groupBy("dataset_id").agg(F.count("*").alias(count_column))

    counts = stage(
        projects.join(
            count_by_dataset(observations, "observations"), "dataset_id", "left"
        )
        .join(count_by_dataset(tracks, "tracks"), "dataset_id", "left")
        .join(attachment_counts, "dataset_id", "left")
        .fillna(0)
    )
    total_failures = counts.agg(F.sum("attachments_failed")).scalar()
    return run.report(counts.withColumn("run_failures", total_failures), "pull")


def field_attachment_manifest(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Classify each attachment as ``skipped`` (already in the lake), ``fetched`` or ``failed``."""
    run = Run(spark, "field_attachment_manifest", source, destination)
    observations = current_observations(run.landing, "attachments")
    manifest = stage(build_attachment_manifest(run.landing, observations))
    run.report(manifest.filter("status != 'skipped'"), "to_fetch")
    return manifest


def missing_attachments_report(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """List observations with failed attachment downloads, with coordinates, URLs and errors."""
    run = Run(spark, "missing_attachments_report", source, destination)
    observations = current_observations(
        run.landing, "attachments", *complete_coordinates()
    )
    return report_missing_attachments(
        run, observations, build_attachment_manifest(run.landing, observations)
    )


def field_pull_report(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Report document counts and attempted, skipped and failed attachments per mapping project."""
    run = Run(spark, "field_pull_report", source, destination)
    observations = current_observations(run.landing, "attachments")
    return write_pull_report(
        run, observations, build_attachment_manifest(run.landing, observations)
    )


def orphan_attachments(spark: SparkSession, source: Source) -> DataFrame:
    """Find attachment files not referenced by any live observation. No files are deleted.

    The reason is ``superseded`` if an older or deleted version references the file, otherwise
    ``unreferenced``.
    """
    landing = Landing.of(spark, source)
    versions = landing.table("field_observations")
    live_observations = get_latest_documents(versions, "deleted", "attachments").filter(
        "deleted IS NOT TRUE"
    )

    def extract_references(observations: DataFrame, is_live: bool) -> DataFrame:
        urls = observations.select(
            "dataset_id", F.explode("attachments.url").alias("url")
        )
        return urls.select(
            "dataset_id",
            stem(last_segment("url")).alias("file_stem"),
            F.lit(is_live).alias("live"),
        )

    referenced_files = (
        extract_references(live_observations, True)
        .union(extract_references(versions, False))
        .groupBy(*_STEM_KEY)
        .agg(F.max("live").alias("live"))
    )
    reason = F.when(F.col("live").isNull(), "unreferenced").otherwise("superseded")
    return (
        list_project_files(
            landing.table("lake_files"), landing.datasets("mapping"), "attachments"
        )
        .join(referenced_files, _STEM_KEY, "left")
        .filter("live IS NOT TRUE")
        .select("file_path", "dataset_id", "size_bytes", reason.alias("reason"))
    )
