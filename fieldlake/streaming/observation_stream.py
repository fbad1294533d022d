"""Incrementally upsert field observations as devices sync."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import json_nodes
from fieldlake.functions.expressions import is_true
from fieldlake.operators.latest import latest
from fieldlake.plans.field_mapping import tag_columns, upsert_observations
from fieldlake.run import Run
from fieldlake.sources.landing import Source
from fieldlake.sources.mapping_projects import (
    DOCUMENT_KEY,
    PRESET_KEY,
    read_active_projects,
    filter_by_projects,
    read_presets,
)
from fieldlake.streaming.increments import process_available_batches

_VERSION_KEY = [*DOCUMENT_KEY, "version_key"]
_DOCUMENT_SCHEMA = """
    dataset_id bigint, doc_id string, last_seq bigint, version_id string, deleted boolean,
    category string, tag_columns array<string>"""


def stream_observation_sync(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Maintain the latest version of each observation in active projects, including deletions.

    Full observations are upserted into the ``field_observations_load`` tables, and tags removed by
    an edit are cleared there. A late-arriving older version is counted in ``versions`` but does
    not overwrite newer data.
    """
    run = Run(spark, "stream_observation_sync", source, destination)
    projects_df = read_active_projects(run.landing)
    version_state = run.state(
        "versions", f"{_DOCUMENT_SCHEMA}, version_key string", _VERSION_KEY
    )
    current_state = run.state(
        "observations", f"{_DOCUMENT_SCHEMA}, versions bigint", DOCUMENT_KEY
    )

    def upsert_newer(batch_df: DataFrame, keys_df: DataFrame) -> None:
        stored_df = current_state.read(keys_df).selectExpr(
            *DOCUMENT_KEY, "last_seq AS stored_seq", "tag_columns AS former_tags"
        )
        latest_df = latest(batch_df.drop("category"), DOCUMENT_KEY, "seq").join(
            stored_df, DOCUMENT_KEY, "left"
        )
        upsert_observations(
            run, latest_df.filter(~is_true(F.col("seq") <= F.col("stored_seq")))
        )

    def merge_versions(batch_df: DataFrame) -> None:
        # JSON-encode the version ID so that a null is still a valid merge key.
        versions_df = batch_df.select(
            *DOCUMENT_KEY,
            json_nodes.quote("version_id").alias("version_key"),
            F.col("seq").alias("last_seq"),
            *("version_id", "deleted", "category"),
            tag_columns().alias("tag_columns"),
        )
        version_state.merge(
            latest(versions_df, _VERSION_KEY, "last_seq"),
            lambda new, old: new["last_seq"] > old["last_seq"],
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        keys_df = batch_df.select(*DOCUMENT_KEY).distinct()
        run.together(
            lambda: upsert_newer(batch_df, keys_df), lambda: merge_versions(batch_df)
        )
        # Update this state last, so a batch replayed after a restart still sees its rows as newer.
        history_df = version_state.read(keys_df).drop("version_key")
        current_state.put(
            latest(
                history_df,
                DOCUMENT_KEY,
                "last_seq",
                F.count("version_id").alias("versions"),
            )
        )

    stream_df = filter_by_projects(
        run.landing.stream("field_observations", files_per_increment), projects_df
    )
    categories_df = read_presets(projects_df).select(*PRESET_KEY, "category")
    process_available_batches(
        run, stream_df.join(categories_df, PRESET_KEY, "left"), process_batch
    )
    return current_state.read().drop("tag_columns")
