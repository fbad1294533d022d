"""Streaming jobs that ingest change alert files and queue stored alerts in the outbox."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import geo
from fieldlake.functions.expressions import alias_columns
from fieldlake.operators.faults import accepted
from fieldlake.operators.latest import latest
from fieldlake.plans.alert_outbox import (
    payload,
    posted_alerts,
    read_routes,
    unposted_alerts,
)
from fieldlake.plans.alert_sync import with_lake_path
from fieldlake.plans.change_alerts import (
    ALERTS_TABLE,
    PROVIDER,
    latest_alert_rows,
    to_warehouse_rows,
    parse_typed_features,
)
from fieldlake.run import Run
from fieldlake.sinks.lines import write_lines
from fieldlake.sources.landing import Source
from fieldlake.sources.plain_files import as_bucket_objects
from fieldlake.storage import stage
from fieldlake.streaming.drop_folder import ingest_changed_files
from fieldlake.streaming.increments import append_idempotent, process_available_batches

_RETAINED_PROPERTIES = ("alert_type", "year_detec", "month_detec")
_ISSUE_SCHEMA = """
    alert_id string, object_path string, g__type string, alert_type string, year_detec string,
    month_detec string, position struct<landed_at:timestamp, object_path:string, feature_no:int>"""
_QUEUE_SCHEMA = """
    project_key string, source_id string, origin struct<table_name:string, row_id:string>,
    detection_start string, detection_end string, alert_type string, payload string"""


def stream_alert_file_ingest(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    bucket: str | None = None,
    files_per_increment: int | None = None,
    table: str = ALERTS_TABLE,
    provider: str = PROVIDER,
) -> DataFrame:
    """Ingest alert files as they land and return each alert's latest version and file count.

    The full latest version is upserted into the table used by ``change_alerts_load``. A value that
    cannot be cast to its type is stored as null, and its feature is also quarantined. If ``bucket``
    is set, the input is the files in that folder added or modified in place since the last run.
    """
    run = Run(spark, "stream_alert_file_ingest", source, destination)
    version_key = ["alert_id", "object_path"]
    version_state = run.state("issues", _ISSUE_SCHEMA, version_key)
    alert_state = run.state("alerts", f"{_ISSUE_SCHEMA}, files bigint", ["alert_id"])

    def upsert_alerts(features_df: DataFrame) -> None:
        geom_type = F.col("geometry.type").alias(geo.TYPE_COLUMN)
        incoming_df = features_df.select(
            *version_key, geom_type, *_RETAINED_PROPERTIES, "position"
        )
        version_state.merge(
            latest(incoming_df, version_key, "position"),
            lambda new, old: new["position"] > old["position"],
        )
        versions_df = version_state.read(incoming_df.select("alert_id").distinct())
        latest_df = alert_state.put(
            latest(versions_df, ["alert_id"], "position", F.count("*").alias("files"))
        )
        latest_features_df = features_df.join(
            latest_df, ["alert_id", "position"], "left_semi"
        )
        rows_df = stage(
            latest_alert_rows(
                latest_features_df.withColumn("fault", F.lit(None)), provider
            )
        )
        run.warehouse.upsert_typed(to_warehouse_rows(rows_df, table))

    def process_batch(features_df: DataFrame, _: int) -> None:
        run.together(
            lambda: upsert_alerts(
                features_df.filter("fault IS NULL OR fault = 'bad_value'")
            ),
            lambda: run.quarantine(features_df, "position.*", "bad_field"),
        )

    landing = run.landing
    if bucket:
        landing = ingest_changed_files(
            run, bucket, "bucket_objects", as_bucket_objects, with_text=True
        )
    objects_df = landing.stream("bucket_objects", files_per_increment)
    process_available_batches(
        run, parse_typed_features(with_lake_path(objects_df)), process_batch
    )
    return alert_state.read().drop("position")


def stream_alert_outbox(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Queue each newly stored alert once per project it is routed to, and return the queue.

    Each micro-batch appends an outbox version with one JSON Lines folder per project, containing
    only the new or replaced payloads. This job does not post the alerts.
    """
    run = Run(spark, "stream_alert_outbox", source, destination)
    queue_key = ["project_key", "source_id"]
    queue_state = run.state("queued", _QUEUE_SCHEMA, queue_key)
    routes = read_routes(run.landing)
    posted_df = posted_alerts(run.landing)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        origin = F.struct("table_name", "row_id").alias("origin")
        details = F.struct(
            origin,
            "detection_start",
            "detection_end",
            "alert_type",
            payload().alias("payload"),
        )
        pending_df = accepted(unposted_alerts(batch_df, routes, posted_df))
        grouped_df = pending_df.groupBy(*queue_key).agg(F.min(details).alias("first"))
        deduped_df = grouped_df.select(*queue_key, "first.*")
        changes_df = stage(
            queue_state.changes(
                deduped_df, lambda new, old: new["origin"] < old["origin"]
            )
        )
        write_payloads = partial(
            write_lines,
            changes_df.select(*alias_columns(dataset="project_key", line="payload")),
        )
        queue_state.put(
            changes_df,
            lambda: append_idempotent(
                run.versions("outbox", "payloads"), batch_id, write_payloads
            ),
        )

    stream_df = run.landing.stream("warehouse_rows", files_per_increment)
    process_available_batches(
        run, stream_df.filter("cells['alert_id'] IS NOT NULL"), process_batch
    )
    return (
        queue_state.read()
        .join(posted_df, queue_key, "left_anti")
        .drop("origin", "payload")
    )
