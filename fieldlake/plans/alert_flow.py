"""End-to-end change-alert pipeline, for one territory or all territories."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.dates import (
    DEFAULT_LOOKBACK_MONTHS,
    DEFAULT_TODAY,
    lookback_start,
)
from fieldlake.functions.ids import fingerprint, uuid5
from fieldlake.operators.faults import accepted
from fieldlake.operators.latest import latest
from fieldlake.plans.alert_history import (
    validate_history_lines,
    latest_history_rows,
    history_statistics,
    match_stored_rows,
    filter_recent_lines,
)
from fieldlake.plans.alert_outbox import read_routes, write_outbox
from fieldlake.plans.alert_sync import MirrorState, with_content
from fieldlake.plans.change_alerts import (
    ALERTS_TABLE,
    PROVIDER,
    latest_alert_rows,
    feature_statistics,
    to_warehouse_rows,
    quarantine_features,
    parse_typed_features,
)
from fieldlake.run import Run
from fieldlake.sinks.keyed_table import KeyedTable
from fieldlake.sources.landing import Source
from fieldlake.storage import stage

_NOTIFICATIONS_SCHEMA = """
    notification_id string, territory_id bigint, chosen string, total_alerts bigint,
    alert_date string, description_alerts string, link string"""


def notification_queue(run: Run) -> KeyedTable:
    """Return all queued notifications, keyed by ``notification_id`` for a sender to consume."""
    return KeyedTable(
        run.spark,
        run.folder("outbox", "notifications"),
        _NOTIFICATIONS_SCHEMA,
        ["notification_id"],
    )


def _territories_with_new_rows(
    features: DataFrame, metadata: DataFrame, stored_alerts: DataFrame
) -> DataFrame:
    """Return territories with new rows, with a ``notification_id`` derived from only those rows."""
    new_alerts = (
        accepted(features)
        .select(F.col("folder_territory").alias("territory_id"), "alert_id")
        .distinct()
        .withColumn("row_id", uuid5(uuid.NAMESPACE_DNS, "alert_id"))
        .join(stored_alerts, "row_id", "left_anti")
    )
    inserts = new_alerts.select("territory_id", "row_id").union(
        metadata.filter("is_new").select("territory_id", "row_id")
    )
    notification_id = fingerprint(
        "territory_id", F.count("*"), F.bit_xor(F.xxhash64("row_id"))
    )
    return inserts.groupBy("territory_id").agg(notification_id.alias("notification_id"))


def _latest_statistics(features: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each territory's latest summary from features or history, preferring history on ties."""
    history_stats = history_statistics(lines).withColumn("chosen", F.lit("history"))
    feature_stats = feature_statistics(features).withColumn("chosen", F.lit("features"))
    sort_key = F.struct("period", F.col("chosen") == "history")
    latest_stats = latest(
        history_stats.unionByName(feature_stats), ["territory_id"], sort_key
    )
    return latest_stats.select(
        "territory_id", "chosen", "total_alerts", "alert_date", "description_alerts"
    )


def alert_download_post_notify(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    lookback_months: int | None = DEFAULT_LOOKBACK_MONTHS,
    territory: int | None = None,
    table: str = ALERTS_TABLE,
    provider: str = PROVIDER,
    dashboard_url: str = "https://dashboard.example.org",
) -> DataFrame:
    """Sync alert files, load alerts and totals, queue posts, and prepare notifications.

    Only territories with new rows get a notification. Nothing is sent or posted. The step order
    makes retries safe: notifications are queued with deterministic ids before the new rows are
    upserted, and files are marked as synced only after every other step has succeeded.
    """
    run = Run(spark, "alert_download_post_notify", source, destination)
    start = lookback_start(today, lookback_months)
    mirror = MirrorState(run, start, territory)
    warehouse = run.warehouse
    history = validate_history_lines(run.landing.table("alert_history"))
    lines = filter_recent_lines(history, start, territory)

    def read_changed_files() -> tuple[DataFrame, DataFrame]:
        changed = stage(mirror.changes())
        return changed, stage(
            parse_typed_features(with_content(changed, mirror.objects))
        )

    (objects, features), metadata = run.together(
        read_changed_files,
        lambda: stage(
            match_stored_rows(latest_history_rows(lines, provider), warehouse, table)
        ),
    )

    def queue_notifications() -> DataFrame:
        updated_territories = _territories_with_new_rows(
            features, metadata, warehouse.rows([table])
        )
        link = F.lit(f"{dashboard_url.rstrip('/')}/alerts/{table}")
        statistics = _latest_statistics(features, lines).withColumn("link", link)
        new_notifications = stage(statistics.join(updated_territories, "territory_id"))
        notification_queue(run).merge(new_notifications)
        return new_notifications

    notifications, alerts, *_ = run.together(
        queue_notifications,
        lambda: stage(to_warehouse_rows(latest_alert_rows(features, provider), table)),
        lambda: mirror.copy(objects),
        lambda: quarantine_features(run, features),
        lambda: run.quarantine(history.drop("typed"), name="history"),
    )
    warehouse.upsert_typed(alerts, metadata.drop("is_new"))
    if not read_routes(run.landing).isEmpty():
        write_outbox(run)
    mirror.record(objects)
    return notifications.drop("notification_id")
