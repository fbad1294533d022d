"""Platform metrics for warehouse tables, data lake storage and user accounts."""

import logging
import re
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import json_nodes
from fieldlake.functions.dates import DEFAULT_TODAY, parse_iso_timestamp, utc_date
from fieldlake.functions.text import empty_to_null, ending, to_integer
from fieldlake.operators.latest import latest
from fieldlake.operators.projection import compute_once, union_all
from fieldlake.plans.inventory import listing_source
from fieldlake.run import Run
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.landing import Landing, MissingLandingFolderError, Source
from fieldlake.sources.pages import read_records
from fieldlake.storage import create_empty_df, stage

logger = logging.getLogger(__name__)

METRICS_TABLE = "metrics"
METRICS_SCHEMA = """
    comapeo__project_count bigint, comapeo__data_size_mb double,
    warehouse__tables_total bigint, warehouse__tables_mapeo bigint, warehouse__tables_alerts bigint,
    warehouse__records_total bigint, warehouse__records_mapeo bigint,
    warehouse__records_alerts bigint,
    explorer__dataset_views bigint, superset__dashboards bigint, superset__charts bigint,
    datalake__file_count bigint, datalake__data_size_mb double,
    auth0__users bigint, auth0__users_signed_in_past_30_days bigint, auth0__logins bigint"""

# Maps each platform application table to its row count metric.
_APP_TABLES = {
    "view_config": "explorer__dataset_views",
    "dashboards": "superset__dashboards",
    "slices": "superset__charts",
}
# Matches Spark errors for a missing or non-Parquet table, as opposed to transient read failures.
_UNAVAILABLE_ERROR_PATTERN = re.compile(
    "PATH_NOT_FOUND|CANNOT_READ_FILE_FOOTER|is not a Parquet file"
)
_ACTIVE_DAYS = 30
_PULLED_TABLES = ("api_pages", "field_observations", "field_tracks", "forest_alerts")
# 2**14 HyperLogLog registers give a relative standard error of 0.8 percent.
_SKETCH_BITS = 14


def _sum_or_zero(values: Column | str) -> Column:
    return F.coalesce(F.sum(values), F.lit(0))


def _to_megabytes(size_bytes: Column) -> Column:
    """Convert bytes to MiB, rounded half up to two decimals using exact integer arithmetic."""
    return F.shiftright(size_bytes * 25 + (1 << 17), 18) / 100


def _project_metrics(run: Run) -> DataFrame:
    return run.landing.datasets("mapping").agg(
        F.count("*").alias("comapeo__project_count")
    )


def _warehouse_metrics(run: Run) -> DataFrame:
    table_name = F.col("table_name")
    row_count = F.col("stored_rows")
    lowercase_name = F.lower(table_name)
    is_data_table = ~table_name.isin(*_APP_TABLES)
    group_filters = {
        "total": is_data_table,
        "mapeo": lowercase_name.contains("mapeo"),
        "alerts": lowercase_name.contains("alerts")
        & ~lowercase_name.contains("metadata"),
    }
    return run.warehouse.tables().agg(
        *(
            F.count_if(condition).alias(f"warehouse__tables_{group}")
            for group, condition in group_filters.items()
        ),
        *(
            _sum_or_zero(F.when(condition, row_count)).alias(
                f"warehouse__records_{group}"
            )
            for group, condition in group_filters.items()
        ),
        *(
            _sum_or_zero(F.when(table_name == app_table, row_count)).alias(metric)
            for app_table, metric in _APP_TABLES.items()
        ),
    )


def _lake_metrics(run: Run) -> DataFrame:
    size_bytes = F.col("size_bytes")
    comapeo_bytes = F.when(F.col("file_path").startswith("comapeo"), size_bytes)
    return (
        listing_source(run)
        .table("lake_files")
        .agg(
            F.count("*").alias("datalake__file_count"),
            _to_megabytes(_sum_or_zero(size_bytes)).alias("datalake__data_size_mb"),
            _to_megabytes(_sum_or_zero(comapeo_bytes)).alias("comapeo__data_size_mb"),
        )
    )


def _user_metrics(run: Run, today: date) -> DataFrame:
    account_datasets = run.landing.datasets("accounts").select("dataset_id")
    records = read_records(run.landing.table("api_pages"), account_datasets, "accounts")
    account = F.col("account")
    users = compute_once(records, account=json_nodes.cells("record")).select(
        account["user_id"].alias("user_id"),
        utc_date(parse_iso_timestamp(account["last_login"])).alias("last_seen"),
        to_integer(account["logins_count"]).alias("logins"),
        "position",
    )
    is_active = F.col("last_seen") >= today - timedelta(_ACTIVE_DAYS)
    return latest(users.filter("user_id IS NOT NULL"), ["user_id"], "position").agg(
        F.count("*").alias("auth0__users"),
        F.count_if(is_active).alias("auth0__users_signed_in_past_30_days"),
        _sum_or_zero("logins").alias("auth0__logins"),
    )


def _try_compute_metrics(
    run: Run, subject: str, metrics: Callable[[Run], DataFrame]
) -> DataFrame | None:
    try:
        return stage(metrics(run))
    except (PySparkException, Py4JJavaError, MissingLandingFolderError) as error:
        # Re-raise other failures (e.g. a lost executor) so nulls don't overwrite the day's row.
        if not (
            isinstance(error, MissingLandingFolderError)
            or _UNAVAILABLE_ERROR_PATTERN.search(str(error))
        ):
            raise
        logger.warning("No %s metrics today: %s", subject, error)
        return None


def metrics_warehouse(run: Run) -> Warehouse:
    """Return the warehouse for the ``metrics`` table, kept separate from the tables it measures."""
    return Warehouse(run.spark, f"{run.destination}/metrics")


def daily_metrics_snapshot(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Upsert the day's platform metrics as a single row in the ``metrics`` table.

    Metrics are computed independently per source. If a source is unavailable, only its metrics
    are null.
    """
    run = Run(spark, "daily_metrics_snapshot", source, destination)
    collectors = {
        "project": _project_metrics,
        "warehouse": _warehouse_metrics,
        "lake": _lake_metrics,
        "user": partial(_user_metrics, today=today),
    }
    results = run.together(
        *(partial(_try_compute_metrics, run, *item) for item in collectors.items())
    )
    metrics_df = union_all(
        [
            create_empty_df(spark, METRICS_SCHEMA),
            *(df for df in results if df is not None),
        ]
    )
    snapshot = stage(
        metrics_df.agg(
            F.lit(today.strftime("%Y%m%d")).alias("row_id"),
            F.lit(today).alias("snapshot_date"),
            *(F.max(metric).alias(metric) for metric in metrics_df.columns),
        )
    )
    upsert_df = snapshot.withColumnRenamed("snapshot_date", "date").withColumn(
        "table_name", F.lit(METRICS_TABLE)
    )
    metrics_warehouse(run).upsert_typed(upsert_df)
    return snapshot


def dataset_freshness(
    spark: SparkSession,
    source: Source,
    *,
    today: date = DEFAULT_TODAY,
    quiet_after_days: int = 30,
) -> DataFrame:
    """Report each pulled dataset's last ingestion date as of ``today`` and flag stale datasets.

    A broken scheduled pull lands no data, so the load jobs would never detect it.
    """
    landing = Landing.of(spark, source)
    landed_date = utc_date("landed_at").alias("day")
    ingestions = union_all(
        landing.table(name).select("dataset_id", landed_date) for name in _PULLED_TABLES
    )
    latest_ingestions = (
        ingestions.filter(F.col("day") <= today)
        .groupBy("dataset_id")
        .agg(F.max("day").alias("last_landed"))
    )
    age_days = F.datediff(F.lit(today), "last_landed")
    return (
        landing.table("datasets")
        .filter("blocked IS NOT TRUE AND source_kind NOT IN ('alerts', 'labels')")
        .join(latest_ingestions, "dataset_id", "left")
        .select(
            "dataset_id",
            "source_kind",
            "table_name",
            "last_landed",
            age_days.alias("days_since"),
        )
        .withColumn("is_quiet", F.coalesce(age_days > quiet_after_days, F.lit(True)))
    )


def lake_usage(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Aggregate data lake file counts and sizes by top-level folder and file extension.

    If the landing zone has no file listing, fall back to the destination's latest
    ``lake_inventory`` listing.
    """
    folder = F.regexp_extract("file_path", "^([^/]*+)/", 1)
    return (
        listing_source(Run(spark, "lake_usage", source, destination))
        .table("lake_files")
        .groupBy(folder.alias("folder"), ending("file_path").alias("ending"))
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
            F.sum("size_bytes").alias("total_bytes"),
            _to_megabytes(F.sum("size_bytes")).alias("size_mb"),
        )
    )


def column_profile_approx(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Profile each warehouse column: non-empty count, max length and approximate distinct count.

    Distinct counts use HyperLogLog sketches, so only a few kilobytes per column are shuffled.
    """
    warehouse = Run(spark, "column_profile_approx", source, destination).warehouse
    value = empty_to_null("value")
    column_stats = (
        warehouse.rows()
        .select("table_name", F.explode("cells").alias("column_name", "value"))
        .groupBy("table_name", "column_name")
        .agg(
            F.count(value).alias("filled"),
            F.coalesce(F.max(F.length("value")), F.lit(0)).alias("max_chars"),
            F.hll_sketch_estimate(F.hll_sketch_agg(value, _SKETCH_BITS)).alias(
                "approx_distinct"
            ),
        )
    )
    return column_stats.join(warehouse.tables(), "table_name").select(
        "table_name",
        "column_name",
        F.col("stored_rows").alias("table_rows"),
        "filled",
        "max_chars",
        "approx_distinct",
    )
