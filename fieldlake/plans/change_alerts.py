"""Load the provider's new and changed alert files into the typed change alerts table."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import geo
from fieldlake.functions.dates import (
    DEFAULT_LOOKBACK_MONTHS,
    DEFAULT_TODAY,
    lookback_start,
)
from fieldlake.functions.expressions import as_column, first_true_name
from fieldlake.functions.ids import uuid5
from fieldlake.functions.text import has_extension, to_double, to_float, to_integer
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.operators.latest import latest
from fieldlake.plans.alert_sync import changed_objects, recent_objects, with_content
from fieldlake.run import Run
from fieldlake.sinks.warehouse import PARTITION_DATE_COLUMN
from fieldlake.sources.alert_files import read_alert_features
from fieldlake.sources.landing import Landing, Source
from fieldlake.storage import stage

ALERTS_TABLE = "change_alerts"
PROVIDER = "provider"

# Feature properties stored in the alerts table, mapped to their cast functions.
_PROPERTY_CASTS = {
    "alert_type": as_column,
    "area_alert_ha": to_double,
    "basin_id": to_integer,
    "confidence": to_float,
    "count": to_integer,
    "date_end_t0": as_column,
    "date_end_t1": as_column,
    "date_start_t0": as_column,
    "date_start_t1": as_column,
    "day_detec": as_column,
    "grid": to_integer,
    "label": to_integer,
    "length_alert_km": to_double,
    "month_detec": as_column,
    "sat_detect_prefix": as_column,
    "sat_viz_prefix": as_column,
    "satellite": as_column,
    "territory_id": to_integer,
    "territory_name": as_column,
    "year_detec": as_column,
}


def parse_typed_features(objects: DataFrame) -> DataFrame:
    """Parse synced GeoJSON objects into typed features with their file's ``folder_territory``.

    A failed cast sets the fault to ``bad_value`` and records the property name in ``bad_field``.
    """
    files = objects.filter(has_extension("object_path", "geojson")).select(
        "object_path",
        "lake_path",
        F.col("territory_id").alias("folder_territory"),
        "landed_at",
        "file_text",
    )
    raw_values = {name: F.col("properties")[name] for name in _PROPERTY_CASTS}
    cast_failures = {
        name: raw_values[name].isNotNull() & F.col(name).isNull()
        for name, cast in _PROPERTY_CASTS.items()
        if cast is not as_column
    }
    features = (
        read_alert_features(files)
        .withColumns(
            {name: cast(raw_values[name]) for name, cast in _PROPERTY_CASTS.items()}
        )
        .withColumn(
            "bad_field",
            F.when(F.col("fault").isNull(), first_true_name(**cast_failures)),
        )
    )
    return (
        flag_faults(features, bad_value=F.col("bad_field").isNotNull())
        .withColumn(
            "source_text", F.when(F.col("fault").isNotNull(), F.col("source_text"))
        )
        .drop("properties")
    )


def latest_alert_rows(features: DataFrame, provider: str = PROVIDER) -> DataFrame:
    """Build alerts table rows from the latest valid feature for each alert ID."""
    return latest(accepted(features), ["alert_id"], "position").select(
        uuid5(uuid.NAMESPACE_DNS, "alert_id").alias("row_id"),
        "alert_id",
        *_PROPERTY_CASTS,
        F.col("geometry.type").alias(geo.TYPE_COLUMN),
        F.col("geometry.coordinates").alias(geo.COORDINATES_COLUMN),
        F.lit(provider).alias("data_source"),
        F.col("lake_path").alias("source_file_name"),
    )


def to_warehouse_rows(rows: DataFrame, table: str) -> DataFrame:
    """Add the table name and detection-month partition to the ``latest_alert_rows`` output."""
    year = to_integer("year_detec", "int")
    month = to_integer("month_detec", "int")
    month_start = F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )
    return rows.withColumns(
        {"table_name": F.lit(table), PARTITION_DATE_COLUMN: month_start}
    )


def quarantine_features(run: Run, features: DataFrame) -> DataFrame:
    return run.quarantine(
        features, "object_path", "feature_no", "bad_field", "source_text"
    )


def feature_statistics(features: DataFrame) -> DataFrame:
    """Return the alert count, alert types and ``period`` of each territory's latest month."""
    dated_features = accepted(features).select(
        F.col("folder_territory").alias("territory_id"),
        *(to_integer(f"{part}_detec").alias(part) for part in ("year", "month", "day")),
        "alert_type",
    )
    alert_types = F.sort_array(
        F.transform(F.collect_set("alert_type"), lambda x: F.translate(x, "_", " "))
    )
    monthly_totals = (
        dated_features.dropna(subset=["year", "month"])
        .groupBy("territory_id", "year", "month")
        .agg(
            F.count("*").alias("total_alerts"),
            F.max("day").alias("day"),
            F.array_join(alert_types, ", ").alias("types"),
        )
    )
    statistics = monthly_totals.select(
        "territory_id",
        "total_alerts",
        F.concat_ws("/", "day", "month", "year").alias("alert_date"),
        F.col("types").alias("description_alerts"),
        F.array("year", "month", F.coalesce("day", F.lit(0))).alias("period"),
    )
    return latest(statistics, ["territory_id"], "period")


def _synced_features(landing: Landing, start: date, territory: int | None) -> DataFrame:
    objects = recent_objects(landing, start, territory).filter(
        has_extension("object_path", "geojson")
    )
    changes = changed_objects(objects, landing.table("lake_files"))
    return parse_typed_features(with_content(changes, objects))


def change_alerts_load(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    lookback_months: int | None = DEFAULT_LOOKBACK_MONTHS,
    territory: int | None = None,
    table: str = ALERTS_TABLE,
    provider: str = PROVIDER,
) -> DataFrame:
    """Upsert alerts from new and changed files into the typed alerts table and return them."""
    run = Run(spark, "change_alerts_load", source, destination)
    start = lookback_start(today, lookback_months)
    features = stage(_synced_features(run.landing, start, territory))

    def upsert_alerts() -> DataFrame:
        rows = stage(latest_alert_rows(features, provider))
        run.warehouse.upsert_typed(to_warehouse_rows(rows, table))
        return rows

    return run.together(upsert_alerts, lambda: quarantine_features(run, features))[0]


def change_alert_rejects(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    lookback_months: int | None = DEFAULT_LOOKBACK_MONTHS,
    territory: int | None = None,
) -> DataFrame:
    """List rejected alert files (``feature_no`` 0) and features with the rejection reason."""
    run = Run(spark, "change_alert_rejects", source, destination)
    features = _synced_features(
        run.landing, lookback_start(today, lookback_months), territory
    )
    quarantine_columns = [
        "object_path",
        "feature_no",
        "fault",
        "bad_field",
        "source_text",
    ]
    rejects = quarantine_features(run, stage(features.select(*quarantine_columns)))
    return rejects.select(
        "object_path", "feature_no", F.col("fault").alias("reason"), "bad_field"
    )


def alert_feature_statistics(
    spark: SparkSession,
    source: Source,
    *,
    today: date = DEFAULT_TODAY,
    lookback_months: int | None = DEFAULT_LOOKBACK_MONTHS,
    territory: int | None = None,
) -> DataFrame:
    """Summarise each territory's latest month from the features in new and changed files."""
    start = lookback_start(today, lookback_months)
    features = _synced_features(Landing.of(spark, source), start, territory)
    required_columns = [
        "folder_territory",
        "year_detec",
        "month_detec",
        "day_detec",
        "alert_type",
        "fault",
    ]
    return feature_statistics(stage(features.select(*required_columns))).drop("period")
