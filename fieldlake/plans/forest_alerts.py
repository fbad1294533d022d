"""Load satellite deforestation and fire alerts for monitored areas."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import geo, json_nodes
from fieldlake.functions.dates import (
    DEFAULT_LOOKBACK_MONTHS,
    DEFAULT_TODAY,
    date_literal,
    lookback_start,
    strict_date,
)
from fieldlake.functions.expressions import is_true, lookup_value
from fieldlake.functions.identifiers import table_name
from fieldlake.operators.containment import join_points_to_areas
from fieldlake.operators.faults import flag_faults
from fieldlake.operators.latest import latest
from fieldlake.operators.projection import compute_once
from fieldlake.run import Run
from fieldlake.sources.landing import Landing, Source
from fieldlake.storage import stage

DATA_SOURCE = "Global Forest Watch"
FIRE_ALERTS = "nasa_viirs_fire_alerts"

# Fire alerts report confidence as a single-letter code.
_FIRE_CONFIDENCE = {"n": "nominal", "l": "low", "h": "high"}
# Alert tables describe a change between two periods; pixel alerts use one date for all four bounds.
_PERIOD_BOUNDS = ["date_start_t0", "date_end_t0", "date_start_t1", "date_end_t1"]
_POINT_COLUMNS = ["latitude", "longitude"]


def _read_areas(landing: Landing) -> DataFrame:
    return landing.datasets("forest").select(
        "dataset_id", "table_name", F.col("source_key").alias("alert_type")
    )


def _area_bounding_boxes(landing: Landing) -> DataFrame:
    outer_ring = F.get(
        json_nodes.elements(json_nodes.parse("definition_json"), "bounding_box"), 0
    )
    vertices = F.transform(
        json_nodes.elements(outer_ring),
        lambda vertex: F.transform(json_nodes.elements(vertex), json_nodes.number),
    )
    lons = F.transform("corners", lambda vertex: F.get(vertex, 0))
    lats = F.transform("corners", lambda vertex: F.get(vertex, 1))
    return compute_once(landing.datasets("forest"), corners=vertices).select(
        "dataset_id",
        F.array_min(lons).alias("west"),
        F.array_max(lons).alias("east"),
        F.array_min(lats).alias("south"),
        F.array_max(lats).alias("north"),
    )


def _area_polygons(landing: Landing) -> DataFrame:
    """Return the ``polygons`` of each area.

    An invalid polygon falls back to the area's bounding box so that no alerts are dropped.
    """
    rings = json_nodes.get_member(json_nodes.parse("definition_json"), "bounding_box")
    area_rings = compute_once(landing.datasets("forest"), rings=rings).select(
        "dataset_id", "rings"
    )
    corners = [
        ("west", "south"),
        ("east", "south"),
        ("east", "north"),
        ("west", "north"),
    ]
    bbox_ring = F.array(
        *(geo.place(F.col(lon), F.col(lat)) for lon, lat in [*corners, corners[0]])
    )
    polygons = F.coalesce(
        geo.polygons(F.lit("Polygon"), "rings"), F.array(F.array(bbox_ring))
    )
    bounding_boxes = _area_bounding_boxes(landing).dropna()
    return bounding_boxes.join(area_rings, "dataset_id").select(
        "dataset_id", polygons.alias("polygons")
    )


def _filter_within_polygons(landing: Landing, alerts: DataFrame) -> DataFrame:
    points = alerts.withColumns({"lon": F.col("longitude"), "lat": F.col("latitude")})
    return join_points_to_areas(points, _area_polygons(landing))


def _alerts_in_scope(landing: Landing, start: date, by_outline: bool) -> DataFrame:
    """Return raw alerts dated on or after ``start`` within their area's bounding box or polygon."""
    alerts = (
        landing.table("forest_alerts")
        # ISO dates sort lexicographically, and a string predicate is pushed down to Parquet.
        .filter(
            (F.col("alert_date") >= start.isoformat())
            & strict_date("alert_date").isNotNull()
        )
        .join(_area_bounding_boxes(landing), "dataset_id")
        .filter("longitude BETWEEN west AND east AND latitude BETWEEN south AND north")
        .select("dataset_id", "alert_date", *_POINT_COLUMNS, "confidence", "seq")
    )
    return _filter_within_polygons(landing, alerts) if by_outline else alerts


def _alert_id() -> Column:
    """Build the alert ID from the digits of the date, latitude and longitude.

    Signs and decimal points are stripped, so IDs can collide.
    """
    raw_id = F.concat(
        "alert_date", *(geo.plain_decimal(axis) for axis in _POINT_COLUMNS)
    )
    return F.replace(F.replace(raw_id, F.lit("-")), F.lit(".")).alias("alert_id")


def _daily_point_counts(
    landing: Landing, points: DataFrame, start: date, today: date
) -> DataFrame:
    """Sum the ``points`` column for every area and day from ``start`` to ``today``.

    Without a lookback window, each area's date range starts at its first alert.
    """
    day = F.col("alert_date").try_cast("date").alias("day")
    counts = points.groupBy("dataset_id", day).agg(
        F.sum("points").alias("total_alerts")
    )
    areas = _read_areas(landing).withColumn("first_day", date_literal(start))
    if start == date.min:
        first_alert_dates = counts.groupBy("dataset_id").agg(
            F.min("day").alias("first_day")
        )
        areas = _read_areas(landing).join(first_alert_dates, "dataset_id", "left")
    date_spine = areas.withColumn(
        "day", F.explode(F.sequence(F.least("first_day", F.lit(today)), F.lit(today)))
    )
    date_parts = {
        "year": F.year("day"),
        "month": F.month("day"),
        "day": F.dayofmonth("day"),
    }
    return stage(
        date_spine.join(counts, ["dataset_id", "day"], "left").select(
            "dataset_id",
            table_name("table_name", "__metadata").alias("table_name"),
            F.format_string(
                "%s_%04d_%02d_%02d", "alert_type", *date_parts.values()
            ).alias("row_id"),
            *(value.cast("smallint").alias(part) for part, value in date_parts.items()),
            F.coalesce("total_alerts", F.lit(0)).alias("total_alerts"),
            F.col("alert_type").alias("type_alert"),
            F.when(F.col("alert_type") == FIRE_ALERTS, "fires")
            .otherwise("deforestation")
            .alias("description_alerts"),
            F.lit(DATA_SOURCE).alias("data_source"),
        )
    )


def _load_alerts(run: Run, start: date, today: date, by_outline: bool) -> DataFrame:
    """Load the deduplicated alerts and their daily counts.

    One pass yields both, because each ID has a single date and only a few points can share an ID.
    """
    raw_alerts = _alerts_in_scope(run.landing, start, by_outline).select(
        "*", _alert_id()
    )
    fire_confidence = F.when(
        F.col("alert_type") == FIRE_ALERTS, lookup_value(_FIRE_CONFIDENCE, "confidence")
    )
    # Adding 0.0 normalizes -0.0 to 0.0.
    point_count = F.size(
        F.collect_set(F.array(*(F.col(axis) + 0.0 for axis in _POINT_COLUMNS)))
    ).alias("points")
    alerts = stage(
        latest(raw_alerts, ["dataset_id", "alert_id"], "seq", point_count)
        .join(_read_areas(run.landing), "dataset_id")
        .withColumn("confidence", F.coalesce(fire_confidence, "confidence"))
    )
    date_parts = {
        "year_detec": F.substring("alert_date", 1, 4),
        "month_detec": F.substring("alert_date", 6, 2),
        "day_detec": F.substring("alert_date", 9, 2),
    }
    alerts = alerts.withColumns({**date_parts, "data_source": F.lit(DATA_SOURCE)})
    alert_columns = ["alert_id", "alert_type", "confidence"]
    points = alerts.withColumnsRenamed(
        {"longitude": "lon", "latitude": "lat"}
    ).withColumns(
        {
            "row_id": F.col("alert_id"),
            **dict.fromkeys(_PERIOD_BOUNDS, F.col("alert_date")),
        }
    )
    daily_counts = _daily_point_counts(run.landing, alerts, start, today).drop(
        "dataset_id"
    )
    properties = [*alert_columns, *_PERIOD_BOUNDS, *date_parts, "data_source"]
    run.load_points(points, properties, F.col("alert_date").cast("date"), daily_counts)
    return alerts.select(
        "dataset_id",
        *alert_columns,
        "alert_date",
        *date_parts,
        "longitude",
        "latitude",
        "data_source",
    )


def forest_alerts_load(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    lookback_months: int | None = DEFAULT_LOOKBACK_MONTHS,
    by_outline: bool = False,
) -> DataFrame:
    """Load each area's alerts within the lookback window as points, along with daily counts.

    Alerts are deduplicated by ID, keeping the latest record. Rows with an invalid date or
    coordinates are quarantined. Alerts are filtered by the area's bounding box or, with
    ``by_outline``, by its polygon, including the boundary and excluding holes. An invalid polygon
    falls back to the bounding box.
    """
    run = Run(spark, "forest_alerts_load", source, destination)
    start = lookback_start(today, lookback_months)
    flagged_alerts = flag_faults(
        run.landing.table("forest_alerts"),
        bad_date=strict_date("alert_date").isNull(),
        bad_coordinates=~is_true(geo.is_valid_lon_lat("longitude", "latitude")),
    )
    return run.together(
        lambda: _load_alerts(run, start, today, by_outline),
        lambda: run.quarantine(flagged_alerts),
    )[0]


def forest_alert_daily_tracking(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    lookback_months: int | None = DEFAULT_LOOKBACK_MONTHS,
    by_outline: bool = False,
) -> DataFrame:
    """Upsert the count of distinct alert points per area and day, with 0 for days without alerts.

    Every run recomputes the whole lookback window to pick up late-arriving alerts. Alerts are
    filtered by the area's bounding box or, with ``by_outline``, by its polygon.
    """
    run = Run(spark, "forest_alert_daily_tracking", source, destination)
    start = lookback_start(today, lookback_months)
    alerts = _alerts_in_scope(run.landing, start, by_outline)
    points = alerts.select("dataset_id", "alert_date", *_POINT_COLUMNS)
    daily_counts = _daily_point_counts(
        run.landing, points.distinct().withColumn("points", F.lit(1)), start, today
    )
    run.warehouse.upsert_typed(daily_counts.drop("dataset_id"))
    return daily_counts.drop("table_name").withColumnsRenamed(
        {part: f"alert_{part}" for part in ("year", "month", "day")}
    )


def forest_alert_id_collisions(
    spark: SparkSession,
    source: Source,
    *,
    today: date = DEFAULT_TODAY,
    lookback_months: int | None = DEFAULT_LOOKBACK_MONTHS,
    by_outline: bool = False,
) -> DataFrame:
    """Find alert IDs shared by multiple distinct points, and the point that deduplication keeps."""
    start = lookback_start(today, lookback_months)
    alerts = _alerts_in_scope(Landing.of(spark, source), start, by_outline)
    points = (
        alerts.select("dataset_id", _alert_id(), *_POINT_COLUMNS, "seq")
        .distinct()
        .groupBy("dataset_id", "alert_id", *_POINT_COLUMNS)
        .agg(F.count("*").alias("deliveries"), F.max("seq").alias("seq"))
    )
    return (
        points.groupBy("dataset_id", "alert_id")
        .agg(
            F.count("*").alias("points"),
            F.sum("deliveries").alias("deliveries"),
            *(F.max_by(axis, "seq").alias(f"kept_{axis}") for axis in _POINT_COLUMNS),
        )
        .filter("points > 1")
    )
