"""Analytical queries over alerts and observations for field teams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import geo, json_nodes
from fieldlake.functions.dates import parse_iso_timestamp, strict_date
from fieldlake.functions.expressions import let, alias_columns
from fieldlake.functions.text import finite_or_null
from fieldlake.operators.containment import join_points_to_areas
from fieldlake.operators.patches import find_patches
from fieldlake.operators.proximity import summarize_nearby
from fieldlake.run import Run
from fieldlake.sources.landing import Landing, Source
from fieldlake.sources.mapping_projects import DOCUMENT_KEY, get_latest_documents
from fieldlake.storage import stage

PIXELS_PER_DEGREE = 10_000

_PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def _dated_alerts(landing: Landing) -> DataFrame:
    alerts = landing.table("forest_alerts").select(
        "dataset_id",
        F.col("longitude").alias("lon"),
        F.col("latitude").alias("lat"),
        strict_date("alert_date").alias("day"),
    )
    return alerts.filter(geo.is_valid_lon_lat("lon", "lat") & F.col("day").isNotNull())


def forest_alert_patches(spark: SparkSession, source: Source) -> DataFrame:
    """Group each area's adjacent alert pixels into connected patches, such as clearings and roads.

    A patch is identified by its anchor, the southernmost pixel of its westernmost column.
    """
    pixels = _dated_alerts(Landing.of(spark, source)).select(
        F.col("dataset_id").alias("area"),
        F.floor(F.col("lon") * PIXELS_PER_DEGREE).alias("x"),
        F.floor(F.col("lat") * PIXELS_PER_DEGREE).alias("y"),
        "day",
    )
    return find_patches(pixels).withColumnRenamed("area", "dataset_id")


def observations_near_alerts(
    spark: SparkSession, source: Source, *, metres: float = 500, days: int = 30
) -> DataFrame:
    """Find non-deleted observations near a recent alert, to see which alerts were followed up."""
    landing = Landing.of(spark, source)
    day = strict_date(F.substring("created_at", 1, 10)).alias("day")
    observations = stage(
        get_latest_documents(
            landing.table("field_observations"), "deleted", "lon", "lat", day
        )
        .filter("deleted IS NOT TRUE AND day IS NOT NULL")
        .filter(geo.is_valid_lon_lat("lon", "lat"))
    )
    nearby = stage(summarize_nearby(observations, _dated_alerts(landing), metres, days))
    return observations.join(nearby, ["lon", "lat", "day"]).select(
        *DOCUMENT_KEY,
        F.col("events").alias("alerts"),
        "nearest_m",
        F.col("latest_event").alias("latest_alert"),
    )


def _load_areas(run: Run) -> DataFrame:
    """Return the monitored areas and the polygon features of all warehouse tables."""
    geometry_type = F.col("cells")[geo.TYPE_COLUMN]
    coordinates = F.col("cells")[geo.COORDINATES_COLUMN]
    features = (
        run.warehouse.rows()
        .filter(geometry_type.isin("Polygon", "MultiPolygon"))
        .select(
            F.lit("feature"),
            "table_name",
            "row_id",
            geometry_type,
            json_nodes.parse(coordinates),
        )
    )
    monitored_areas = run.landing.datasets("forest").select(
        F.lit("monitored"),
        "table_name",
        F.col("dataset_id").cast("string"),
        F.lit("Polygon"),
        json_nodes.get_member(json_nodes.parse("definition_json"), "bounding_box"),
    )
    areas = features.union(monitored_areas).toDF(
        "area_kind", "area_table", "area_id", "kind", "node"
    )
    polygons = let("node", lambda node: geo.polygons(F.col("kind"), node))
    return areas.withColumn("polygons", polygons).drop("kind", "node")


def observations_in_areas(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Find the monitored areas and stored polygons that contain each non-deleted observation.

    The point-in-polygon test is exact, includes boundaries and excludes holes. If areas overlap,
    every match is returned. Areas with invalid coordinates or an unclosed ring are skipped.
    """
    run = Run(spark, "observations_in_areas", source, destination)
    observations = (
        get_latest_documents(
            run.landing.table("field_observations"), "deleted", "lon", "lat"
        )
        .filter("deleted IS NOT TRUE")
        .filter(finite_or_null("lon").isNotNull() & finite_or_null("lat").isNotNull())
    )
    return join_points_to_areas(observations.drop("seq", "deleted"), _load_areas(run))


def gps_accuracy_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate GPS accuracy percentiles per project, excluding deleted and mocked fixes."""
    observations = Landing.of(spark, source).table("field_observations")
    fixes = get_latest_documents(
        observations, "deleted", "gps.fix.mocked", "gps.fix.coords.accuracy"
    )
    quantiles = F.percentile_approx(
        "accuracy", [p / 100 for p in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        fixes.filter("deleted IS NOT TRUE AND mocked IS NOT TRUE")
        .filter(finite_or_null("accuracy") >= 0)
        .groupBy("dataset_id")
        .agg(
            F.count("*").alias("fixes"),
            F.max("accuracy").alias("worst_m"),
            *(
                quantiles[index].alias(f"p{percentile}_m")
                for index, percentile in enumerate(_PERCENTILES)
            ),
        )
    )


def track_effort(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the count, distance and duration of non-deleted tracks per project and month.

    This survey effort is needed to interpret observation counts. A track belongs to the month in
    which it was created, and points without valid coordinates are skipped.
    """
    points = F.col("points")

    def distance_to_next(point: Column, index: Column) -> Column:
        endpoints = [point, F.get(points, index + 1)]
        return geo.haversine_distance_m(
            *(
                endpoint[axis]
                for endpoint in endpoints
                for axis in ("longitude", "latitude")
            )
        )

    distances = F.transform(
        F.slice(points, 1, F.greatest(F.size(points) - 1, F.lit(0))), distance_to_next
    )
    timestamps = F.transform(
        points, lambda point: F.unix_seconds(parse_iso_timestamp(point["fix_time"]))
    )
    valid_points = F.filter(
        "locations",
        lambda point: geo.is_valid_lon_lat(point["longitude"], point["latitude"]),
    )
    # Compute each version's metrics before deduplicating, to avoid shuffling the point arrays.
    tracks = get_latest_documents(
        Landing.of(spark, source)
        .table("field_tracks")
        .withColumn("points", valid_points),
        "deleted",
        F.trunc(strict_date(F.substring("created_at", 1, 10)), "month").alias("month"),
        F.aggregate(distances, F.lit(0.0), lambda acc, distance: acc + distance).alias(
            "metres"
        ),
        let(timestamps, lambda ts: F.array_max(ts) - F.array_min(ts)).alias("seconds"),
    )
    return (
        tracks.filter("deleted IS NOT TRUE AND month IS NOT NULL")
        .groupBy("dataset_id", "month")
        .agg(
            *alias_columns(
                tracks=F.count("*"), metres=F.sum("metres"), seconds=F.sum("seconds")
            )
        )
        .fillna(0)
    )
