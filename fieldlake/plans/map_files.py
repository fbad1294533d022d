"""Extract properties from GPX and KML files and convert the files to GeoJSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.text import empty_to_null, strip
from fieldlake.operators.faults import flag_faults
from fieldlake.operators.projection import explode_vertices
from fieldlake.run import Run
from fieldlake.sources.gpx import read_gpx
from fieldlake.sources.kml import read_kml
from fieldlake.sources.landing import Source
from fieldlake.storage import stage

_FEATURE_KEY = ["file_id", "feature_no"]


def _explode_properties(run: Run, features: DataFrame) -> DataFrame:
    features = stage(features.select(*_FEATURE_KEY, "properties", "fault"))
    run.quarantine(features.filter("fault = 'malformed'"), "file_id")
    return features.select(
        *_FEATURE_KEY, F.explode("properties").alias("field", "value")
    )


def _convert_to_geojson(
    run: Run, features: DataFrame, *extra_columns: str
) -> DataFrame:
    """Write features as GeoJSON, quarantine files without any, and return one row per vertex."""
    features = stage(
        features.select(
            *_FEATURE_KEY,
            *extra_columns,
            "target_name",
            "lines",
            "geometry",
            "properties",
            "fault"
        )
    )
    spatial_features = features.filter("geometry_type IS NOT NULL").withColumns(
        {"dataset": F.col("target_name"), "row_id": F.concat_ws(":", *_FEATURE_KEY)}
    )
    feature_counts = features.groupBy("file_id", "fault").agg(
        F.count("geometry_type").alias("drawn")
    )
    run.together(
        lambda: run.land_geojson(spatial_features),
        lambda: run.quarantine(
            flag_faults(feature_counts, no_features=F.col("drawn") == 0), "file_id"
        ),
    )
    return explode_vertices(spatial_features).select(
        *_FEATURE_KEY, "line_no", "vertex_no", *extra_columns, "vertex.*"
    )


def gpx_waypoint_properties(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Return one row per GPX waypoint property, with extensions as text and links aggregated."""
    run = Run(spark, "gpx_waypoint_properties", source, destination)
    return _explode_properties(
        run, read_gpx(run.landing.uploads(None, "gpx"), waypoints_only=True)
    )


def kml_placemark_properties(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Return one row per KML placemark property, including view, extended data and attachments."""
    run = Run(spark, "kml_placemark_properties", source, destination)
    return _explode_properties(run, read_kml(run.landing.uploads(None, "kml")))


def gpx_geometries(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Convert GPX waypoints, routes and tracks to GeoJSON, and return one row per valid vertex."""
    run = Run(spark, "gpx_geometries", source, destination)
    name = empty_to_null(strip(F.col("children")["name"]))
    features = read_gpx(run.landing.uploads(None, "gpx")).withColumn("name", name)
    return _convert_to_geojson(run, features, "geometry_type", "name")


def kml_geometries(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Convert KML placemarks to GeoJSON, and return one row per valid vertex."""
    run = Run(spark, "kml_geometries", source, destination)
    return _convert_to_geojson(
        run, read_kml(run.landing.uploads(None, "kml")), "geometry_type"
    )
