"""Load points exported from map apps as CSV, GPX or KML."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import cells, geo
from fieldlake.functions.identifiers import unique_table_name
from fieldlake.functions.ids import uuid5
from fieldlake.functions.text import (
    empty_to_null,
    has_extension,
    last_segment,
    to_double,
)
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.operators.latest import latest_with_faults
from fieldlake.operators.projection import union_all
from fieldlake.run import Run
from fieldlake.sources.csv_files import read_csv
from fieldlake.sources.gpx import read_gpx
from fieldlake.sources.kml import read_kml
from fieldlake.sources.landing import Source
from fieldlake.storage import stage

_POINT_FIELDS = ("name", "description", "point_time", "attachments")


def _normalize_points(
    rows: DataFrame, texts: list[Column], paths: Column, further: Column
) -> DataFrame:
    """Project rows with ``place`` coordinates to the common point schema.

    ``texts`` holds the name, description and time columns, ``paths`` the attachment paths, and
    ``further`` a map of any extra properties.
    """
    values = [*texts, F.array_join(F.transform(paths, last_segment), ", ")]
    return rows.select(
        "file_id",
        "point_no",
        "target_name",
        *(
            empty_to_null(value).alias(name)
            for name, value in zip(_POINT_FIELDS, values)
        ),
        "place.lon",
        "place.lat",
        further.alias("further"),
        "fault",
    )


def _read_csv_points(files: DataFrame) -> DataFrame:
    row = F.col("row")
    coordinates = geo.place(to_double(row["lon"]), to_double(row["lat"]))
    rows = read_csv(files).withColumn("row", cells.from_row("header", "values"))
    extra_properties = cells.drop_keys(
        row, "name", "desc", "time", "attachments", "lat", "lon"
    )
    return _normalize_points(
        rows.withColumns({"point_no": F.col("row_no"), "place": coordinates}),
        texts=[row["name"], row["desc"], row["time"]],
        paths=F.split(row["attachments"], r"\|"),
        further=F.map_filter(extra_properties, lambda _, value: value != ""),
    )


def _normalize_xml_points(
    features: DataFrame, description_tag: str, time: Column, paths: str
) -> DataFrame:
    children = F.col("children")
    coordinates = F.get(F.get("lines", 0), 0)
    points = features.withColumns(
        {"point_no": F.col("feature_no"), "place": coordinates}
    )
    return _normalize_points(
        points,
        [children["name"], children[description_tag], time],
        F.col(paths),
        cells.of(),
    )


def _read_gpx_points(files: DataFrame) -> DataFrame:
    waypoints = read_gpx(files, waypoints_only=True)
    return _normalize_xml_points(waypoints, "desc", F.col("children")["time"], "links")


def _read_kml_points(files: DataFrame) -> DataFrame:
    placemarks = read_kml(files, points_only=True)
    return _normalize_xml_points(
        placemarks, "description", F.col("time"), "attachments"
    )


_READERS = {"csv": _read_csv_points, "gpx": _read_gpx_points, "kml": _read_kml_points}


def _read_exported_points(files: DataFrame) -> DataFrame:
    point_dfs = [
        reader(files.filter(has_extension("file_path", ext)))
        for ext, reader in _READERS.items()
    ]
    unsupported_files = files.filter(~has_extension("file_path", *_READERS)).select(
        "file_id", "target_name"
    )
    return union_all(
        [*point_dfs, unsupported_files.withColumn("fault", F.lit("unsupported_format"))]
    )


def map_export_load(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load points from CSV, GPX or KML map-app exports into their target tables.

    A point's ID is derived from its properties only, so moving a point and re-exporting it in any
    of these formats updates the existing row.
    """
    run = Run(spark, "map_export_load", source, destination)
    files = run.landing.uploads("map_export")
    natural_key = F.to_json(
        F.struct(
            *_POINT_FIELDS, F.sort_array(F.map_entries("further")).alias("further")
        )
    )
    flagged_points = flag_faults(
        _read_exported_points(files), bad_coordinates=F.col("lon").isNull()
    ).withColumns(
        {
            "row_id": uuid5(uuid.NAMESPACE_OID, natural_key),
            "position": F.struct("file_id", "point_no"),
        }
    )
    points = stage(
        latest_with_faults(flagged_points, ["target_name", "row_id"], "position")
    )
    features = accepted(points).withColumns(
        {
            "table_name": unique_table_name("target_name"),
            "geometry": geo.point("lon", "lat"),
            "properties": cells.merge_cells(cells.of(*_POINT_FIELDS), "further"),
        }
    )
    run.together(
        lambda: run.load_features(features),
        lambda: run.land_uploads(files),
        lambda: run.quarantine(points, "file_id", "point_no"),
    )
    return features.select(
        "file_id", "point_no", "target_name", "row_id", *_POINT_FIELDS, "lon", "lat"
    )
