"""Spatiotemporal proximity join, implemented as an equi-join on grid cells."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.geo import MEAN_EARTH_RADIUS_M, haversine_distance_m
from fieldlake.storage import stage

_POINT_COLUMNS = ["lon", "lat", "day"]
ROWS_PER_SLICE = 500


def _with_grid_cells(points: DataFrame, metres: float, *, around: bool) -> DataFrame:
    """Add each point's grid ``cell`` or, with ``around``, one row per cell within ``metres`` of it.

    The globe is divided into latitude bands and each band into sectors, both at least twice
    ``metres`` wide. Bands therefore have fewer sectors towards the poles, and a search radius
    overlaps two bands and two sectors in each.
    """
    radius_rad = min((metres + 0.01) / MEAN_EARTH_RADIUS_M, math.pi)
    lon, lat = F.radians("lon"), F.radians("lat")
    # Normalize coordinates that wrap past a pole or the antimeridian.
    norm_lat = F.atan2(F.sin(lat), F.abs(F.cos(lat)))
    norm_lon = F.atan2(F.cos(lat) * F.sin(lon), F.cos(lat) * F.cos(lon))

    def bucketize(
        angle: Column, margin: Column | float, width: Column | float
    ) -> Column:
        if not around:
            return F.floor(angle / width)
        return F.sequence(
            F.floor((angle - margin) / width), F.floor((angle + margin) / width)
        )

    bands = bucketize(norm_lat, radius_rad, 2 * radius_rad)
    banded_df = points.withColumn("band", F.explode(bands) if around else bands)

    # The radius spans the most longitude at the band's poleward edge, and all of it near a pole.
    edge_lat = (F.abs(F.col("band") + 0.5) + 0.5) * 2 * radius_rad
    lon_span = F.when(
        edge_lat + radius_rad < math.pi / 2,
        F.asin(math.sin(radius_rad) / F.cos(edge_lat)),
    )
    banded_df = banded_df.withColumn("span", F.coalesce(lon_span, F.lit(math.pi)))
    num_sectors = F.greatest(F.floor(math.pi / F.col("span")), F.lit(1))
    sectors = bucketize(norm_lon, F.col("span"), 2 * math.pi / num_sectors)

    def to_cell_id(sector: Column) -> Column:
        return F.col("band") * math.ceil(math.pi / radius_rad) + F.pmod(
            sector, num_sectors
        )

    cell = (
        F.explode(F.array_distinct(F.transform(sectors, to_cell_id)))
        if around
        else to_cell_id(sectors)
    )
    return banded_df.select(*points.columns, cell.alias("cell"))


def _sliced_join(
    many: DataFrame, other: DataFrame, keys: Sequence[str], rows: int
) -> DataFrame:
    """Inner join with salting, which spreads the skewed keys of ``many`` across several tasks.

    Spark detects skewed partitions by size in bytes, so it misses keys that are small in bytes but
    have many rows on both sides.
    """
    skewed_keys_df = stage(
        many.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows).alias("slices"))
        .filter("slices > 1")
    )
    num_salts = F.coalesce("slices", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_keys_df, keys, "left")
            .withColumn("slice", salt)
            .drop("slices")
        )

    salted_df = add_salt(many, F.pmod(F.xxhash64(*many.columns), num_salts))
    replicated_df = add_salt(other, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    # Force a sort-merge join: size estimates ignore exploded rows, so broadcasting is unsafe.
    return salted_df.hint("merge").join(replicated_df, [*keys, "slice"])


def summarize_nearby(
    visits: DataFrame,
    events: DataFrame,
    metres: float,
    days: int,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Aggregate the events within ``metres`` of each visit and 0 to ``days`` days before it.

    Both inputs have the schema ``(lon, lat, day)`` and are deduplicated. The result has the visit's
    three columns plus ``events``, ``nearest_m`` and ``latest_event``; visits with no matches are
    omitted. Each event is assigned to one cell and period, and each visit probes the four cells and
    two periods within its range.
    """

    def get_period(days_back: int) -> Column:
        return F.floor((F.unix_date("day") - days_back) / (days + 1))

    probes_df = _with_grid_cells(
        visits.select(*_POINT_COLUMNS).distinct(), metres, around=True
    )
    probes_df = probes_df.withColumn(
        "period", F.explode(F.sequence(get_period(days), get_period(0)))
    )
    indexed_df = _with_grid_cells(
        events.select(*_POINT_COLUMNS).distinct(), metres, around=False
    )
    indexed_df = indexed_df.withColumn("period", get_period(0))
    indexed_df = indexed_df.withColumnsRenamed(
        {name: f"event_{name}" for name in _POINT_COLUMNS}
    )

    distance = haversine_distance_m(
        F.col("lon"), F.col("lat"), F.col("event_lon"), F.col("event_lat")
    )
    return (
        _sliced_join(probes_df, indexed_df, ["cell", "period"], rows_per_slice)
        .filter(F.datediff("day", "event_day").between(0, days) & (distance <= metres))
        .groupBy(*_POINT_COLUMNS)
        .agg(
            F.count("*").alias("events"),
            F.min(distance).alias("nearest_m"),
            F.max("event_day").alias("latest_event"),
        )
    )
