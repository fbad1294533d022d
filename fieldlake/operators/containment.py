"""Point-in-polygon join, implemented as two equi-joins and an exact ray casting test.

Polygons range in size from a forest clearing to a country, so each is indexed at a grid level that
suits its size, and each point probes its cell at every level in use. The first join carries only
bounding boxes. The second joins a point inside a bounding box to just the polygon's edges in its
latitude band, so the test costs about the same for five vertices as for a hundred thousand.
Coordinates are treated as planar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.expressions import apply_sql, let
from fieldlake.operators.latest import hash_prefixed_keys
from fieldlake.operators.projection import compute_once
from fieldlake.storage import stage

# A cell at level n is 4^n wide. This range covers every double that is a plausible map coordinate.
_FINEST_LEVEL, _COARSEST_LEVEL = -10, 511

# Orient edges south to north so adjacent polygons get consistent results along a shared edge.
_EDGES_SQL = """rings -> flatten(transform(rings, (corners, ring) -> zip_with(
    slice(corners, 1, size(corners) - 1),
    slice(corners, 2, size(corners) - 1),
    (a, b) -> if(a.lat <= b.lat,
        named_struct('ring', ring, 'x1', a.lon, 'y1', a.lat, 'x2', b.lon, 'y2', b.lat),
        named_struct('ring', ring, 'x1', b.lon, 'y1', b.lat, 'x2', a.lon, 'y2', a.lat)))))"""


def _grid_cell_index(coordinate: str) -> Column:
    return F.floor(F.col(coordinate) / F.pow(F.lit(4.0), "level"))


def _band(lat: str) -> Column:
    """Return the band index of a latitude within the polygon's bounding box."""
    fraction = F.nanvl(
        F.try_divide(F.col(lat) - F.col("south"), F.col("north") - F.col("south")),
        F.lit(0.0),
    )
    return F.floor(F.coalesce(fraction, F.lit(0.0)) * F.col("bands"))


def _index_polygons(areas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each polygon with an id, its ``edges``, bounding box, grid ``level`` and ``bands``."""
    polygons_df = areas.select(
        *keys, F.explode_outer("polygons").alias("rings")
    ).filter("size(rings) > 0")
    vertices = F.flatten("rings")
    geometry_df = compute_once(
        polygons_df,
        edges=apply_sql("rings", _EDGES_SQL),
        west=F.array_min(vertices["lon"]),
        east=F.array_max(vertices["lon"]),
        south=F.array_min(vertices["lat"]),
        north=F.array_max(vertices["lat"]),
    )
    height = F.col("north") - F.col("south")
    # At this level a polygon spans at most three cells along each axis.
    level = F.ceil(F.log(4.0, F.greatest(F.col("east") - F.col("west"), height) / 2))
    # Choose the band count so an edge spans two bands on average, however jagged the boundary is.
    total_dy = F.aggregate(
        "edges", F.lit(0.0), lambda acc, edge: acc + edge["y2"] - edge["y1"]
    )
    num_bands = F.floor(
        F.size("edges") * F.least(F.try_divide(height, total_dy), F.lit(1.0))
    )
    return geometry_df.drop("rings").withColumns(
        {
            "polygon": F.monotonically_increasing_id(),
            "level": F.least(
                F.greatest(level, F.lit(_FINEST_LEVEL)), F.lit(_COARSEST_LEVEL)
            ),
            "bands": num_bands,
        }
    )


def _contains_point(edges: str, lon: Column, lat: Column) -> Column:
    """Return true if the point is on any ring, or inside the exterior ring and outside all holes.

    Each ring is tested with the even-odd rule.
    """

    def cross_product(edge: Column) -> Column:
        dx = edge["x2"] - edge["x1"]
        dy = edge["y2"] - edge["y1"]
        return dx * (lat - edge["y1"]) - dy * (lon - edge["x1"])

    def is_on_edge(edge: Column) -> Column:
        in_lon_range = lon.between(
            F.least(edge["x1"], edge["x2"]), F.greatest(edge["x1"], edge["x2"])
        )
        return (
            lat.between(edge["y1"], edge["y2"])
            & in_lon_range
            & (cross_product(edge) == 0)
        )

    def crosses_eastward_ray(edge: Column) -> Column:
        return (edge["y1"] <= lat) & (lat < edge["y2"]) & (cross_product(edge) > 0)

    def is_inside_exterior_only(rings: Column) -> Column:
        """Check that the sorted indices of the crossed rings are a 0 followed only by pairs."""
        is_paired = F.transform(
            rings, lambda ring, i: (i % 2 == 0) | ring.eqNullSafe(F.get(rings, i + 1))
        )
        return F.get(rings, 0).eqNullSafe(0) & ~F.array_contains(is_paired, False)

    crossed_rings = F.sort_array(F.filter(edges, crosses_eastward_ray)["ring"])
    return let(crossed_rings, is_inside_exterior_only) | F.exists(edges, is_on_edge)


def join_points_to_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each point to the areas that contain it, returning the non-geometry columns of both.

    Points must have a finite ``lon`` and ``lat``. Areas have ``polygons`` in the format returned
    by ``geo.polygons``, and contain a point if any of their polygons does. The remaining columns
    identify a point or an area. Those present on both sides are used as additional join keys.
    """
    point_keys = points.drop("lon", "lat").columns
    area_keys = areas.drop("polygons").columns
    join_keys = [name for name in area_keys if name in point_keys]
    polygons_df = stage(_index_polygons(areas, area_keys))
    levels = sorted(polygons_df.agg(F.collect_set("level")).first()[0])

    grid_index_df = (
        polygons_df.drop("edges")
        .withColumn(
            "cell_x",
            F.explode(F.sequence(_grid_cell_index("west"), _grid_cell_index("east"))),
        )
        .withColumn(
            "cell_y",
            F.explode(F.sequence(_grid_cell_index("south"), _grid_cell_index("north"))),
        )
    )
    # Stage this side so Spark can split the skewed partition when many points fall in one band.
    band_edges_df = stage(
        polygons_df.select(
            "polygon", "south", "north", "bands", F.explode("edges").alias("edge")
        )
        .withColumn("band", F.explode(F.sequence(_band("edge.y1"), _band("edge.y2"))))
        .groupBy(*hash_prefixed_keys(["polygon", "band"]))
        .agg(F.collect_list("edge").alias("edges"))
        .select("polygon", "band", "edges")
    )
    return (
        points.withColumn("level", F.explode(F.lit(levels).cast("array<bigint>")))
        .withColumns(
            {"cell_x": _grid_cell_index("lon"), "cell_y": _grid_cell_index("lat")}
        )
        .join(grid_index_df, [*join_keys, "level", "cell_x", "cell_y"])
        .filter("lon BETWEEN west AND east AND lat BETWEEN south AND north")
        .withColumn("band", _band("lat"))
        .join(band_edges_df, ["polygon", "band"])
        .filter(_contains_point("edges", F.col("lon"), F.col("lat")))
        .select(*dict.fromkeys(point_keys + area_keys))
        .distinct()
    )
