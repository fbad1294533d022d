"""Column expressions for coordinates, geometries and GeoJSON.

A geometry is a ``struct<type, coordinates, geometries>``. The last two fields are JSON strings,
since their nesting depth depends on the type. Only geometry collections have ``geometries``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions import cells, json_nodes
from fieldlake.functions.expressions import ColumnOrName, as_column, let
from fieldlake.functions.text import to_double

TYPE_COLUMN = "g__type"
COORDINATES_COLUMN = "g__coordinates"
GEOMETRIES_COLUMN = "g__geometries"

MEAN_EARTH_RADIUS_M = 6371000.0
WEB_MERCATOR_RADIUS_M = 6378137.0


def plain_decimal(number: ColumnOrName) -> Column:
    """Format a double in its shortest form, with at least one decimal place and no exponent."""
    text = as_column(number).cast("string")
    sign = F.regexp_extract(text, "^-?", 0)
    digits = F.regexp_replace(text, r"0?E.*|[-.]", "")
    point_pos = F.substring_index(text, "E", -1).try_cast("int") + 1
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits)
    padded = F.rpad(digits, F.greatest(F.length(digits), point_pos + 1), "0")
    large = F.concat(
        sign, F.left(padded, point_pos), F.lit("."), F.substr(padded, point_pos + 1)
    )
    return (
        F.when(~text.contains("E"), text).when(point_pos <= 0, small).otherwise(large)
    )


def place(lon: Column, lat: Column) -> Column:
    """Build a ``struct<lon, lat>``, or null if either coordinate is null."""
    pair = F.struct(lon.alias("lon"), lat.alias("lat"))
    return let(pair, lambda p: F.when(p["lon"].isNotNull() & p["lat"].isNotNull(), p))


def json_array(items: ColumnOrName) -> Column:
    """Join an array of JSON strings into a JSON array, skipping nulls."""
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))


def position(*coordinates: ColumnOrName) -> Column:
    """Build a GeoJSON position, ``[lon,lat]`` or ``[lon,lat,altitude]``; omit a null altitude."""
    return json_array(F.transform(F.array(*coordinates), plain_decimal))


def geometry(
    geom_type: Column, coordinates: Column, geometries: Column | None = None
) -> Column:
    geometries = F.lit(None).cast("string") if geometries is None else geometries
    return F.struct(
        geom_type.alias("type"),
        coordinates.alias("coordinates"),
        geometries.alias("geometries"),
    )


def point(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Build a Point geometry, or null unless both coordinates are finite."""
    is_finite = F.abs(lon) + F.abs(lat) < math.inf
    return F.when(is_finite, geometry(F.lit("Point"), position(lon, lat)))


def geometry_from_lines(
    geom_type: Column, lines: Column, axes: Sequence[str] = ("lon", "lat")
) -> Column:
    """Build a point, line, or multi-line or ring geometry from arrays of vertex structs.

    Null vertices and any resulting empty lines are dropped. Returns null if nothing remains.
    """

    def to_positions(line: Column) -> Column:
        return F.transform(
            F.array_compact(line), lambda v: position(*(v[axis] for axis in axes))
        )

    def to_geometry(parts: Column) -> Column:
        coordinates = (
            F.when(geom_type == "Point", parts[0][0])
            .when(geom_type == "LineString", json_array(parts[0]))
            .otherwise(json_array(F.transform(parts, json_array)))
        )
        return F.when(F.size(parts) > 0, geometry(geom_type, coordinates))

    return let(
        F.filter(F.transform(lines, to_positions), lambda x: F.size(x) > 0), to_geometry
    )


def geometry_from_node(node: ColumnOrName, *path: str) -> Column:
    """Parse the GeoJSON object at ``path`` into a geometry, preserving number formatting."""
    return let(
        json_nodes.cells(node, *path),
        lambda obj: F.when(
            obj.isNotNull(),
            geometry(obj["type"], obj["coordinates"], obj["geometries"]),
        ),
    )


def geometry_to_cells(shape: ColumnOrName) -> Column:
    """Flatten a geometry into warehouse cells. A null geometry has null type and coordinates."""

    def flatten(geom: Column) -> Column:
        base = cells.of(
            **{TYPE_COLUMN: geom["type"], COORDINATES_COLUMN: geom["coordinates"]}
        )
        with_geometries = F.map_concat(
            base, cells.of(**{GEOMETRIES_COLUMN: geom["geometries"]})
        )
        return F.when(geom["geometries"].isNull(), base).otherwise(with_geometries)

    return let(shape, flatten)


def feature_to_cells(shape: ColumnOrName, properties: ColumnOrName) -> Column:
    """Flatten a feature into warehouse cells. Properties override geometry keys on conflict."""
    return cells.merge_cells(geometry_to_cells(shape), properties)


def geometry_json(shape: ColumnOrName) -> Column:
    """Serialize a geometry as GeoJSON; null if it has neither coordinates nor child geometries."""

    def serialize(geom: Column) -> Column:
        body = F.coalesce(
            F.concat(F.lit(',"coordinates":'), geom["coordinates"]),
            F.concat(F.lit(',"geometries":'), geom["geometries"]),
        )
        return F.concat(
            F.lit('{"type":'), json_nodes.quote(geom["type"]), body, F.lit("}")
        )

    return let(shape, serialize)


def properties_json(properties: ColumnOrName, literals: ColumnOrName) -> Column:
    """Serialize cells as a JSON object, quoting all values except those matching ``literals``."""

    def format_member(key: Column, value: Column, literal: Column) -> Column:
        value_json = F.when(value == literal, value).otherwise(json_nodes.quote(value))
        return F.concat(json_nodes.quote(key), F.lit(":"), value_json)

    def serialize(obj: Column) -> Column:
        members = F.slice(
            F.map_values(F.map_zip_with(obj, literals, format_member)), 1, F.size(obj)
        )
        object_json = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
        return F.when(F.size(literals) > 0, object_json).otherwise(F.to_json(obj))

    return let(properties, serialize)


def feature_to_json(id_json: Column, shape_json: Column, properties: Column) -> Column:
    """Build a single-line GeoJSON feature from its JSON-encoded id, geometry and properties."""
    return F.concat(
        F.lit('{"type":"Feature","id":'),
        id_json,
        F.lit(',"geometry":'),
        F.coalesce(shape_json, F.lit("null")),
        F.lit(',"properties":'),
        F.coalesce(properties, F.lit("{}")),
        F.lit("}"),
    )


def extract_vertices(shape: ColumnOrName) -> Column:
    """Extract a ``struct<lon, lat>`` for each position that starts with two finite numbers."""

    def parse_vertex(pair: Column) -> Column:
        return place(
            *(to_double(F.substring_index(pair, ",", count)) for count in (1, -1))
        )

    text = let(shape, lambda geom: F.coalesce(geom["coordinates"], geom["geometries"]))
    pairs = F.regexp_extract_all(
        text, F.lit(r'"(?:[^"\\]++|\\.)*+"|\[([-+.\deE]++,[-+.\deE]++)')
    )
    return F.array_compact(F.transform(pairs, parse_vertex))


def polygons(geom_type: Column, node: ColumnOrName) -> Column:
    """Parse Polygon or MultiPolygon coordinates into polygons of rings of ``struct<lon, lat>``.

    Returns null unless the nesting matches the geometry type and every ring is closed and has at
    least four positions, each starting with two finite numbers.
    """

    def parse_vertex(coordinates: Column) -> Column:
        return place(*(json_nodes.number(F.get(coordinates, axis)) for axis in (0, 1)))

    def is_ring(vertices: Column) -> Column:
        is_closed = F.get(vertices, 0) == F.try_element_at(vertices, F.lit(-1))
        return (
            (F.size(vertices) >= 4)
            & is_closed
            & F.forall(vertices, lambda v: v.isNotNull())
        )

    node = as_column(node)
    as_multi = F.when(geom_type == "Polygon", F.concat(F.lit("["), node, F.lit("]")))
    nested = json_nodes.nested_elements(
        as_multi.when(geom_type == "MultiPolygon", node), depth=4
    )
    parsed = F.transform(
        F.when(json_nodes.is_array(node), nested),
        lambda rings: F.transform(rings, lambda ring: F.transform(ring, parse_vertex)),
    )
    return let(
        parsed, lambda x: F.when(F.forall(x, lambda rings: F.forall(rings, is_ring)), x)
    )


def mercator_to_lon(x: Column) -> Column:
    """Convert spherical Web Mercator (EPSG:3857) metres to degrees of longitude."""
    return F.degrees(x / WEB_MERCATOR_RADIUS_M)


def mercator_to_lat(y: Column) -> Column:
    """Convert spherical Web Mercator (EPSG:3857) metres to degrees of latitude."""
    return F.degrees(F.atan(F.sinh(y / WEB_MERCATOR_RADIUS_M)))


def is_valid_lon_lat(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    return as_column(lon).between(-180, 180) & as_column(lat).between(-90, 90)


def haversine_distance_m(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Compute the haversine distance between two points in metres."""
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * MEAN_EARTH_RADIUS_M)
