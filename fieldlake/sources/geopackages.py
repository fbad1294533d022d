"""Read features from GeoPackages: SQLite files with geometries in well-known binary (WKB)."""

import io
import json
import sqlite3
import struct
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import cells, geo, json_nodes
from fieldlake.operators.faults import accepted, flag_faults, rejected
from fieldlake.operators.ordered import with_offset
from fieldlake.operators.projection import compute_once, union_all
from fieldlake.operators.row_streams import expand_rows
from fieldlake.sources.layer_records import FILE_KEYS, RANGE_BITS, decode_shapes
from fieldlake.sources.sqlite_files import open_sqlite, table_rows
from fieldlake.storage import stage

LAYER_COLUMN = "__geopackage_layer"

# WKB geometry types, ordered by type code starting at 1.
_GEOMETRY_TYPES = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
    "GeometryCollection",
)
_ENVELOPE_BYTES = (0, 32, 48, 48, 64)
_EMPTY_FLAG = 0b10000


def _parse_wkb(stream: io.BytesIO) -> dict:
    byte_order = "<" if stream.read(1) == b"\x01" else ">"

    def unpack(fmt: str) -> tuple:
        return struct.unpack(byte_order + fmt, stream.read(struct.calcsize(fmt)))

    dimension_code, type_code = divmod(*unpack("I"), 1000)
    geometry_type = _GEOMETRY_TYPES[type_code - 1]
    has_z = dimension_code in (1, 3)
    has_m = dimension_code in (2, 3)

    def read_coordinates(depth: int) -> tuple | list:
        if depth == 0:
            return unpack(f"{2 + has_z + has_m}d")[: 2 + has_z]
        return [read_coordinates(depth - 1) for _ in range(*unpack("I"))]

    if type_code <= 3:
        return {"type": geometry_type, "coordinates": read_coordinates(type_code - 1)}
    members = [_parse_wkb(stream) for _ in range(*unpack("I"))]
    if geometry_type == "GeometryCollection":
        return {"type": geometry_type, "geometries": members}
    return {
        "type": geometry_type,
        "coordinates": [member["coordinates"] for member in members],
    }


def _geometry(blob: bytes) -> dict | None:
    if blob[3] & _EMPTY_FLAG:
        return None
    return _parse_wkb(io.BytesIO(blob[8 + _ENVELOPE_BYTES[blob[3] >> 1 & 0b111] :]))


def _rows(package: bytes) -> Iterator[tuple[bytes, dict, list[str]]]:
    """Yield the geometry, attributes and boolean columns of each row with a geometry, by layer."""
    with open_sqlite(package) as connection:
        layers = connection.execute("""SELECT table_name, column_name
               FROM gpkg_contents JOIN gpkg_geometry_columns USING (table_name)
               WHERE data_type = 'features'
                   AND table_name IN (SELECT name FROM sqlite_master WHERE type = 'table')
               ORDER BY gpkg_contents.rowid""")
        for layer, geometry_column in layers.fetchall():
            columns = connection.execute(
                """SELECT name, type FROM pragma_table_info(?)
                   WHERE NOT pk AND name != ? COLLATE NOCASE""",
                [layer, geometry_column],
            ).fetchall()
            boolean_columns = [
                name for name, sql_type in columns if sql_type.upper() == "BOOLEAN"
            ]
            for row in table_rows(connection, layer):
                if isinstance(blob := row[geometry_column], bytes):
                    attributes = {name: row[name] for name, _ in columns}
                    yield blob, attributes | {LAYER_COLUMN: layer}, boolean_columns
                elif blob is not None:
                    raise ValueError("not a geometry")


def _read_records(package: bytes | None) -> Iterator[tuple]:
    try:
        for record_no, (blob, attributes, boolean_columns) in enumerate(
            _rows(package or b""), 1
        ):
            yield record_no, blob, json.dumps(
                attributes, default=bytes.hex
            ), boolean_columns, None
    except (sqlite3.Error, LookupError, TypeError, ValueError):
        yield None, None, None, None, "malformed"


def _restore_boolean(name: Column, node: Column) -> Column:
    """Convert 0 and 1 to booleans where declared, and exponent notation to plain decimals.

    SQLite stores booleans as integers, so only the declared column type distinguishes them.
    """
    is_boolean = node.isin("0", "1") & F.array_contains("booleans", name)
    has_exponent = node.rlike(r"\A[-.\d]++e")
    return (
        F.when(is_boolean, (node == "1").cast("string"))
        .when(has_exponent, geo.plain_decimal(node.try_cast("double")))
        .otherwise(node)
    )


def read_geopackages(packages: DataFrame) -> DataFrame:
    """Parse each ``content`` into features and faults, keyed by ``file_id`` and ``member_no``.

    Features are numbered by ``row_no``, with layers in ``gpkg_contents`` order. Rows with a null or
    empty geometry are dropped before numbering.
    """
    files = packages.select(*FILE_KEYS, "content")
    schema = "record_no bigint, shape binary, stored string, booleans array<string>, fault string"
    records = expand_rows(
        files, _read_records, ["content"], schema, dropped=["content"]
    )
    parsed = compute_once(
        decode_shapes(records, _geometry),
        nodes=F.transform_values(
            json_nodes.members(json_nodes.parse("stored")), _restore_boolean
        ),
    )
    has_geometry = F.col("geometry").isNotNull()
    # The attributes fail to parse if any value is infinite, which JSON cannot represent.
    decoded = stage(
        flag_faults(parsed, malformed=has_geometry & F.col("nodes").isNull())
        .withColumn(
            "properties", cells.drop_null_values(json_nodes.nodes_to_cells("nodes"))
        )
        .withColumn("literals", json_nodes.literals("nodes"))
        .drop("stored", "booleans", "nodes")
    )
    valid_records = accepted(decoded).filter(has_geometry).withColumn("rows", F.lit(1))
    features = with_offset(
        valid_records, FILE_KEYS, "record_no", "rows", RANGE_BITS
    ).select(
        *FILE_KEYS,
        (F.col("offset") + 1).alias("row_no"),
        "geometry",
        "properties",
        "literals",
    )
    return union_all([features, rejected(decoded).select(*FILE_KEYS, "fault")])
