"""Shapefile reader that joins ``.shp`` geometries to ``.dbf`` rows by record number."""

import struct
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import cells
from fieldlake.functions.text import has_extension
from fieldlake.operators.faults import accepted, flag_faults, rejected
from fieldlake.operators.projection import union_all
from fieldlake.operators.row_streams import expand_rows
from fieldlake.sources.dbase import read_dbase
from fieldlake.sources.layer_records import FILE_KEYS, decode_shapes
from fieldlake.storage import stage

_FILE_CODE = 9994
_HEADER_BYTES = 100
_INDEX_ENTRY_BYTES = 8


def _group_rings_into_polygons(rings: list[np.ndarray]) -> list[list]:
    """Start a new polygon at each clockwise ring and add other rings to it as holes."""
    polygons: list[list] = []
    for ring in rings:
        if not polygons or np.dot(np.diff(ring[:, 0]), ring[1:, 1] + ring[:-1, 1]) > 0:
            polygons.append([])
        polygons[-1].append(ring.tolist())
    return polygons


def _read_points(record: bytes, code: int, count: int, start: int) -> np.ndarray:
    xy = np.frombuffer(record, "<f8", 2 * count, start).reshape(-1, 2)
    if not 10 < code < 20:
        return xy
    # Z values are stored after the XY coordinates and the Z range.
    return np.column_stack(
        (xy, np.frombuffer(record, "<f8", count, start + 16 * (count + 1)))
    )


def _geometry(record: bytes) -> dict | None:
    """Convert a shape record to a GeoJSON geometry, dropping measure (M) values."""
    (code,) = struct.unpack_from("<i", record)
    if code == 0:
        return None
    if code in (1, 11, 21):
        return {
            "type": "Point",
            "coordinates": struct.unpack_from(f"<{2 + (code == 11)}d", record, 4),
        }
    if code in (8, 18, 28):
        (count,) = struct.unpack_from("<i", record, 36)
        return {
            "type": "MultiPoint",
            "coordinates": _read_points(record, code, count, 40).tolist(),
        }
    geom_type = {3: "LineString", 5: "Polygon"}[code % 10]
    part_count, count = struct.unpack_from("<2i", record, 36)
    points = _read_points(record, code, count, 44 + 4 * part_count)
    parts = np.split(points, np.frombuffer(record, "<i4", part_count, 44)[1:])
    coordinates = (
        _group_rings_into_polygons(parts)
        if geom_type == "Polygon"
        else [part.tolist() for part in parts]
    )
    if len(coordinates) == 1:
        return {"type": geom_type, "coordinates": coordinates[0]}
    return {"type": f"Multi{geom_type}", "coordinates": coordinates}


def _read_records(content: bytes | None, index_bytes: int | None) -> Iterator[tuple]:
    if index_bytes is None:
        yield None, None, None, "no_index_file"
        return
    try:
        if struct.unpack_from(">i", content or b"") != (_FILE_CODE,):
            raise ValueError("not a shapefile")
        start, record_no = _HEADER_BYTES, 1
        while start < len(content):
            end = start + 8 + 2 * struct.unpack_from(">I", content, start + 4)[0]
            yield record_no, end >= len(content), content[start + 8 : end], None
            start, record_no = end, record_no + 1
        if index_bytes != _HEADER_BYTES + _INDEX_ENTRY_BYTES * (record_no - 1):
            raise ValueError("not the records that the index lists")
    except (struct.error, ValueError):
        yield None, None, None, "malformed"


def read_shapefiles(parts: DataFrame) -> DataFrame:
    """Return features and faults per ``file_id`` and ``member_no`` for ``.shp`` files in ``parts``.

    The component files of a shapefile share a ``layer_path``. Features are numbered by ``row_no``.
    A shapefile must have a ``.shx`` index and a shape for every non-deleted record.
    """

    def get_sidecar(extension: str, column_name: str) -> DataFrame:
        grouped = parts.filter(has_extension("path", extension)).groupBy("layer_path")
        return grouped.agg(F.max_by("content", F.struct(*FILE_KEYS)).alias(column_name))

    shp_df = parts.filter(has_extension("path", "shp"))
    files_df = shp_df.join(get_sidecar("shx", "index"), "layer_path", "left").select(
        *FILE_KEYS, "content", F.length("index").alias("index_bytes")
    )
    input_cols = ["content", "index_bytes"]
    record_schema = "record_no bigint, is_last boolean, shape binary, fault string"
    shapes_df = stage(
        decode_shapes(
            expand_rows(files_df, _read_records, input_cols, record_schema, input_cols),
            _geometry,
        )
    )
    dbf_df = shp_df.join(get_sidecar("dbf", "table"), "layer_path")
    attributes_df = read_dbase(
        dbf_df.join(get_sidecar("cpg", "encoding"), "layer_path", "left").select(
            *FILE_KEYS, "table", F.col("encoding").cast("string")
        )
    )
    counts_match = F.col("is_last").eqNullSafe(F.col("record_no") == F.col("records"))
    joined_df = flag_faults(
        attributes_df.join(accepted(shapes_df), [*FILE_KEYS, "record_no"], "left"),
        malformed=~counts_match,
    )
    geometry_only_df = (
        accepted(shapes_df)
        .join(dbf_df, FILE_KEYS, "left_anti")
        .withColumns(
            {
                "row_no": F.col("record_no"),
                "properties": cells.of(),
                "literals": cells.of(),
            }
        )
    )
    has_null_geometry = F.col("row_no").isNotNull() & F.col("geometry").isNull()
    features_df = flag_faults(
        union_all([joined_df, geometry_only_df]), null_shape=has_null_geometry
    )
    return union_all(
        [
            features_df.select(
                *FILE_KEYS, "row_no", "geometry", "properties", "literals", "fault"
            ),
            rejected(shapes_df).select(*FILE_KEYS, "fault"),
        ]
    )
