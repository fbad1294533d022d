"""Reference parsers for XLSX workbooks, GeoPackages and shapefiles (read via the .shx index)."""

import base64
import io
import re
import sqlite3
import struct
import zipfile
from contextlib import closing
from datetime import datetime, timedelta
from itertools import pairwise
from xml.etree import ElementTree

from numpy import format_float_positional


def _iter_files(tables, *extensions):
    for upload in tables["binary_uploads"]:
        if upload["file_path"].lower().endswith(extensions) and upload["file_base64"]:
            yield upload["file_id"], upload["file_path"], base64.b64decode(
                upload["file_base64"]
            )


def _members(content):
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return {name: archive.read(name) for name in archive.namelist()}


def _read_sheet_values(members):
    def find_elements(part, path):
        content = next(
            (data for name, data in members.items() if name.startswith(f"xl/{part}")),
            "<a/>",
        )
        return ElementTree.fromstring(content).findall(path.replace("/", "/{*}"))

    format_codes = {
        elem.get("numFmtId"): elem.get("formatCode")
        for elem in find_elements("styles", "./numFmts/*")
    }
    format_ids = [
        elem.get("numFmtId") for elem in find_elements("styles", "./cellXfs/xf")
    ]
    is_date = [
        format_id in ("14", "22") or "yy" in format_codes.get(format_id, "")
        for format_id in format_ids
    ]
    uses_1904_epoch = any(
        elem.get("date1904") in ("1", "true")
        for elem in find_elements("workbook", "./*")
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
    shared_strings = [
        "".join(elem.itertext()) for elem in find_elements("sharedStrings", "./si")
    ]
    has_single_sheet = len(find_elements("workbook", "./sheets/sheet")) == 1
    for cell in (
        find_elements("worksheets", "./sheetData/row/c") if has_single_sheet else ()
    ):
        letters, row = re.fullmatch(r"(\D+)(\d+)", cell.get("r")).groups()
        position = int(row), sum(
            (ord(letter) - 64) * 26**i for i, letter in enumerate(letters[::-1])
        )
        raw_value = cell.findtext("{*}v")
        match cell.get("t"):
            case "s":
                yield position, shared_strings[int(raw_value)]
            case "inlineStr":
                yield position, "".join(cell.itertext())
            case "str" | "b" | "e" as cell_type:
                yield position, {
                    "str": raw_value,
                    "b": str(raw_value == "1"),
                    "e": None,
                }[cell_type]
            case _ if raw_value and is_date[int(cell.get("s", 0))]:
                yield position, epoch + timedelta(
                    seconds=round(float(raw_value) * 86400)
                )
            case _ if raw_value:
                yield position, format_float_positional(float(raw_value), trim="-")


def spreadsheet_import(tables):
    for file_id, _, content in _iter_files(tables, ".xlsx"):
        cells, headers = dict(_read_sheet_values(_members(content))), []
        n_rows, n_columns = map(max, zip((0, 0), *cells))
        for column in range(1, n_columns + 1):
            header = str(cells.get((1, column)) or f"Unnamed: {column - 1}")
            field = f"{header}.{headers.count(header)}" if header in headers else header
            headers.append(header)
            values = [cells.get((row, column)) for row in range(2, n_rows + 1)]
            if all(
                isinstance(v, datetime) and str(v.time()) == "00:00:00"
                for v in values
                if v
            ):
                values = [v and v.date() for v in values]
            for row_no, value in enumerate(values, 1):
                yield file_id, row_no, column, field, value and str(value).strip()


def _format_value(value):
    if isinstance(value, list | tuple):
        return f"[{','.join(map(_format_value, value))}]"
    return (
        format_float_positional(value, trim="0")
        if isinstance(value, float)
        else str(value)
    )


def _parse_shape_record(record):
    shape_type = record[0]
    counts = struct.unpack_from("<2i", record.ljust(44), 36)
    if shape_type in (0, 1, 11):
        return shape_type and (
            "Point",
            struct.unpack_from("<2d" if shape_type == 1 else "<3d", record, 4),
        )
    if shape_type == 8:
        return "MultiPoint", list(struct.iter_unpack("<2d", record[40:]))
    points = list(struct.iter_unpack("<2d", record[44 + 4 * counts[0] :]))
    part_offsets = struct.unpack_from(f"<{counts[0]}i", record, 44)
    geometry_type, parts = "LineString", [
        points[a:b] for a, b in pairwise([*part_offsets, None])
    ]
    if shape_type == 5:
        signed_areas = [
            sum(a[0] * b[1] - a[1] * b[0] for a, b in pairwise(ring)) for ring in parts
        ]
        outer_ring_indices = [i for i, area in enumerate(signed_areas) if area < 0]
        geometry_type, parts = "Polygon", [
            parts[a:b] for a, b in pairwise([*outer_ring_indices, None])
        ]
    return (
        (geometry_type, parts[0])
        if len(parts) == 1
        else (f"Multi{geometry_type}", parts)
    )


def _read_shapefile(parts):
    dbf = parts["dbf"]
    encoding = parts.get("cpg", b"ISO-8859-1").decode()
    header_size = int.from_bytes(dbf[8:10], "little")
    fields = list(struct.iter_unpack("<11sc4xBB14x", dbf[32 : header_size - 1]))
    stream = io.BytesIO(dbf[header_size:])
    for offset, length in struct.iter_unpack(">2i", parts["shx"][100:]):
        is_deleted = stream.read(1) == b"*"
        attributes = {}
        for name, field_type, width, decimals in fields:
            value = stream.read(width).decode(encoding).strip(" ")
            if value and field_type == b"D":
                value = datetime.strptime(value, "%Y%m%d").date()
            elif value and field_type != b"C":
                value = float(value) if decimals else int(value)
            attributes[name.rstrip(b"\0").decode(encoding)] = (
                None if value == "" else value
            )
        if not is_deleted:
            yield _parse_shape_record(
                parts["shp"][2 * offset + 8 :][: 2 * length]
            ), attributes


def _parse_wkb(stream):
    byte_order = "><"[stream.read(1)[0]]

    def read(fmt):
        return struct.unpack(byte_order + fmt, stream.read(struct.calcsize(fmt)))

    def read_list(read_item):
        return [read_item() for _ in range(*read("I"))]

    def read_point():
        return read(f"{2 + has_z}d")

    has_z, type_code = divmod(*read("I"), 1000)
    geometry_type = (
        "Multi" * (type_code > 3) + ("Polygon", "Point", "LineString")[type_code % 3]
    )
    read_member = {2: read_point, 3: lambda: read_list(read_point)}.get(
        type_code, lambda: _parse_wkb(stream)[1]
    )
    return geometry_type, read_point() if type_code == 1 else read_list(read_member)


def _read_geopackage(content):
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.deserialize(content)
        geometry_columns = dict(
            conn.execute("SELECT table_name, column_name FROM gpkg_geometry_columns")
        )
        for (layer,) in conn.execute(
            "SELECT table_name FROM gpkg_contents ORDER BY rowid"
        ):
            column_types = dict(
                conn.execute(
                    "SELECT name, type FROM pragma_table_info(?) WHERE NOT pk", [layer]
                )
            )
            select_list = ", ".join(f'"{name}"' for name in column_types)
            for row in conn.execute(
                f'SELECT {select_list} FROM "{layer}" ORDER BY rowid'
            ):
                attributes = {
                    name: (
                        {0: "false", 1: "true"}.get(value)
                        if column_type == "BOOLEAN"
                        else value
                    )
                    for (name, column_type), value in zip(column_types.items(), row)
                }
                if blob := attributes.pop(geometry_columns.get(layer), None):
                    geometry = _parse_wkb(io.BytesIO(blob[40 if blob[3] & 2 else 8 :]))
                    yield geometry, attributes | {"__geopackage_layer": layer}


def _read_features(path, content):
    members = _members(content) if path.lower().endswith(".zip") else {path: content}
    first_by_extension = {
        name.lower().rpartition(".")[2]: name for name in reversed(members)
    }
    parts = {
        name[-3:].lower(): data
        for name, data in members.items()
        if name[:-3] == first_by_extension.get("shp", "")[:-3]
    }
    if "shx" in parts:
        features = list(_read_shapefile(parts))
        return features if all(geometry for geometry, _ in features) else []
    try:
        return (
            list(_read_geopackage(members[first_by_extension["gpkg"]]))
            if "gpkg" in first_by_extension
            else []
        )
    except sqlite3.DatabaseError:
        return []


def binary_layer_import(tables):
    for file_id, path, content in _iter_files(tables, ".zip", ".gpkg"):
        for feature_no, ((geometry_type, coordinates), attributes) in enumerate(
            _read_features(path, content), 1
        ):
            for field, value in (
                {"g__type": geometry_type, "g__coordinates": coordinates} | attributes
            ).items():
                if value is not None:
                    yield file_id, feature_no, field, _format_value(value)
