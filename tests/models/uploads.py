import base64
import hashlib
import io
import re
import zipfile
from collections import Counter, defaultdict

from tests.models.common import (
    BOM,
    MALFORMED,
    get_array,
    both,
    compact,
    parse_csv_table,
    decimal,
    get_nested,
    filled,
    extract_geometry_fields,
    parse_json,
    members,
    number,
    stem,
    text,
    uploads,
    parse_xml_root,
)
from tests.models.map_files import (
    extract_gpx_features,
    kml_type,
    iter_patrol_observations,
)


def _detect_format(path, document):
    extension = path.lower().rpartition(".")[2] if "." in path else ""
    if extension == "json":
        root = parse_json(document)
        first_item = members(root, 0)
        has_session_structure = isinstance(
            first_item.get("records"), list
        ) and isinstance(first_item.get("db"), dict)
        if (
            has_session_structure
            and {"sessionId", "schemaHash", "deviceId"} <= first_item.keys()
        ):
            return "cybertracker"
        return "geojson" if get_nested(root, "type") == "FeatureCollection" else "json"
    if extension == "xml":
        root = parse_xml_root(document)
        elements = [] if root is None else root.iter()
        return (
            "smart"
            if any(element.get("namespace").endswith("/patrol") for element in elements)
            else "xml"
        )
    return extension if extension in ("csv", "geojson", "gpx", "kml") else "unsupported"


def upload_format_detect(tables):
    output_formats = {"csv": "csv", "json": "csv", "xml": None, "unsupported": None}
    for file in uploads(tables):
        file_format = _detect_format(file["file_path"], file["file_text"])
        yield file["file_id"], file_format, output_formats.get(file_format, "geojson")


def _sniff_delimiter(document):
    return max(",;\t", key=document.partition("\n")[0].count)


def _parse_table(path, document):
    """Return the header and rows of a CSV or JSON upload, or two empty lists if it is invalid."""
    file_format = _detect_format(path, document)
    if (
        file_format == "csv"
        and (document or "").removeprefix(BOM).partition("\n")[0].strip()
    ):
        return parse_csv_table(document, _sniff_delimiter(document))
    records = get_array(parse_json(document))
    if file_format == "json" and all(
        isinstance(record, dict) and record for record in records
    ):
        header = sorted({key for record in records for key in record})
        rows = [[text(record.get(key, "")) for key in header] for record in records]
        return header, [[value and value.strip() for value in row] for row in rows]
    return [], []


def _rows(tables, *extensions):
    for file in uploads(tables, "importer", *extensions):
        header, rows = _parse_table(file["file_path"], file["file_text"])
        for row_no, row in enumerate(rows, 1):
            yield file, row_no, header, row


def csv_sniffed_scan(tables):
    for file, row_no, header, row in _rows(tables, ".csv"):
        for column_no, cell in enumerate(zip(header, row), 1):
            yield file["file_id"], row_no, column_no, _sniff_delimiter(
                file["file_text"]
            ), *cell


def json_records_scan(tables):
    for file, row_no, header, row in _rows(tables, ".json"):
        for column_no, cell in enumerate(zip(header, row), 1):
            yield file["file_id"], row_no, column_no, *cell


def tabular_points(tables):
    for file, row_no, header, row in _rows(tables, ".csv", ".json"):
        coord_columns = file["lon_column"], file["lat_column"]
        if set(coord_columns) <= set(header):
            lon, lat = both(
                *(decimal(row[header.index(name)]) for name in coord_columns)
            )
            geometry_type = None if lon is None else "Point"
            yield file["file_id"], str(row_no), geometry_type, lon, lat, len(
                row
            ) - row.count(None)


def form_export_import(tables):
    for file, row_no, header, values in _rows(tables, ".csv"):
        row, source, coords = (
            dict(zip(header, values)),
            file["data_source"],
            (None, None),
        )
        row_id = row.get("_id")
        if (
            source == "KoboToolbox"
            and len(lat_lon := get_array(parse_json(row.get("_geolocation")))) == 2
        ):
            coords = both(number(lat_lon[1]), number(lat_lon[0]))
        if source == "ODK":
            coords = both(
                *(
                    decimal(row.get(f"location-{axis}"))
                    for axis in ("Longitude", "Latitude")
                )
            )
            row_id = row.get("KEY", row_id)
        dataset_name = file["target_name"] if source in ("KoboToolbox", "ODK") else None
        yield file["file_id"], row_no, row_id or str(
            row_no
        ), source, dataset_name, *coords


def _validate_collection(root):
    if root is MALFORMED:
        return "malformed", None
    if get_nested(root, "type") != "FeatureCollection":
        return "not_collection", None
    for index, feature in enumerate(get_array(root, "features")):
        if not isinstance(feature, dict):
            return "not_object", index
        geometry = feature.get("geometry")
        error_flags = {
            "not_feature": feature.get("type") != "Feature",
            "no_geometry": "geometry" not in feature,
            "bad_coordinates": geometry is not None
            and not isinstance(get_nested(geometry, "coordinates"), list),
            "no_properties": feature.get("properties") is None,
        }
        if any(error_flags.values()):
            return max(error_flags, key=error_flags.get), index
    return "ok" if get_array(root, "features") else "no_features", None


def _get_valid_features(document):
    root = parse_json(document)
    return root["features"] if _validate_collection(root)[0] == "ok" else []


def geojson_validation(tables):
    for file in uploads(tables, None, ".geojson"):
        geometries = [
            feature["geometry"] for feature in _get_valid_features(file["file_text"])
        ]
        counts = (
            (len(geometries), geometries.count(None)) if geometries else (None, None)
        )
        yield file["file_id"], *_validate_collection(
            parse_json(file["file_text"])
        ), *counts


def csv_load(tables):
    rows_by_key = defaultdict(dict)
    for file in uploads(tables, "csv"):
        header, rows = parse_csv_table(file["file_text"])
        for row_no, values in enumerate(rows, 1):
            row = {name: value or None for name, value in zip(header, values)}
            row_id = (
                row.pop(file["id_column"])
                if row.get(file["id_column"])
                else str(row_no)
            )
            row["_id"] = row.get("_id") or row_id
            rows_by_key[file["target_name"], row["_id"]].update(row)
    return filled(rows_by_key)


def geojson_load(tables):
    rows_by_key = defaultdict(dict)
    for file in uploads(tables, "geojson", ".geojson"):
        for feature_no, feature in enumerate(_get_valid_features(file["file_text"]), 1):
            properties = members(feature, "properties")
            candidate_ids = (
                properties.get("_id"),
                feature.get("id"),
                f"{file['file_id']}:{feature_no}",
            )
            row_id = next(
                text(candidate) for candidate in candidate_ids if candidate is not None
            )
            rows_by_key[file["target_name"], row_id].update(
                extract_geometry_fields(feature) | properties, _id=row_id
            )
    return filled(rows_by_key)


def layered_dataset_union(tables):
    feature_counts = Counter()
    for file in uploads(tables, "layers", ".geojson"):
        for feature in get_array(parse_json(file["file_text"]), "features"):
            if get_nested(feature, "geometry") is not None:
                feature_counts[file["upload_id"]] += 1
                entries = [
                    *extract_geometry_fields(feature).items(),
                    *members(feature, "properties").items(),
                ]
                fields = {
                    field: text(value) for field, value in entries if value is not None
                }
                for cell in (
                    fields | {"__geopackage_layer": stem(file["file_path"])}
                ).items():
                    yield file["upload_id"], feature_counts[file["upload_id"]], *cell


def _unzip(encoded):
    try:
        archive = zipfile.ZipFile(io.BytesIO(base64.b64decode(encoded, validate=True)))
        return [
            (info.filename, archive.read(info))
            for info in archive.infolist()
            if not info.is_dir()
        ]
    except (TypeError, ValueError, zipfile.BadZipFile):
        return None


def archive_unpack(tables):
    for file in uploads(tables, None, ".zip", ".kmz"):
        archive_members = _unzip(file["file_text"])
        if archive_members is None:
            yield file["file_id"], 0, None, "corrupt", None, None
        for member_no, (path, content) in enumerate(archive_members or [], 1):
            status = (
                "unsafe"
                if path.startswith("/") or ".." in path.split("/")
                else "unpacked"
            )
            yield (
                file["file_id"],
                member_no,
                path,
                status,
                len(content),
                hashlib.md5(content).hexdigest(),
            )


def _parse_session_field(key, value):
    def unwrap_filename(item):
        return (
            item["filename"] if isinstance(item, dict) and "filename" in item else item
        )

    def is_uuid(item):
        masked = re.sub("[0-9a-fA-F]", "x", item) if isinstance(item, str) else None
        return masked in ("x" * 32, "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx")

    name = key[key.find("/") + 1 :].removeprefix("repeat_")
    name = name[3:] if name[:4] == "cto_" else re.sub("^s[0-9]+_", "", name)
    if not isinstance(value, list):
        return name, unwrap_filename(value)
    return (
        name,
        (
            None
            if value and "/" not in key and all(map(is_uuid, value))
            else [*map(unwrap_filename, value)]
        ),
    )


def _parse_sessions(document):
    for session in get_array(parse_json(document)):
        records = get_array(session, "records")
        fields = [
            _parse_session_field(*item)
            for row in records
            for item in members(row, "fieldValues").items()
        ]
        locations = [
            value for name, value in fields if name in ("location", "_location")
        ]
        positions = [
            (decimal(get_nested(location, "x")), decimal(get_nested(location, "y")))
            for location in locations
        ]
        positions = [coords for coords in positions if None not in coords]
        if (
            row_id := text(get_nested(session, "db", "uid"))
            or text(get_nested(session, "uid"))
        ) and positions:
            yield row_id, {
                name: value for name, value in fields if value is not None
            }, positions[-1]


def session_backup_load(tables):
    rows_by_key, coords_by_key = defaultdict(dict), {}
    for file in uploads(tables, "sessions"):
        for row_id, fields, coords in _parse_sessions(file["file_text"]):
            rows_by_key[file["target_name"], row_id].update(
                fields, data_source="CyberTracker"
            )
            coords_by_key[file["target_name"], row_id] = coords
    for key, fields in rows_by_key.items():
        yield from (
            (*key, name, text(value), *coords_by_key[key])
            for name, value in fields.items()
        )


def _count_records(path, document, chosen):
    file_format = _detect_format(path, document)
    root = parse_xml_root(document)
    if file_format in ("csv", "json"):
        header, rows = _parse_table(path, document)
        return len(rows) if None in chosen or set(chosen) <= set(header) else 0
    if file_format == "geojson":
        return len(_get_valid_features(document))
    if file_format == "cybertracker":
        return len([*_parse_sessions(document)])
    if root is None or file_format in ("xml", "unsupported"):
        return 0
    if file_format == "kml":
        return sum(bool(kml_type(placemark)) for placemark in root.iter("Placemark"))
    return len(
        extract_gpx_features(root)
        if file_format == "gpx"
        else [*iter_patrol_observations(root)]
    )


def dataset_import(tables):
    for file in uploads(tables, "importer"):
        path = file["file_path"]
        document = file["file_text"]
        if path.lower().endswith((".zip", ".kmz")) and (
            archive_members := _unzip(document)
        ):
            path = archive_members[0][0]
            document = archive_members[0][1].decode()
        coord_columns = file["lon_column"], file["lat_column"]
        file_format = _detect_format(path, document)
        record_count = _count_records(path, document, coord_columns)
        output_format = (
            "csv"
            if file_format in ("csv", "json") and None in coord_columns
            else "geojson"
        )
        rejection_status = (
            "unsupported" if file_format in ("xml", "unsupported") else "refused"
        )
        outcome = (
            ("imported", record_count, output_format)
            if record_count
            else (rejection_status, 0, None)
        )
        yield file["file_id"], file["target_name"], file_format, *outcome


def tileset_source_export(tables):
    files_by_tileset = defaultdict(list)
    for file in uploads(tables, "tileset"):
        root = parse_json(file["file_text"])
        if (
            re.fullmatch("[a-z0-9-]{1,32}", file["target_name"])
            and root is not MALFORMED
        ):
            is_feature_collection = get_nested(root, "type") == "FeatureCollection"
            features = get_array(root, "features") if is_feature_collection else [root]
            files_by_tileset[file["target_name"]].append((file["file_id"], features))
    for tileset_name, files in files_by_tileset.items():
        for file_id, features in files:
            action = "create" if file_id == files[0][0] else "update"
            for line_no, feature in enumerate(features, 1):
                yield (
                    file_id,
                    line_no,
                    f"maps.{tileset_name}",
                    action,
                    file_id == files[-1][0],
                    compact(feature),
                )
