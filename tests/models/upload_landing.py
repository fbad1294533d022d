import base64
import csv
import hashlib
import io
from collections import defaultdict
from itertools import count

from tests.models import map_files
from tests.models.common import (
    compact,
    get_nested,
    identifier,
    last_segment,
    number,
    stem,
    uploads,
    parse_xml_root,
)
from tests.models.uploads import (
    _parse_sessions,
    _parse_table,
    _unzip,
    _get_valid_features,
    archive_unpack,
    dataset_import,
)


def _iter_imported_files(tables, *formats):
    for file, (_, _, file_format, status, *_) in zip(
        uploads(tables, "importer"), dataset_import(tables)
    ):
        if status == "imported" and file_format in formats:
            path = file["file_path"]
            document = file["file_text"]
            if path.lower().endswith((".zip", ".kmz")):
                path, content = _unzip(document)[0]
                document = content.decode()
            yield file["file_id"], file_format, path, document


def _to_csv(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([value or "" for value in row] for row in rows)
    return buffer.getvalue()


def parsed_csv_landing(tables):
    for file_id, _, path, document in _iter_imported_files(tables, "csv", "json"):
        header, rows = _parse_table(path, document)
        content = _to_csv([header, *rows]).encode()
        filename = stem(last_segment(path)) + "_parsed.csv"
        digest = hashlib.md5(content).hexdigest()
        yield file_id, filename, _to_csv([header])[:-2], len(rows), len(content), digest


def _flatten_positions(value):
    if not isinstance(value, list):
        return []
    coords = number(get_nested(value, 0)), number(get_nested(value, 1))
    return (
        [coords]
        if None not in coords
        else [position for item in value for position in _flatten_positions(item)]
    )


def _extract_feature_positions(file_format, document):
    """Return a list of ``(lon, lat)`` positions for each feature in the document."""
    root = parse_xml_root(document)
    if file_format == "geojson":
        return [
            _flatten_positions(get_nested(feature, "geometry", "coordinates"))
            for feature in _get_valid_features(document)
        ]
    if file_format == "cybertracker":
        return [[coords] for *_, coords in _parse_sessions(document)]
    if file_format == "smart":
        positions = [
            columns[-2:] for _, columns, _ in map_files.iter_patrol_observations(root)
        ]
        return [[coords] * (None not in coords) for coords in positions]
    file = {
        "file_id": 0,
        "channel": "",
        "file_path": f"a.{file_format}",
        "file_text": document,
    }
    vertices = defaultdict(list)
    for row in getattr(map_files, f"{file_format}_geometries")(
        {"upload_files": [file]}
    ):
        vertices[row[1]].append(row[-2:] if file_format == "gpx" else row[-3:-1])
    feature_mask = (
        map_files.extract_gpx_features(root)
        if file_format == "gpx"
        else map(map_files.kml_type, root.iter("Placemark"))
    )
    return [
        vertices[feature_no]
        for feature_no, is_included in enumerate(feature_mask, 1)
        if is_included
    ]


def feature_collection_landing(tables):
    for file_id, file_format, path, document in _iter_imported_files(
        tables, "geojson", "gpx", "kml", "smart", "cybertracker"
    ):
        filename = stem(last_segment(path)) + "_parsed.geojson"
        source_features = _get_valid_features(document)
        for index, positions in enumerate(
            _extract_feature_positions(file_format, document)
        ):
            properties = (
                compact(source_features[index]["properties"])
                if file_format == "geojson"
                else None
            )
            yield file_id, index + 1, filename, len(positions), *[
                *positions,
                (None, None),
            ][0], properties


def _decode_file_bytes(file):
    try:
        if file["file_path"].lower().endswith((".zip", ".kmz")):
            return base64.b64decode(file["file_text"], validate=True)
        return file["file_text"].encode()
    except (AttributeError, TypeError, ValueError):
        return None


def bundle_landing(tables):
    folders, landed_paths = {}, set()
    for file in uploads(tables):
        if (channel := file["channel"]) not in ("camera", "acoustic", "layers"):
            continue
        base_name = f"{channel}/{identifier(file['target_name'])}"
        candidates = (
            f"{base_name}_{suffix}" if suffix else base_name for suffix in count()
        )
        available_name = next(
            name for name in candidates if name not in folders.values()
        )
        folder = folders.setdefault(
            (channel, file["upload_id"], file["target_name"]), available_name
        )
        segments = file["file_path"].split("/")
        content = _decode_file_bytes(file)
        path = f"{folder}/{file['file_path']}"
        rejection_flags = {
            "unsafe": bool({"", ".", ".."} & set(segments)),
            "backup": channel == "camera" and "Backups" in segments,
            "missing": content is None,
            "repeated": path in landed_paths,
        }
        if any(rejection_flags.values()):
            yield file["file_id"], folder, max(
                rejection_flags, key=rejection_flags.get
            ), None, None, None
        else:
            landed_paths.add(path)
            yield file["file_id"], folder, "landed", path, len(content), hashlib.md5(
                content
            ).hexdigest()


def map_export_attachments(tables):
    members_by_file = defaultdict(list)
    existing_paths = {row["file_path"] for row in tables["lake_files"]}
    for file_id, member_no, path, status, *size_and_digest in archive_unpack(tables):
        if status == "unpacked":
            members_by_file[file_id].append(
                (member_no, path.split("/"), size_and_digest)
            )
    for file in uploads(tables):
        paths = [path for _, path, _ in members_by_file[file["file_id"]]]
        if not any(
            len(parts) == 1 and parts[0].lower().endswith((".csv", ".gpx", ".kml"))
            for parts in paths
        ):
            continue
        attachment_dirs = [
            parts[0]
            for parts in paths
            if parts[1:] and (parts[0] == "files" or parts[0].endswith("-attachments"))
        ]
        for member_no, path, size_and_digest in members_by_file[file["file_id"]]:
            if attachment_dirs and path[:-1] == attachment_dirs[:1]:
                target_path = f"{identifier(file['target_name'])}/{path[-1]}"
                outcome = (
                    ("exists", None, None)
                    if target_path in existing_paths
                    else ("copied", *size_and_digest)
                )
                existing_paths.add(target_path)
                yield file["file_id"], member_no, target_path, *outcome
