import base64
import math
import re
import uuid
from collections import defaultdict

import numpy as np

from tests.models.common import (
    get_array,
    decimal,
    get_nested,
    extract_geometry_fields,
    integer,
    parse_json,
    members,
    parse_iso_date,
    text,
)

_FIRST_MONTH = (2023, 12)
_COLUMNS = """
    alert_type area_alert_ha basin_id confidence count date_end_t0 date_end_t1 date_start_t0
    date_start_t1 day_detec grid label length_alert_km month_detec sat_detect_prefix sat_viz_prefix
    satellite territory_id territory_name year_detec""".split()


def _to_float32(value):
    parsed = decimal(value)
    return None if parsed is None or abs(parsed) > 3.4e38 else float(np.float32(parsed))


_NUMERIC_PARSERS = {
    **dict.fromkeys(["basin_id", "count", "grid", "label", "territory_id"], integer),
    **dict.fromkeys(["area_alert_ha", "length_alert_km"], decimal),
    "confidence": _to_float32,
}


def _digests_match(md5_hex, md5_base64):
    try:
        return bytes.fromhex(md5_hex) == base64.b64decode(md5_base64, validate=True)
    except (TypeError, ValueError):
        return False


def _iter_synced_objects(tables):
    md5_by_path = {row["file_path"]: row["md5_hex"] for row in tables["lake_files"]}
    path_pattern = r"([0-9]+)/[^/]*/([0-9]+)/([0-9]+)/([^/]*\.(geojson|tiff?))"
    for row in sorted(
        tables["bucket_objects"], key=lambda obj: (obj["landed_at"], obj["object_path"])
    ):
        if match := re.fullmatch(path_pattern, row["object_path"], re.IGNORECASE):
            territory, year, month, file_name, extension = match.groups()
            key = file_name.split(".")[0].split("_")[-1]
            relative_path = (
                file_name if extension.lower() == "geojson" else f"images/{file_name}"
            )
            path = f"change_detection/alerts/{territory}/{year}/{month}/{key}/{relative_path}"
            is_unchanged = _digests_match(md5_by_path.get(path), row["md5_base64"])
            if (int(year), int(month)) >= _FIRST_MONTH and not is_unchanged:
                yield row, int(territory), key, path, (
                    "changed" if path in md5_by_path else "new"
                )


def alert_bucket_sync(tables):
    return [(row["object_path"], *rest) for row, *rest in _iter_synced_objects(tables)]


def _validate_alerts(tables):
    valid_alerts, rejects = [], []
    for row, territory, _, lake_path, _ in _iter_synced_objects(tables):
        path = row["object_path"]
        root = parse_json(row["file_text"])
        features = get_array(root, "features")
        if not path.lower().endswith(".geojson"):
            continue
        if not isinstance(root, dict):
            rejects.append((path, 0, "malformed", None))
        if "GeometryCollection" in [
            get_nested(feature, "geometry", "type") for feature in features
        ]:
            rejects.append((path, 0, "geometry_collection", None))
            continue
        for position, feature in enumerate(features, 1):
            properties = members(feature, "properties")
            parsed = {
                name: _NUMERIC_PARSERS.get(name, text)(properties.get(name))
                for name in _COLUMNS
            }
            invalid_columns = [
                name
                for name in parsed
                if parsed[name] is None and properties.get(name) is not None
            ]
            if not text(properties.get("id")):
                rejects.append((path, position, "no_id", None))
            elif invalid_columns:
                rejects.append((path, position, "bad_value", invalid_columns[0]))
            else:
                valid_alerts.append(
                    (territory, text(properties["id"]), parsed, feature, lake_path)
                )
    return valid_alerts, rejects


def _make_row_id(alert_id):
    return str(uuid.uuid5(uuid.NAMESPACE_DNS, alert_id))


def change_alert_rejects(tables):
    return _validate_alerts(tables)[1]


def change_alerts_load(tables):
    for _, alert_id, parsed, feature, path in {
        alert[1]: alert for alert in _validate_alerts(tables)[0]
    }.values():
        geometry = map(text, extract_geometry_fields(feature).values())
        yield _make_row_id(
            alert_id
        ), alert_id, *parsed.values(), *geometry, "provider", path


def _get_latest_months(items):
    """Return each territory's latest month and records from ``(territory, year, month, record)``."""
    by_territory = defaultdict(lambda: defaultdict(list))
    for territory, year, month, record in items:
        if None not in (year, month):
            by_territory[territory][year, month].append(record)
    return [
        (territory, *max(by_month), by_month[max(by_month)])
        for territory, by_month in by_territory.items()
    ]


def alert_feature_statistics(tables):
    dated_alerts = [
        (
            territory,
            integer(parsed["year_detec"]),
            integer(parsed["month_detec"]),
            parsed,
        )
        for territory, _, parsed, _, _ in _validate_alerts(tables)[0]
    ]
    for territory, year, month, features in _get_latest_months(dated_alerts):
        latest_day = sorted(
            {integer(feature["day_detec"]) for feature in features} - {None}
        )[-1:]
        alert_types = {feature["alert_type"] for feature in features} - {None}
        description = ", ".join(
            sorted(alert_type.replace("_", " ") for alert_type in alert_types)
        )
        yield territory, len(features), "/".join(
            map(str, [*latest_day, month, year])
        ), description


def _parse_alert_history(tables):
    parsers = {
        **dict.fromkeys(["territory_id", "total_alerts"], integer),
        **dict.fromkeys(
            ["alert_year", "alert_month", "type_alert"],
            lambda value: integer(value, 16),
        ),
        "confidence": _to_float32,
    }
    for row in sorted(tables["alert_history"], key=lambda r: r["seq"]):
        record = row | {name: parse(row[name]) for name, parse in parsers.items()}
        month_key = record["territory_id"], record["alert_year"], record["alert_month"]
        is_valid = all(
            record[name] is not None or row[name] is None for name in parsers
        )
        if is_valid and None not in month_key and month_key[1:] >= _FIRST_MONTH:
            yield *month_key, record


def alert_history_load(tables):
    latest_by_key = {
        (*month_key, row["description_alerts"], row["confidence"]): row
        for *month_key, row in _parse_alert_history(tables)
    }
    return [
        (*key, row["type_alert"], row["total_alerts"], "provider")
        for key, row in latest_by_key.items()
    ]


def alert_history_statistics(tables):
    for territory, year, month, records in _get_latest_months(
        _parse_alert_history(tables)
    ):
        descriptions = dict.fromkeys(record["description_alerts"] for record in records)
        description = ", ".join(
            desc.replace("_", " ") for desc in descriptions if desc is not None
        )
        yield (
            territory,
            sum(record["total_alerts"] or 0 for record in records),
            f"{month}/{year}",
            description,
        )


def alert_download_post_notify(tables):
    warehouse = defaultdict(dict)
    for row in tables["warehouse_rows"]:
        warehouse[row["table_name"]][row["row_id"]] = dict(row["cells"])
    existing_history_keys = {
        (
            *(integer(cells.get(name)) for name in ("territory_id", "year", "month")),
            cells.get("description_alerts"),
            _to_float32(cells.get("confidence")),
        )
        for cells in warehouse["change_alerts__metadata"].values()
    }
    updated_territories = {
        alert[0]
        for alert in _validate_alerts(tables)[0]
        if _make_row_id(alert[1]) not in warehouse["change_alerts"]
    }
    updated_territories |= {
        row[0]
        for row in alert_history_load(tables)
        if row[:5] not in existing_history_keys
    }
    summaries = [("history", *row) for row in alert_history_statistics(tables)]
    summaries += [("features", *row) for row in alert_feature_statistics(tables)]
    for territory in updated_territories:
        if candidates := [summary for summary in summaries if summary[1] == territory]:
            source, _, *rest = max(
                candidates,
                key=lambda summary: [*map(int, summary[3].split("/")[::-1]), 0][:3],
            )
            yield territory, source, *rest, "https://dashboard.example.org/alerts/change_alerts"


def flood_fill(alert_pixels):
    """Group ``(area, x, y, day)`` pixels into 8-connected patches and yield a summary of each."""
    days_by_pixel = defaultdict(list)
    for area, x, y, day in alert_pixels:
        days_by_pixel[area, x, y].append(day)
    unvisited = set(days_by_pixel)
    while unvisited:
        patch = [unvisited.pop()]
        for area, x, y in patch:
            neighbours = {
                (area, x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            } & unvisited
            unvisited -= neighbours
            patch.extend(neighbours)
        ys = [y for _, _, y in patch]
        dates = [day for pixel in patch for day in days_by_pixel[pixel]]
        yield *min(patch), len(patch), max(patch)[1], min(ys), max(ys), min(dates), max(
            dates
        )


def forest_alert_patches(tables):
    alert_pixels = []
    for row in tables["forest_alerts"]:
        lon = row["longitude"]
        lat = row["latitude"]
        day = parse_iso_date(row["alert_date"])
        if None not in (lon, lat, day) and abs(lon) <= 180 and abs(lat) <= 90:
            alert_pixels.append(
                (
                    row["dataset_id"],
                    math.floor(lon * 10000),
                    math.floor(lat * 10000),
                    day,
                )
            )
    return flood_fill(alert_pixels)
