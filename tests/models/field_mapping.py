import itertools
from collections import Counter, defaultdict

import numpy as np

from tests.models.common import (
    get_array,
    compact,
    datasets,
    get_nested,
    identifier,
    last_segment,
    parse_json,
    deduplicate_rows,
    snake,
    stem,
)


def _get_active_projects(tables):
    return {
        row["dataset_id"]: row
        for row in datasets(tables, "mapping")
        if not row["blocked"]
    }


def _current(tables, name="field_observations"):
    projects = _get_active_projects(tables)
    latest_by_key = {
        (row["dataset_id"], row["doc_id"]): row
        for row in deduplicate_rows(tables[name])
    }
    return [
        (key, row, projects[key[0]])
        for key, row in latest_by_key.items()
        if key[0] in projects
    ]


def presets(project):
    raw_presets = get_array(parse_json(project["definition_json"]), "presets")
    return {
        preset["docId"]: preset for preset in raw_presets if get_nested(preset, "docId")
    }


def _lookup_category(project, preset_id):
    preset = presets(project).get(preset_id, {})
    terms = preset.get("terms")
    joined_terms = (
        None if terms is None else ", ".join(term for term in terms if term is not None)
    )
    return preset.get("name"), joined_terms, preset.get("color")


def _resolve_stored_names(tables):
    names_by_stem = {}
    for path in sorted(row["file_path"] for row in tables["lake_files"]):
        names_by_stem.setdefault(stem(path), last_segment(path))
    return names_by_stem


def _build_manifests(tables):
    stored_names = _resolve_stored_names(tables)
    manifests = defaultdict(list)
    for key, row, project in _current(tables):
        for position, attachment in enumerate(row["attachments"] or [], 1):
            if (url := get_nested(attachment, "url")) is not None:
                base_name = last_segment(url)
                extension = (
                    ".jpg"
                    if "/photo/" in url.lower()
                    else ".m4a" * ("/audio/" in url.lower())
                )
                if stored_name := stored_names.get(
                    f"{project['table_name']}/attachments/{stem(base_name)}"
                ):
                    manifests[key].append((position, url, "skipped", stored_name))
                else:
                    status = "fetched" if attachment["http_status"] == 200 else "failed"
                    manifests[key].append(
                        (position, url, status, base_name + extension)
                    )
    return manifests


def field_attachment_manifest(tables):
    return [
        (*key, *entry)
        for key, entries in _build_manifests(tables).items()
        for entry in entries
    ]


def _get_coordinates(row):
    return (
        (None, None) if None in (row["lon"], row["lat"]) else (row["lon"], row["lat"])
    )


def missing_attachments_report(tables):
    manifests = _build_manifests(tables)
    for key, row, project in _current(tables):
        if failed_urls := [
            url for _, url, status, _ in manifests[key] if status == "failed"
        ]:
            errors = "; ".join(f"Failed to download from {url}" for url in failed_urls)
            yield *key, project["dataset_name"], *_get_coordinates(row), len(
                failed_urls
            ), "; ".join(failed_urls), errors


def field_pull_report(tables):
    manifests = _build_manifests(tables)
    counters = {key: Counter() for key in _get_active_projects(tables)}
    for key, _, _ in _current(tables):
        statuses = [entry[2] for entry in manifests[key]]
        counters[key[0]].update(
            statuses, seen=1, tried=len(statuses), hit=int("failed" in statuses)
        )
    for key, _, _ in _current(tables, "field_tracks"):
        counters[key[0]]["tracks"] += 1
    total_failures = sum(counter["failed"] for counter in counters.values())
    metrics = ("seen", "tracks", "tried", "skipped", "failed", "hit")
    return [
        (key, *(counter[metric] for metric in metrics), total_failures)
        for key, counter in counters.items()
    ]


def field_observations_load(tables):
    manifests = _build_manifests(tables)
    for key, row, project in _current(tables):
        gps_fields = ("altitude", "altitude_accuracy", "heading", "speed", "accuracy")
        yield (
            *key,
            project["source_key"],
            project["dataset_name"],
            "CoMapeo",
            *map(row.get, ("version_id", "created_at", "updated_at", "deleted")),
            *_get_coordinates(row),
            get_nested(row, "gps", "manual_location"),
            *(get_nested(row, "gps", "fix", name) for name in ("fix_time", "mocked")),
            *(get_nested(row, "gps", "fix", "coords", name) for name in gps_fields),
            *_lookup_category(project, row["preset_doc_id"]),
            ", ".join(entry[3] for entry in manifests[key]) if manifests[key] else None,
        )


def field_observation_tags(tables):
    for key, row, _ in _current(tables):
        used_names = {"version_id", "created_at", "updated_at"}
        for tag, value in row["tags"] or []:
            base_name = preferred_name = snake(tag).replace("-", "_")
            if len(base_name) > 63:
                base_name, preferred_name = base_name[:61], base_name[:61] + "_1"
            candidates = itertools.chain(
                [preferred_name], (f"{base_name}_{n}" for n in itertools.count(2))
            )
            used_names.add(
                column_name := next(
                    name for name in candidates if name not in used_names
                )
            )
            yield *key, tag, column_name, value


def field_tracks_load(tables):
    def format_point(point):
        coordinates = (
            np.format_float_positional(point[axis], trim="0")
            for axis in ("longitude", "latitude")
        )
        return f"[{','.join(coordinates)}]"

    for key, row, project in _current(tables, "field_tracks"):
        locations = filter(None, row["locations"] or [])
        points = [
            loc for loc in locations if None not in (loc["longitude"], loc["latitude"])
        ]
        yield (
            *key,
            project["source_key"],
            "CoMapeo",
            row["created_at"],
            row["deleted"],
            len(points),
            *(
                ("LineString", f"[{','.join(map(format_point, points))}]")
                if points
                else (None, None)
            ),
            compact([point["fix_time"] for point in points]),
            *_lookup_category(project, row["preset_doc_id"]),
        )


def preset_catalog_load(tables):
    stored_names = _resolve_stored_names(tables)
    for dataset_id, project in _get_active_projects(tables).items():
        for preset_id, preset in presets(project).items():
            icon = identifier(preset["name"]) if preset.get("name") else None
            needs_fetch = False
            if icon and (url := get_nested(preset, "iconRef", "url")):
                stored_name = stored_names.get(f"{project['table_name']}/icons/{icon}")
                icon = stored_name or icon + (
                    ".svg" if ".svg" in url.lower() else ".png"
                )
                needs_fetch = not stored_name
            yield dataset_id, preset_id, *_lookup_category(
                project, preset_id
            ), icon, needs_fetch
