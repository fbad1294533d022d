import re
from collections import defaultdict

from tests.models.common import both, parse_csv_table, decimal, filled, snake, uploads

_ACOUSTIC_TABLES = (
    "deployments",
    "human_readable_labels",
    "labels",
    "sites",
    "sound_file_summary",
)


def _validate_bundles(tables):
    bundles = defaultdict(lambda: defaultdict(list))
    accepted_projects = set()
    for file in uploads(tables, "acoustic"):
        path, files_by_table = (
            file["file_path"],
            bundles[file["upload_id"], file["target_name"]],
        )
        if "/" not in path and path.lower().endswith(".csv"):
            files_by_table[
                next((name for name in _ACOUSTIC_TABLES if name in path), None)
            ].append(file)
    for (upload_id, project), files_by_table in sorted(bundles.items()):
        duplicate_tables = ", ".join(
            name for name in _ACOUSTIC_TABLES if len(files_by_table[name]) > 1
        )
        missing_tables = ", ".join(
            name for name in _ACOUSTIC_TABLES if not files_by_table[name]
        )
        error_checks = {
            "name_taken": project in accepted_projects,
            "duplicate_table": duplicate_tables,
            "missing_table": missing_tables,
        }
        status = next(
            (name for name, failed in error_checks.items() if failed), "accepted"
        )
        if status == "accepted":
            accepted_projects.add(project)
        yield (
            upload_id,
            project,
            status,
            duplicate_tables,
            missing_tables,
        ), files_by_table


def acoustic_bundle_validation(tables):
    return [result for result, _ in _validate_bundles(tables)]


def _load_projects(tables):
    id_columns = {
        "deployments": "deployment_id",
        "sound_file_summary": "deployment_id",
        "sites": "site_id",
    }
    for (_, project, status, _, _), files_by_table in _validate_bundles(tables):
        project_tables = defaultdict(dict)
        for name in _ACOUSTIC_TABLES if status == "accepted" else ():
            header, rows = parse_csv_table(files_by_table[name][0]["file_text"])
            for index, row in enumerate(dict(zip(header, row)) for row in rows):
                if row_id := (
                    (row.get(id_columns[name]) or "").strip()
                    if name in id_columns
                    else str(index)
                ):
                    project_tables[name][row_id] = row
        yield project, project_tables


def acoustic_bundle_load(tables):
    for project, project_tables in _load_projects(tables):
        for name, rows in project_tables.items():
            for row_id, row in rows.items():
                site = row if name == "sites" else {}
                coordinates = both(
                    decimal(site.get("longitude")), decimal(site.get("latitude"))
                )
                for cell in filled({(project, name, row_id): row | {"_id": row_id}}):
                    yield *cell, *coordinates


def acoustic_detections_by_site(tables):
    for project, project_tables in _load_projects(tables):
        detections = defaultdict(list)
        label_lookup = {
            row.get("label"): row
            for row in project_tables["human_readable_labels"].values()
        }
        for row in project_tables["labels"].values():
            if (site_id := (row.get("site_id") or "").strip()) and row.get("label"):
                detections[site_id, row["label"]].append(row.get("datetime"))
        for (site_id, label), all_timestamps in detections.items():
            timestamps = [ts for ts in all_timestamps if ts]
            yield (
                project,
                site_id,
                label,
                project_tables["sites"].get(site_id, {}).get("site_name") or None,
                label_lookup.get(label, {}).get("human_readable") or None,
                len(all_timestamps),
                len({ts[:10] for ts in timestamps}),
                min(timestamps, default=None),
                max(timestamps, default=None),
            )


def camera_catalog_load(tables):
    template_fields = {"Id", "Type", "Label", "DataLabel", "Tooltip", "List"}
    table_specs = {
        "DataTable": ("data", None),
        "TemplateTable": ("data_template", template_fields),
        "FolderDataInfo": ("folder_metadata", None),
        "FolderDataTemplateTable": (
            "folder_metadata_template",
            template_fields | {"Level"},
        ),
    }
    rows_by_key, rejected_uploads = {}, set()
    for file in uploads(tables, "camera", ".csv"):
        level_match = re.fullmatch("Level([0-9]+)", name := file["file_path"][:-4])
        table, allowed_fields = (
            (f"level_{int(level_match[1])}", None)
            if level_match
            else table_specs.get(name, (None, set()))
        )
        header, rows = parse_csv_table(file["file_text"])
        columns = {
            index: "_id" if field.lower() == "id" else snake(field)
            for index, field in enumerate(header)
            if allowed_fields is None or field in allowed_fields
        }
        if len(set(columns.values())) < len(columns):
            rejected_uploads.add(file["upload_id"])
        for row in (
            {column: row[index] for index, column in columns.items()} for row in rows
        ):
            if row.get("_id"):
                rows_by_key[file["upload_id"], table, row["_id"]] = row
    return [cell for cell in filled(rows_by_key) if cell[0] not in rejected_uploads]
