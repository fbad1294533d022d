import itertools
import json
import re
import unicodedata
from collections import Counter, defaultdict

from tests.models.common import (
    compact,
    identifier,
    parse_json,
    deduplicate_rows,
    snake,
    strip_accents,
    uploads,
    keep_word_characters,
)


def _stored(tables):
    return {
        (row["table_name"], row["row_id"]): dict(row["cells"])
        for row in tables["warehouse_rows"]
    }


def _get_stored_columns(tables):
    columns = defaultdict(set)
    for (table, _), cells in _stored(tables).items():
        columns[table] |= {"_id", *cells}
    return columns


def column_mapping_update(tables):
    column_maps = {row["table_name"]: row["column_map"] for row in tables["datasets"]}
    mappings = {}
    for record in deduplicate_rows(tables["incoming_records"]):
        table = record["table_name"]
        if table not in mappings:
            mappings[table] = {}
            for entry in column_maps.get(table) or []:
                if entry and None not in entry.values():
                    mappings[table].setdefault(
                        entry["original_column"], (entry["sql_column"], False)
                    )
        for key, _ in record["cells"] or []:
            if key not in mappings[table]:
                path = (
                    key
                    if column_maps.get(table) is None
                    else "/".join(key.split("/")[::-1])
                )
                path = path.replace("$", "__").replace("/", "__")
                base_name = keep_word_characters(strip_accents(path), path)[:63]
                used_names = {"_id", *(name for name, _ in mappings[table].values())}
                candidates = itertools.chain(
                    [base_name],
                    (f"{base_name[:59]}_{n:03}" for n in itertools.count(1)),
                )
                mappings[table][key] = (
                    next(name for name in candidates if name not in used_names),
                    True,
                )
    return [
        (table, key, *target)
        for table, mapping in mappings.items()
        for key, target in mapping.items()
    ]


def _iter_mapped_records(tables):
    sql_columns = {
        (table, key): name for table, key, name, _ in column_mapping_update(tables)
    }
    for record in deduplicate_rows(tables["incoming_records"]):
        entries = record["cells"] or []
        yield record, {
            sql_columns[record["table_name"], key]: value or None
            for key, value in entries
        }


def _replay_upserts(tables):
    rows = _stored(tables)
    counts = defaultdict(Counter)
    for record, cells in _iter_mapped_records(tables):
        key = record["table_name"], record["row_id"]
        if not record["row_id"]:
            outcome = "rejected"
        elif key not in rows:
            outcome, rows[key] = "inserted", cells
        else:
            is_unchanged = all(
                (rows[key].get(name) or None) == value for name, value in cells.items()
            )
            outcome = "unchanged" if is_unchanged else "updated"
            rows[key].update(cells)
        counts[record["table_name"], record["batch_no"]][outcome] += 1
    return rows, counts


def warehouse_upsert(tables):
    for (table, row_id), cells in _replay_upserts(tables)[0].items():
        for name, value in {**cells, "_id": row_id}.items():
            if value:
                yield table, row_id, name, value


def warehouse_upsert_counts(tables):
    for key, counts in _replay_upserts(tables)[1].items():
        yield (
            *key,
            counts["inserted"],
            counts["updated"],
            counts["unchanged"],
            counts["rejected"],
            counts["inserted"] > 0,
        )


def change_preview(tables):
    stored_rows = _stored(tables)
    stored_columns = _get_stored_columns(tables)
    batches = defaultdict(list)
    for record, cells in _iter_mapped_records(tables):
        row_pairs = batches[record["table_name"], record["batch_no"]]
        if record["row_id"]:
            row_pairs.append(
                (cells, stored_rows.get((record["table_name"], record["row_id"])))
            )
    for (table, batch_no), row_pairs in batches.items():
        columns = set().union(*({"_id", *cells} for cells, _ in row_pairs))
        shared_columns, added_columns = columns & stored_columns[table], sorted(
            columns - stored_columns[table]
        )
        matched_pairs = [(new, old) for new, old in row_pairs if old is not None]
        update_count = sum(
            any(
                new.get(column) != (old.get(column) or None)
                for column in shared_columns
            )
            for new, old in matched_pairs
        )
        yield (
            table,
            batch_no,
            bool(stored_columns[table]),
            len(row_pairs) - len(matched_pairs),
            update_count,
            len(added_columns),
            ",".join(added_columns),
        )


def schema_growth(tables):
    stored_columns = _get_stored_columns(tables)
    incoming_columns = {}
    for record, cells in _iter_mapped_records(tables):
        columns = incoming_columns.setdefault(record["table_name"], defaultdict(list))
        for name, value in cells.items():
            columns[name].append((record["seq"], record["batch_no"], value))
    for table, columns in incoming_columns.items():
        for name in stored_columns[table] - {"_id", *columns}:
            yield table, name, "stored_only", 0, 0, None, None
        for name, occurrences in columns.items():
            status = "shared" if name in stored_columns[table] else "added"
            yield table, name, status, len(occurrences), sum(
                bool(entry[2]) for entry in occurrences
            ), *occurrences[0][:2]


def _collect_raw_names(tables):
    names = {
        file[column]
        for file in uploads(tables)
        for column in ("target_name", "file_path")
    }
    return names | {row["dataset_name"] for row in tables["datasets"]}


def normalize_identifiers(tables):
    keys = {key for row in tables["incoming_records"] for key, _ in row["cells"] or []}
    for name in (_collect_raw_names(tables) | keys) - {None}:
        yield name, snake(name), identifier(name), identifier(name, "")


def slugify_names(tables):
    def slugify(name):
        cleaned = "".join(
            char
            for char in name.lower()
            if char.isalnum() or char.isspace() or char in "_-"
        )
        return "-".join(cleaned.replace("-", " ").split()).strip("-_") or "unnamed"

    for name in {name or "" for name in _collect_raw_names(tables)}:
        ascii_slug = slugify(
            "".join(filter(str.isascii, unicodedata.normalize("NFKD", name)))
        )
        is_valid_tileset_id = bool(re.fullmatch("[a-z0-9-]{1,32}", ascii_slug))
        yield name, ascii_slug, slugify(
            unicodedata.normalize("NFKC", name)
        ), is_valid_tileset_id


def dataset_name_resolve(tables):
    table_names = {
        file["target_name"]: identifier(file["target_name"])
        for file in uploads(tables, "importer")
    }
    row_counts = Counter(table for table, _ in _stored(tables))
    name_counts = Counter(table_names.values())
    for raw_name, name in table_names.items():
        metadata_tables = name[:55] + "__labels", name[:54] + "__columns"
        yield raw_name, name, row_counts[name] > 0, row_counts[name], name_counts[
            name
        ], *metadata_tables


def table_geojson_export(tables):
    columns = _get_stored_columns(tables)
    for (table, row_id), cells in _stored(tables).items():
        geometry = {
            "type": cells.get("g__type"),
            "coordinates": parse_json(cells.get("g__coordinates")),
        }
        has_geometry = geometry["type"] and isinstance(geometry["coordinates"], list)
        property_names = sorted(columns[table] - {"_id", "g__type", "g__coordinates"})
        properties = {name: cells.get(name) for name in property_names}
        properties_json = json.dumps(
            properties, ensure_ascii=False, separators=(",", ":")
        )
        yield table, row_id, (
            compact(geometry) if has_geometry else None
        ), properties_json
