import math
from collections import Counter, defaultdict
from pathlib import PurePosixPath
from urllib.parse import parse_qs, urlsplit

from tests.models.common import (
    get_array,
    both,
    datasets,
    decimal,
    get_nested,
    filled,
    extract_geometry_fields,
    integer,
    last_segment,
    parse_json,
    members,
    number,
    text,
)


def _iter_records(tables, kind, *path):
    datasets_by_id = {row["dataset_id"]: row for row in datasets(tables, kind)}
    for page in sorted(tables["api_pages"], key=lambda row: row["page_id"]):
        if dataset := datasets_by_id.get(page["dataset_id"]):
            dataset = dataset | {"definition": parse_json(dataset["definition_json"])}
            for record_no, record in enumerate(
                get_array(parse_json(page["page_json"]), *path), 1
            ):
                yield dataset, (page["page_id"], record_no), members(record)


def _deduplicate_records(records, *id_keys):
    latest_records = {}
    for dataset, _, record in records:
        if key := next((key for key in id_keys if text(record.get(key))), None):
            latest_records[dataset["dataset_id"], text(record.pop(key))] = (
                dataset,
                record,
            )
    return latest_records.items()


def _flatten(key, value, depth=0):
    rows = []
    if isinstance(value, dict) and value and all("/" in name for name in value):
        rows = [value]
    if isinstance(value, list) and all(
        any("/" in name for name in members(item)) for item in value
    ):
        rows = value
    if not rows:
        yield key, (depth, value)
    for row_no, row in enumerate(rows, 1):
        for name, nested_value in row.items():
            yield from _flatten(
                f"{key}/{row_no}/{last_segment(name)}", nested_value, depth + 1
            )


def _flatten_record(record):
    return dict(field for item in record.items() for field in _flatten(*item))


def repeat_group_flatten(tables):
    for _, position, record in _iter_records(tables, "survey", "results"):
        for field, (depth, value) in _flatten_record(record).items():
            if depth:
                yield *position, field, depth, text(value)


def survey_submissions_load(tables):
    for key, (form, record) in _deduplicate_records(
        _iter_records(tables, "survey", "results"), "_id"
    ):
        lat_lon = get_array(parse_json(text(record.pop("_geolocation", None))))
        coords = (
            both(number(lat_lon[1]), number(lat_lon[0]))
            if len(lat_lon) == 2
            else (None, None)
        )
        languages = filter(
            None, get_array(form["definition"], "content", "translations")
        )
        fields = {
            field: value for field, (_, value) in _flatten_record(record).items()
        } | {
            "data_source": "KoboToolbox",
            "dataset_name": get_nested(form["definition"], "name"),
            "form_translations": ",".join(languages),
        }
        yield from ((*cell, *coords) for cell in filled({key: fields}))


def survey_labels_load(tables):
    def get_item_name(item):
        return item.get("$autoname") if item.get("name") is None else item["name"]

    rows = set()
    for form in datasets(tables, "survey"):
        content = get_nested(parse_json(form["definition_json"]), "content")
        languages, questions = get_array(content, "translations"), get_array(
            content, "survey"
        )
        language_codes = [
            lang.partition(")")[0].partition("(")[2]
            for lang in languages
            if {*"()"} <= {*(lang or "")}
        ]
        items = [("survey", None, item) for item in questions]
        for choice in get_array(content, "choices"):
            list_name = choice.get("list_name")
            matching_questions = [
                q
                for q in questions
                if list_name and q.get("select_from_list_name") == list_name
            ]
            items += [
                ("choices", question, choice)
                for question in [*map(get_item_name, matching_questions)] or [None]
            ]
        for item_type, question, item in items:
            default_labels = [(None, get_nested(item, "label", 0))]
            for translation in (
                default_labels
                if languages in ([], [None])
                else zip(language_codes, get_array(item, "label"))
            ):
                rows.add(
                    (
                        form["dataset_id"],
                        item_type,
                        question,
                        get_item_name(item),
                        *translation,
                    )
                )
    return rows


def labelled_answer_counts(tables):
    choice_counts = Counter()
    response_counts = Counter()
    for (dataset_id, _), (form, record) in _deduplicate_records(
        _iter_records(tables, "survey", "results"), "_id"
    ):
        list_name_by_question, choices = {}, get_array(
            form["definition"], "content", "choices"
        )
        for item in get_array(form["definition"], "content", "survey"):
            if item.get("select_from_list_name"):
                list_name_by_question.setdefault(
                    item.get("$xpath"), item["select_from_list_name"]
                )
        for question, list_name in list_name_by_question.items():
            answer = record.get(question)
            selected_choices = (
                set(answer.split(" ")) - {""} if isinstance(answer, str) else set()
            )
            response_counts[dataset_id, question] += bool(selected_choices)
            for choice in selected_choices:
                matching_choices = [
                    candidate
                    for candidate in choices
                    if (candidate.get("list_name"), candidate.get("name"))
                    == (list_name, choice)
                ]
                choice_counts[
                    dataset_id,
                    question,
                    choice,
                    get_nested(matching_choices, 0, "label", 0),
                ] += 1
    return [
        (*key, count, response_counts[key[:2]]) for key, count in choice_counts.items()
    ]


def _get_lake_paths(tables):
    return {row["file_path"] for row in tables["lake_files"]}


def survey_attachment_manifest(tables):
    references = defaultdict(list)
    for form, _, record in _iter_records(tables, "survey", "results"):
        for attachment in get_array(record, "_attachments"):
            url = get_nested(attachment, "download_url")
            filename = get_nested(attachment, "filename")
            if None not in (url, filename):
                path = f"{form['table_name']}/attachments/{last_segment(filename)}"
                references[path].append((form["dataset_id"], url))
    return [
        (path, *references[path][0], len(references[path]))
        for path in references.keys() - _get_lake_paths(tables)
    ]


def odata_submissions_load(tables):
    for key, (form, record) in _deduplicate_records(
        _iter_records(tables, "odata", "value"), "__id", "KEY"
    ):
        coords = both(
            *(
                number(get_nested(record, "location", "coordinates", index))
                for index in (0, 1)
            )
        )
        if None in coords:
            coords = both(
                *(
                    decimal(record.get(f"location-{axis}"))
                    for axis in ("Longitude", "Latitude")
                )
            )
        has_attachments = bool(
            number(get_nested(record, "__system", "attachmentsPresent"))
        )
        fields = record | {"data_source": "ODK", "dataset_name": form["source_key"]}
        yield from ((*cell, *coords, has_attachments) for cell in filled({key: fields}))


def _extract_media(definition, record):
    """Yield ``(field, filename, media_type)`` for each media answer in an entry."""
    mappings = get_array(definition, "meta", "project_mapping")
    mapping = get_nested(
        [m for m in mappings if m.get("is_default") is True] + mappings, 0
    )
    fields_by_ref = {
        ref: spec
        for form in members(mapping, "forms").values()
        for ref, spec in form.items()
    }
    for form in get_array(definition, "data", "project", "forms"):
        for question in get_array(form, "inputs"):
            field = get_nested(fields_by_ref, question["ref"], "map_to")
            answer = record.get(field)
            if (
                question["type"] in ("photo", "audio", "video")
                and isinstance(answer, str)
                and answer
            ):
                query = urlsplit(answer).query if answer.startswith("http") else ""
                yield field, parse_qs(query).get("name", [answer])[0], question["type"]


def entry_pages_load(tables):
    for key, (project, record) in _deduplicate_records(
        _iter_records(tables, "entries", "data", "entries"), "ec5_uuid"
    ):
        candidate_coords = [
            (
                decimal(get_nested(value, "longitude")),
                decimal(get_nested(value, "latitude")),
            )
            for value in record.values()
        ]
        coords = next(
            (lon_lat for lon_lat in candidate_coords if None not in lon_lat),
            (None, None),
        )
        record |= {
            field: filename
            for field, filename, _ in _extract_media(project["definition"], record)
        }
        if (
            form_name := get_nested(
                project["definition"], "data", "project", "forms", 0, "name"
            )
        ) is not None:
            record["dataset_name"] = form_name
        yield from (
            (*cell, *coords)
            for cell in filled({key: record | {"data_source": "EpiCollect5"}})
        )


def entry_media_manifest(tables):
    rows, lake_paths = set(), _get_lake_paths(tables)
    for project, _, record in _iter_records(tables, "entries", "data", "entries"):
        for field, filename, media_type in _extract_media(
            project["definition"], record
        ):
            if record.get("ec5_uuid"):
                is_missing = (
                    f"{project['table_name']}/attachments/{filename}" not in lake_paths
                )
                rows.add(
                    (
                        project["dataset_id"],
                        record["ec5_uuid"],
                        field,
                        filename,
                        media_type,
                        is_missing,
                    )
                )
    return rows


def _iter_species_records(tables):
    records = _iter_records(tables, "species", "results")
    return (
        item
        for item in records
        if get_nested(item[0]["definition"], "source") in ("project", "user")
    )


def _resolve_photo(photo, size):
    url = get_nested(photo, "url") or None
    photo_id = text(get_nested(photo, "id"))
    filename = (
        url
        and photo_id
        and photo_id + (PurePosixPath(urlsplit(url).path).suffix or ".jpg")
    )
    return url and f"/{size}.".join(url.split("/square.")), filename


def species_observations_load(tables):
    for (dataset_id, row_id), (dataset, record) in _deduplicate_records(
        _iter_species_records(tables), "id"
    ):
        source = dataset["definition"]["source"]
        yield (
            dataset_id,
            int(row_id),
            *map(record.get, ("observed_on", "quality_grade", "species_guess")),
            integer(get_nested(record, "taxon", "id")),
            get_nested(record, "taxon", "name"),
            get_nested(record, "taxon", "preferred_common_name"),
            get_nested(record, "user", "login"),
            *map(record.get, ("uri", "license_code")),
            *_resolve_photo(get_nested(record, "photos", 0), "medium"),
            *(
                number(get_nested(record, "geojson", "coordinates", index))
                for index in (0, 1)
            ),
            *(
                dataset["source_key"] if source == source_type else None
                for source_type in ("project", "user")
            ),
            "iNaturalist",
        )


def species_photo_manifest(tables):
    first_references = {}
    for dataset, _, record in _iter_species_records(tables):
        for url, filename in (
            _resolve_photo(photo, "original") for photo in get_array(record, "photos")
        ):
            if filename:
                reference = dataset["dataset_id"], integer(record.get("id")), url
                first_references.setdefault(
                    f"{dataset['table_name']}/attachments/{filename}", reference
                )
    return [
        (path, *first_references[path])
        for path in first_references.keys() - _get_lake_paths(tables)
    ]


def feature_layer_load(tables):
    rows_by_key = defaultdict(dict)
    for dataset, _, feature in _iter_records(tables, "layer", "features"):
        if row_id := text(get_nested(feature, "properties", "globalid")):
            row = rows_by_key[dataset["dataset_id"], row_id]
            row.update(extract_geometry_fields(feature) | feature["properties"])
            for attachment in filter(None, get_array(feature, "attachmentInfos")):
                for suffix, source_field in (
                    ("_filename", "name"),
                    ("_content_type", "contentType"),
                ):
                    row[(attachment.get("keywords") or "") + suffix] = attachment.get(
                        source_field
                    )
    return filled(rows_by_key)


def detection_layer_load(tables):
    rows_by_key = defaultdict(dict)
    for dataset, _, feature in _iter_records(tables, "detections", "features"):
        if get_array(dataset["definition"], "layers") and text(feature.get("id")):
            rows_by_key[dataset["dataset_id"], text(feature["id"])].update(
                extract_geometry_fields(feature) | members(feature, "properties"),
                layer_id=get_nested(dataset["definition"], "layers", 0, "id"),
                data_source="Earth Index",
                project_id=dataset["source_key"],
                project_title=dataset["definition"].get("title"),
            )
    return filled(rows_by_key)


def _iter_public_records(tables):
    for dataset, position, record in _iter_records(tables, "public_layer", "features"):
        layer_id = dataset["source_key"]
        if layers := [
            layer
            for layer in get_array(dataset["definition"], "layers")
            if text(layer["id"]) == layer_id
        ]:
            yield dataset["dataset_id"], layers[0].get(
                "name", f"layer_{layer_id}"
            ), position, record


def public_layer_download(tables):
    for dataset_id, _, position, record in _iter_public_records(tables):
        geometry = members(record, "geometry")
        if None not in (point := [geometry.get("x"), geometry.get("y")]):
            geometry_type, lines = "Point", [[point]]
        elif "paths" in geometry:
            lines = get_array(geometry, "paths")
            geometry_type = "LineString" if len(lines) == 1 else "MultiLineString"
        else:
            geometry_type = "Polygon"
            lines = get_array(geometry, "rings")
        for line_no, line in enumerate(lines, 1):
            for vertex_no, (x, y, *_) in enumerate(line, 1):
                lon = math.degrees(number(x) / 6378137)
                lat = math.degrees(
                    2 * math.atan(math.exp(number(y) / 6378137)) - math.pi / 2
                )
                yield *position, line_no, vertex_no, dataset_id, geometry_type, lon, lat


def public_layer_csv_export(tables):
    row_counts = Counter()
    for dataset_id, layer_name, _, record in _iter_public_records(tables):
        row_counts[dataset_id] += 1
        for field, value in members(record, "attributes").items():
            if text(value) and not field.startswith("__"):
                yield dataset_id, row_counts[dataset_id], field, layer_name, text(value)
