from collections import defaultdict

from tests.models.common import (
    get_array,
    datasets,
    get_nested,
    filled,
    identifier,
    parse_json,
)

_COPIED_COLUMNS = """name label_type language_tag language label_text label_page img_url svg_url audiofile
    created updated""".split()
_TRANSLATED_COLUMNS = {
    "translated_name": "name",
    "translated_text": "label_text",
    "language": "language",
}


def cultural_labels_load(tables):
    rows_by_key = defaultdict(dict)
    for dataset in datasets(tables, "labels"):
        definition = parse_json(dataset["definition_json"])
        title = get_nested(definition, "title")
        labels = [
            (category, label)
            for category in ("bc", "tk")
            for label in get_array(definition, f"{category}_labels")
        ]
        for category, label in labels:
            if not get_nested(label, "unique_id"):
                continue
            row = rows_by_key[dataset["dataset_id"], label["unique_id"]]
            row.update(
                {name: label.get(name) for name in _COPIED_COLUMNS},
                label_category=category.upper(),
                community_id=get_nested(label, "community", "id"),
                community_name=get_nested(label, "community", "name"),
                project_title=None if title is None else identifier(title),
                data_source="Local Contexts",
            )
            for translation in get_array(label, "translations"):
                for source_field, column in _TRANSLATED_COLUMNS.items():
                    if get_nested(translation, "language_tag") and translation.get(
                        source_field
                    ):
                        row[f"{column}_{translation['language_tag']}"] = translation[
                            source_field
                        ]
    return filled(rows_by_key)
