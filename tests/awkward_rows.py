"""Synthetic edge-case rows appended to the sample tables. Many are intentionally malformed."""

import base64
import io
import itertools
import json
import zipfile
from datetime import UTC, datetime

LANDED_AT = datetime(2025, 3, 1, 23, 30, tzinfo=UTC)
FORM, PLAIN_FORM, ODATA, ENTRIES, SPECIES, LAYER, PUBLIC, DETECTIONS, ACCOUNTS = range(
    1, 10
)
MAPPING, EMPTY_MAPPING, FOREST, LABELS, BROKEN = range(10, 15)
LONG_QUESTION_NAME = "a_very_long_question_" * 4

# Numbers that a JSON library would serialize differently, unusual escape sequences, and strings
# that look like JSON.
JSON_EDGE_CASES = r"""
    "n": 1.50, "tiny": 0.00001, "big": 12345678901234567890.10, "exp": -1E+3, "zero": -0,
    "looks": "[1, 2]", "digits": "007", "yes": true, "nothing": null, "blank": "",
    "said": "she said \" hi\" \u0022 \\\u0022 \\u0022 \\", "a \"key\" ": "\ud83c\udf33 \u00e9",
    "nested": {"z": [1.0, "2", {"q": "\" \\uD83C 🌳\n"}], "a": {}, "1": []}"""


def make_base64_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, content in members.items():
            archive.writestr(path, content)
    return base64.b64encode(buffer.getvalue()).decode()


def feature(
    properties='"a": 1',
    geometry='{"type": "Point", "coordinates": [1.10, 2]}',
    extra="",
):
    return f'{{"type": "Feature", "geometry": {geometry}, "properties": {{{properties}}}{extra}}}'


def make_feature_collection(*features):
    return f'{{"type": "FeatureCollection", "features": [{", ".join(features)}]}}'


def _make_datasets():
    def make_dataset(dataset_id, kind, definition=None, **columns):
        serialized = (
            json.dumps(definition) if isinstance(definition, dict) else definition
        )
        defaults = {"source_key": f"key{dataset_id}", "table_name": f"odd_{dataset_id}"}
        return (
            {
                "dataset_id": dataset_id,
                "source_kind": kind,
                "definition_json": serialized,
            }
            | defaults
            | columns
        )

    questions = [
        {
            "$autoname": "auto",
            "$xpath": "g/q",
            "select_from_list_name": "yn",
            "label": ["Q", None],
        },
        {"name": "again", "$xpath": "g/q", "select_from_list_name": "other"},
    ]
    choices = [
        {"list_name": "yn", "name": "y", "label": ["Yes", "Sim", "Extra"]},
        {"list_name": "yn", "name": "y", "label": ["Yes"]},
        {"list_name": "orphan", "name": "o", "label": []},
        {"name": "listless", "label": ["L"]},
    ]
    content = {"survey": questions, "choices": choices}
    languages = {
        "translations": [None, "English (en)", "no code", "", "Português (pt) (x)"]
    }
    column_pairs = [
        ("a", "kept"),
        ("a", "ignored"),
        ("b", "kept"),
        (None, "x"),
        ("y", None),
        ("old", "ab_001"),
    ]
    column_map = [
        *({"original_column": key, "sql_column": name} for key, name in column_pairs),
        None,
    ]
    inputs = [{"ref": "r", "type": "photo"}, {"ref": "unmapped", "type": "audio"}]
    entries = {
        "meta": {"project_mapping": [{"forms": {"f": {"r": {"map_to": "pic"}}}}]},
        "data": {"project": {"forms": [{"inputs": inputs}]}},
    }
    presets = [
        {"docId": "p", "name": "Old"},
        {
            "docId": "p",
            "name": "Água Doce",
            "terms": ["a", None],
            "iconRef": {"url": "u/x.SVG?1"},
        },
        {"docId": "nameless", "iconRef": {"url": "u"}},
        {"docId": "", "name": "No id"},
        None,
    ]
    labels = [
        {
            "unique_id": "u",
            "name": "One",
            "translations": [{"language_tag": "pt-BR", "language": "P"}],
        },
        {"name": "No id", "label_type": "t"},
    ]
    return [
        make_dataset(
            FORM,
            "survey",
            {"name": "Odd", "content": content | languages},
            column_map=column_map,
        ),
        make_dataset(
            PLAIN_FORM,
            "survey",
            {"content": content | {"translations": [None]}},
            column_map=[],
        ),
        make_dataset(
            ODATA,
            "odata",
            label_set="odd_13",
            applied_labels=["t", None],
            chosen_labels=[],
        ),
        make_dataset(
            ENTRIES,
            "entries",
            entries,
            label_set="odd_1",
            chosen_labels=[None, "t", "t"],
        ),
        make_dataset(SPECIES, "species", {"source": "user"}),
        make_dataset(LAYER, "layer"),
        make_dataset(
            PUBLIC,
            "public_layer",
            {"layers": [{"id": 4, "name": "../Rios"}]},
            source_key="4",
        ),
        make_dataset(DETECTIONS, "detections", {"layers": [{"id": 7}]}),
        make_dataset(ACCOUNTS, "accounts"),
        make_dataset(
            MAPPING, "mapping", {"presets": presets}, dataset_name="ΟΔΟΣ ǅ ﬁn ²"
        ),
        make_dataset(EMPTY_MAPPING, "mapping", "{cut", dataset_name="__"),
        make_dataset(
            FOREST,
            "forest",
            {"bounding_box": [[[-1, -1], [1, 1]]]},
            post_to=["a/b", None, "a/b"],
        ),
        make_dataset(
            LABELS,
            "labels",
            {"bc_labels": labels, "tk_labels": [{"unique_id": "u"}, None]},
        ),
        make_dataset(BROKEN, "forest", dataset_name="Cafe\u0301 XMLFile2Go"),
    ]


def _make_pages():
    nested_json = "1"
    for _ in range(12):
        nested_json = f'[{{"g/inner": {nested_json}}}]'
    submissions = f"""{{"results": [null, 7, {{"no": "id"}},
        {{"_id": 1, "gone": "later", "_geolocation": [1, 2]}},
        {{"_id": 1, {JSON_EDGE_CASES}, "_geolocation": "[1.5, -2]",
          "g/q": " y  Y y", "data_source": "x"}},
        {{"_id": "2", "deep": {nested_json}, "_geolocation": ["1", "2"], "g/q": 5,
          "same": [{{"a/x": 1, "b/x": 2, "plain": []}}], "mixed": [{{"a/x": 1}}, {{"y": 2}}],
          "half": {{"a/x": 1, "y": 2}}, "text": "[{{\\"a/x\\": 1}}]",
          "_attachments": [null, {{"filename": "a/é.jpg", "download_url": "u"}},
            {{"filename": "b"}}]}}
    ]}}"""
    photos = '[{"id": 5, "url": "https://p.example.org/square.x/square?a.b"}, {"url": "u"}, {"id": 6}]'
    attachments = (
        ', "attachmentInfos": [{"name": "a"}, null, {"name": "b", "keywords": "k"}]'
    )
    bodies_by_dataset = {
        FORM: [
            submissions,
            '{"results": []} trailing',
            '{"results": {"0": 1}}',
            "[]",
            "",
            None,
        ],
        PLAIN_FORM: [
            '{"results": [{"_id": 1, "dataset_name": "own", "_geolocation": [1, 2, 3]}]}'
        ],
        ODATA: [
            f"""{{"value": [{{"__id": "a", "KEY": "k", "location": {{"coordinates": [1]}},
              {JSON_EDGE_CASES},
                "location-Longitude": " 1e1 ", "location-Latitude": 2}}, {{"__id": null, "KEY": "b",
                "location-Longitude": "1d", "__system": {{"attachmentsPresent": "1"}}}}, {{}}]}}"""
        ],
        ENTRIES: [
            """{"data": {"entries": [
                {"ec5_uuid": "a",
                  "pic": "https://e.example.org/?xname=1&name=&name=a+b%C3%A9%zz#f"},
                {"ec5_uuid": "b", "pic": "http://e.example.org/#?name=x", "dataset_name": "own",
                 "p": {"latitude": "", "longitude": 1}, "q": {"latitude": " 2 ", "longitude": "3"}},
                {"ec5_uuid": "c", "pic": 5}, {"pic": "nobody.jpg"}]}}""",
            '{"data": "entries"}',
        ],
        SPECIES: [
            f'{{"results": [{{"id": 9, "photos": {photos}, "taxon": "x"}}, {{"photos": []}}]}}'
        ]
        * 2,
        LAYER: [
            make_feature_collection(
                feature(
                    f'"globalid": "g", "g__type": "own", {JSON_EDGE_CASES}',
                    extra=attachments,
                )
            ),
            make_feature_collection(
                feature('"globalid": "g", "n": null', "null"), feature()
            ),
        ],
        PUBLIC: [
            f"""{{"features": [null, {{"attributes": {{"__x": 1, "_id": "a\\r\\nb", {JSON_EDGE_CASES}}},
                "geometry": {{"paths": [[[0, 0, 5]], [[20037508.34, -1e6]]]}}}},
                {{"attributes": {{"geometry": " padded "}},
                  "geometry": {{"x": null, "y": 1}}}}]}}"""
        ],
        DETECTIONS: [
            make_feature_collection(
                feature('"layer_id": "own"', extra=', "id": 1.0'), feature()
            )
        ],
        ACCOUNTS: [
            """{"users": [
              {"user_id": "a", "last_login": "2025-05-15T23:30:00-01:00", "logins_count": 2},
                {"user_id": "b", "last_login": "2025-05-16T00:30:00+01:00"}, {"logins_count": 9},
                {"user_id": "c", "last_login": "never"}]}"""
        ],
        404: ['{"features": []}'],
    }
    page_ids = itertools.count(1)
    return [
        {
            "page_id": next(page_ids),
            "dataset_id": dataset_id,
            "pull_id": 1,
            "page_no": 2 * index + 1,
            "page_json": body,
        }
        for dataset_id, bodies in bodies_by_dataset.items()
        for index, body in enumerate(bodies)
    ]


GPX = """\ufeff<?xml version="1.0" encoding="ISO-8859-1"?>
<g:gpx xmlns:g="urn:gpx" xmlns:v="urn:vendor">
  <g:trk><g:trkseg/>
    <g:trkseg><g:trkpt lat="NaN" lon="1"/><g:trkpt lat="1" lon="2"/></g:trkseg></g:trk>
  <g:wpt lat="1e-4" lon=" +2. "><g:name> Poço </g:name><g:type>None</g:type><g:sym>a</g:sym><g:sym/>
    <g:link href="x/a.jpg"/><g:link href="b.jpg"/><g:link/><g:link href="x/a.jpg"/>
    <g:extensions><v:note> a  <b>b</b>
      c</v:note><plain> a  b </plain></g:extensions></g:wpt>
  <g:wpt lat="1,5" lon="2"/><g:rte><g:name/></g:rte>
</g:gpx>"""

KML = """<kml><Folder><Folder><Placemark><name>deep</name></Placemark></Folder>
  <Placemark><name> Poço </name><description><![CDATA[<b>x</b>]]></description>
    <ExtendedData><Data name="description"><value/></Data>
      <Data name="code"><value>007</value></Data>
      <Data><value>nameless</value></Data><attachment>x/a.jpg</attachment></ExtendedData>
    <Point><coordinates> 2,0.0001 </coordinates></Point></Placemark></Folder>
  <Placemark><MultiGeometry><Point><coordinates>1,2,x</coordinates></Point>
    <LineString><coordinates>1,2 bad 3 5,6,7</coordinates></LineString></MultiGeometry></Placemark>
  <Placemark><MultiGeometry><MultiGeometry><Point><coordinates>1,2</coordinates></Point>
    </MultiGeometry></MultiGeometry></Placemark>
</kml>"""

PATROL = """<x:patrol xmlns:x="urn:made-up/patrol"><x:comment> </x:comment><x:legs/>
  <x:legs><x:members/><x:members givenName=" A "/><x:days><x:waypoints x="1" y="inf"><x:groups>
    <x:observations><x:attributes attributeKey="k"><x:sValue>s</x:sValue><x:dValue>many</x:dValue>
      </x:attributes>
        <x:attributes attributeKey="b"><x:itemKey/><x:bValue>TRUE</x:bValue></x:attributes>
      <x:attributes><x:sValue>keyless</x:sValue></x:attributes></x:observations><x:observations/>
  </x:groups><x:groups><x:observations/></x:groups></x:waypoints></x:days></x:legs></x:patrol>"""

SESSIONS = f"""\ufeff[{{"sessionId": 1, "schemaHash": 1, "deviceId": null,
    "db": {{"uid": ""}}, "uid": "s",
    "records": [null, {{"fieldValues": {{"cto_location": {{"x": "1.50", "y": 2}},
      "location": {{"x": "?"}},
        "repeat_s1_ids": ["{"aB" * 16}"], "p/s1_s2_ids": ["{"a" * 32}"], "repeat_cto_s1_x": [],
        "s_photo": {{"filename": null}}, "s9_all": [{{"filename": "a"}}, null, "b", 1.0],
          {JSON_EDGE_CASES}}}}}]}},
    {{"uid": "track only"}}, 3]"""


def _make_uploads():
    malformed_csv = (
        '\N{BYTE ORDER MARK}a;"b;c";lon;lat;lon\r\n\r\n'
        '"x ""y""\r\nz";\\;1e1; .5 ;9;beyond\nshort\n; ;1,5;NaN\n"open'
    )
    invalid_features = [
        "3",
        '{"type": "feature"}',
        '{"type": "Feature"}',
        feature(geometry='{"coordinates": "[]"}'),
    ]
    edge_case_geojson = make_feature_collection(
        feature(JSON_EDGE_CASES, extra=', "id": 1.0'),
        feature('"_id": 1.0, "n": null', "null"),
    )
    coordinate_options = {"lon_column": "lon", "lat_column": "lat"}
    sites_csv = "site_id,site_name,longitude,latitude\n s ,first,1,2\ns,,x,2\n ,no id"
    files = [
        ("importer", "a.CSV", malformed_csv, coordinate_options),
        ("importer", "a.csv", "x,y\n1,2", coordinate_options),
        ("importer", "a.csv", "\nx\n1", {}),
        ("importer", "a.csv", "KEY,_id\n,7\nk,8", {"data_source": "ODK"}),
        (
            "importer",
            "a.csv",
            '_geolocation\n"[1,""2""]"\n"[1,2] x"\n"[1, 2]"',
            {"data_source": "KoboToolbox"},
        ),
        (
            "importer",
            "a.json",
            f'[{{{JSON_EDGE_CASES}}}, {{"lon": " 1 ", "lat": 2, "É": "\\u00a0x "}}]',
            coordinate_options,
        ),
        *(
            ("importer", "a.json", text, {})
            for text in ("[{}]", '[{"a": 1}, 2]', "{'a': 1}", '[{"a": 01}]', "null")
        ),
        ("importer", "a.json", SESSIONS, {}),
        *(
            ("importer", f"a.{ext}", text, {})
            for ext, text in (("gpx", GPX), ("kml", KML), ("xml", PATROL))
        ),
        *(
            ("importer", f"a.{ext}", "<a><b:c/></a>", {})
            for ext in ("gpx", "kml", "xml")
        ),
        ("importer", "a.kml", "<kml><Placemark/></kml>", {}),
        (
            "importer",
            "a.Zip",
            make_base64_zip(
                {
                    "d/": "",
                    "d/a.geojson": edge_case_geojson,
                    "d/../../x": "",
                    "d/a.geojson/b": "",
                }
            ),
            {},
        ),
        *(
            ("importer", "a.zip", text, {})
            for text in (make_base64_zip({}), "not base64!", None)
        ),
        *(
            ("geojson", "a.geojson", make_feature_collection(feature(), text), {})
            for text in invalid_features
        ),
        *(
            ("geojson", "a.geojson", text, {})
            for text in (
                edge_case_geojson,
                "null",
                "[NaN]",
                make_feature_collection() + "]",
            )
        ),
        ("csv", "a.csv", "\n\ncode,_id,a\nc,,1\n,,2\nd,c,\n", {"id_column": "code"}),
        ("csv", "a.csv", " \n ", {}),
        (
            "map_export",
            "a.csv",
            "name,lon,lat,attachments,alt\n Poço ,3,4,y/a.jpg|b.jpg,\nx,,1",
            {},
        ),
        *(
            ("map_export", f"a.{ext}", text, {})
            for ext, text in (("gpx", GPX), ("kml", KML), ("txt", "x"))
        ),
        ("layers", "in.ner/one.GeoJSON", edge_case_geojson, {}),
        (
            "layers",
            "two.geojson",
            make_feature_collection(
                "1", feature('"g__type": "own", "g__coordinates": null')
            ),
            {},
        ),
        ("patrol", "../a.xml", PATROL, {}),
        ("sessions", "a.json", SESSIONS, {}),
        *(
            ("tileset", "a.geojson", text, {})
            for text in (
                edge_case_geojson,
                '"text"',
                "null",
                make_feature_collection("null"),
                make_feature_collection(),
            )
        ),
        ("acoustic", "sites.CSV", sites_csv, {}),
        (
            "acoustic",
            "labels.csv",
            "site_id,label,datetime\ns ,a,\ns,a,2025-01-01 1\n,a,x",
            {},
        ),
        *(
            ("acoustic", f"{stem}.csv", None, {})
            for stem in ("deployments_sites", "sound_file_summary")
        ),
        (
            "acoustic",
            "human_readable_labels.csv",
            "label,human_readable\na,first\na,",
            {},
        ),
        ("acoustic", "notes.txt", "", {"upload_id": 2}),
        ("camera", "Level00.csv", "ID,GPSFixOK\n1,a\n,b\n1,", {}),
        ("camera", "TemplateTable.csv", "Id,Label,label\n1,a,b", {}),
        ("camera", "DataTable.csv", "Id,aB,a_b", {"upload_id": 2}),
        ("camera", "Level1.csv", "Id\n1", {"upload_id": 2}),
        *(
            ("camera", path, text, {"upload_id": 3, "target_name": "Odd 1"})
            for path, text in (
                *(("x/a", content) for content in (None, "", "again")),
                *(
                    (file_path, "AAAA")
                    for file_path in ("x//a", "./a", "x/Backups/a", "b.ZIP")
                ),
                ("c.kmz", "not base64!"),
            )
        ),
        *(
            (
                "map_export",
                "a.kmz",
                make_base64_zip(dict.fromkeys(paths, "content")),
                {},
            )
            for paths in (
                (
                    "files/../b",
                    "a-attachments/x/b",
                    "files/b",
                    "a-attachments/c",
                    "a.KML",
                ),
                ("a.csv", "files/c", "files/C"),
                ("x/a.csv", "files/d"),
            )
        ),
        ("importer", "lone.csv", 'a\n""\n"x\ry"', {}),
    ]
    return [
        {"file_id": file_id, "upload_id": 1, "channel": channel, "target_name": "odd"}
        | {"file_path": path, "file_text": text, **options}
        for file_id, (channel, path, text, options) in enumerate(files, 1)
    ]


def _make_incoming_records():
    colliding_names = [
        "a.b",
        "ab",
        "a-b",
        "ab_002",
        "_id",
        "",
        "__",
        "e\u0301",
        "é",
        "x/$y",
        LONG_QUESTION_NAME + "1",
        LONG_QUESTION_NAME + "2",
    ]
    records = [
        ("odd_1", "r", {"a": "1", "b": "2"}),
        ("odd_1", "r", {"b": "3", "a": "2"}),
        ("odd_1", None, dict.fromkeys(colliding_names, "x")),
        ("odd_1", "r", None),
        ("odd_1", "keyless", {}),
        ("odd_2", "", None),
        ("../outside", "r", None),
        ("Odd/ชื่อ", "r", dict.fromkeys(reversed(colliding_names), ' "q",\r\n\\')),
        ("Odd/ชื่อ", "r", {"ab": "", "a.b": None, 'line\n"break"': "🌳"}),
        ("odd_12", "bare", {"new": None}),
    ]
    rows = [
        {
            "seq": index << 19,
            "batch_no": index // 3,
            "table_name": table,
            "row_id": row_id,
            "cells": cells,
        }
        for index, (table, row_id, cells) in enumerate(records)
    ]
    return rows + rows[:1]


def _make_warehouse_rows():
    alert = {
        "alert_id": "a",
        "date_start_t0": "2024-02-29",
        "date_end_t0": "2024-03-01",
    }
    alert |= {"g__type": 'Po"int', "g__coordinates": " [ 1.50, 1e-5 ] "}
    rows = {
        "b": alert | {"alert_type": "second"},
        "a": alert | {"alert_type": "first", "Note": '\t"🌳"\r\n', "note": ""},
        "c": alert | {"alert_id": None},
        "d": alert | {"alert_id": "d", "date_end_t0": "2023-02-29"},
        "e": alert | {"alert_id": "e", "g__coordinates": '"[1]"'},
        "f": alert | {"alert_id": "f", "date_start_t0": "2024-2-9", "g__type": ""},
        "bare": {},
    }
    return [
        {"table_name": "odd_12", "row_id": row_id, "cells": cells}
        for row_id, cells in rows.items()
    ]


def _make_bucket_objects():
    date_fields = '"year_detec": 2024, "month_detec": "09"'
    features = [
        feature(
            f'"id": 7, {date_fields}, "day_detec": "x", "alert_type": "a_b", "count": "12"',
            "null",
        ),
        feature(
            f'"id": "7", {date_fields}, "alert_type": "a b", "area_alert_ha": 1e-5, "confidence": 0.1'
        ),
        feature('"id": "8", "grid": 1.5, "count": 9223372036854775808'),
        feature('"id": "9", "confidence": true'),
        feature('"id": ""'),
        "null",
    ]
    files = {
        "007/vector/2023/12/a_b_key.v2.GEOJSON": make_feature_collection(*features),
        "7/vector/2023/11/early.geojson": make_feature_collection(features[0]),
        "7/vector/2024/1/list.geojson": "[]",
        "7/vector/2024/1/bare.geojson": "{}",
        "7/vector/2024/1/deeper/a.geojson": make_feature_collection(),
        "7/raster/2024/1/a.tif": None,
    }
    return [
        {"object_path": path, "size_bytes": 1, "md5_base64": "?", "file_text": text}
        for path, text in files.items()
    ]


def _make_alert_history():
    columns = [
        "territory_id",
        "alert_year",
        "alert_month",
        "total_alerts",
        "confidence",
        "description_alerts",
    ]
    rows = [
        ("007", "2024", "09", None, "1.0", "a_b"),
        ("7", "2024", "9", "2", "1", "a_b"),
        ("7", "2024", "9", "3", None, "a b"),
        ("7", "2024", "9", "3", "0.1", ""),
        ("7", "40000", "9", "3", None, None),
        ("7", "2025", "1", "3", "NaN", None),
        ("8", "2023", "12", None, None, None),
    ]
    return [{"seq": seq, **dict(zip(columns, row))} for seq, row in enumerate(rows)]


def _make_forest_alerts():
    points = [
        (0.00005, 1.0),
        (-0.00005, 1.0),
        (0.5, float("nan")),
        (0.0, 179.9999),
        (89.999, 10.0),
    ]
    rows = [(*point, "2025-02-15") for point in points]
    rows += [
        (0.5, 0.5, day)
        for day in ("2025-02-14", "2025-02-30", "2025-2-1", "2025-02-01 ")
    ]
    return [
        {
            "seq": seq,
            "dataset_id": FOREST,
            "latitude": lat,
            "longitude": lon,
            "alert_date": day,
        }
        for seq, (lat, lon, day) in enumerate(rows)
    ]


def _make_field_documents():
    tag_keys = [
        "createdAt",
        "created_at_2",
        "created-at",
        "aB",
        "a_b",
        LONG_QUESTION_NAME + "X",
        LONG_QUESTION_NAME + "Y",
        "",
    ]
    urls = ["x/PHOTO/audio/a", "x/audio/b.c", None, "x/kept.old", "x/audio/b.c"]
    attachments = [None, *({"url": url, "http_status": None} for url in urls)]
    observations = [
        {"doc_id": "a", "lon": 1.0, "attachments": [{"url": "x/superseded"}]},
        {
            "doc_id": "a",
            "lon": 1.0,
            "tags": dict.fromkeys(tag_keys),
            "attachments": attachments,
        },
        {
            "doc_id": "date line",
            "lon": -179.9999,
            "lat": 0.0,
            "created_at": "2025-03-17T00:00:00Z",
        },
        {
            "doc_id": "pole",
            "lon": -170.0,
            "lat": 89.999,
            "created_at": "2025-02-15",
            "version_id": "v",
        },
    ]
    points = [
        {"latitude": 1e-5, "longitude": 12345678.9},
        None,
        {"latitude": 1.0, "fix_time": "x"},
    ]
    tracks = [{"doc_id": "a", "locations": points}, {"doc_id": "b"}]
    common_fields = {"dataset_id": MAPPING, "preset_doc_id": "p"}
    return {
        "field_observations": [
            row | common_fields | {"seq": seq} for seq, row in enumerate(observations)
        ],
        "field_tracks": [
            row | common_fields | {"seq": seq} for seq, row in enumerate(tracks)
        ],
    }


def make_edge_case_rows():
    """Return edge-case rows keyed by table name. Columns omitted from a row are null."""
    attachment_paths = ["kept.png", "kept.jpg", "superseded.jpg", "sub/a.jpg", "Kept"]
    lake_paths = [f"odd_10/attachments/{path}" for path in attachment_paths] + [
        "a.b/c",
        ".hidden",
        "odd_10/icons/x.svg",
    ]
    tables = {
        "datasets": _make_datasets(),
        "api_pages": _make_pages(),
        "upload_files": _make_uploads(),
        "incoming_records": _make_incoming_records(),
        "warehouse_rows": _make_warehouse_rows(),
        "bucket_objects": _make_bucket_objects(),
        "alert_history": _make_alert_history(),
        "forest_alerts": _make_forest_alerts(),
        **_make_field_documents(),
        "posted_alerts": [
            {"project_key": "a/b", "source_id": source_id}
            for source_id in (None, "d", "d", " a")
        ],
        "lake_files": [
            {"file_path": path, "size_bytes": 131072} for path in lake_paths
        ],
    }
    timestamps = dict.fromkeys(["landed_at", "listed_at", "modified_at"], LANDED_AT)
    return {name: [timestamps | row for row in rows] for name, rows in tables.items()}
