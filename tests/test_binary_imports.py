"""Tests for workbook, shapefile and GeoPackage imports, using hand-built synthetic files."""

import base64
import json
import sqlite3
import struct
import sys
from collections import defaultdict
from contextlib import closing

import pyarrow as pa
import pytest
from pyspark import TaskContext

from fieldlake.functions import xml_paths as xml
from fieldlake.plans.binary_imports import binary_layer_import, spreadsheet_import
from fieldlake.run import Run
from fieldlake.sources import archives, binary_layers, geopackages, shapefiles
from fieldlake.sources.landing import Landing
from fieldlake.sources.plain_files import to_binary_uploads, read_uploads
from fieldlake.sources.spreadsheets import read_spreadsheets
from tests.awkward_rows import make_base64_zip
from tests.support import write_landing_tables, read_latest_rows

SHEET_XML = """
    <row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c>
      <c r="D1" t="inlineStr"><is><t>seen</t></is></c><c r="E1" t="str"><v>seen</v></c></row>
    <row r="2"><c r="A2" t="str"><f>B1</f><v> a </v></c><c r="B2"><v>9.0</v></c>
      <c r="C2" s="2"><v>1.5E-4</v></c>
      <c r="D2" s="1"><v>45351.5</v></c><c r="E2" t="e"><v>#DIV/0!</v></c></row>
    <row r="4"><c r="C4" t="b"><v>0</v></c><c r="D4" s="3"><v>45352</v></c>
      <c r="E4" s="1"><v>45352</v></c></row>
    <row r="9"><c r="AA9" s="1"/></row>"""
SHARED_STRINGS_XML = (
    "<sst><si><t> name </t></si><si><r><t>de</t></r><r><t>pth</t></r></si></sst>"
)
STYLES_XML = """<styleSheet><numFmts><numFmt numFmtId="164" formatCode='[Red]0.0" m"'/>
    <numFmt numFmtId="165" formatCode="dd/mm/yyyy"/></numFmts><cellXfs><xf numFmtId="0"/>
    <xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""

CLOCKWISE_RING = [[0.0, 0.0], [0.0, 4.0], [4.0, 4.0], [0.0, 0.0]]
HOLE_RING = [[1.0, 2.0], [2.0, 3.0], [1.0, 3.0], [1.0, 2.0]]


def run_import(job, spark, tmp_path, files):
    common_fields = {"upload_id": 1, "target_name": "Field Plots"}
    uploads = [
        common_fields | {"file_id": file_id, "file_path": path, "file_base64": encoded}
        for file_id, (path, encoded) in enumerate(files, 1)
    ]
    run = Run(
        spark,
        job.__name__,
        write_landing_tables(tmp_path / "in", binary_uploads=uploads),
        str(tmp_path / "out"),
    )
    rows = sorted(job(spark, run.landing, run.destination).collect())
    reject_reasons = {
        row["file_id"]: row["fault"]
        for row in read_latest_rows(run.folder("quarantine", "rejects"))
    }
    return rows, reject_reasons, run.warehouse.table("field_plots")


def get_file_features(rows, file_id):
    """Return a file's features as dicts, asserting they are numbered consecutively from 1."""
    features = defaultdict(dict)
    for row in rows:
        if row.file_id == file_id:
            features[row.feature_no][row.field] = row.value
    assert list(features) == list(range(1, len(features) + 1))
    return list(features.values())


def drawn(geometry_type, coordinates):
    return {
        "g__type": geometry_type,
        "g__coordinates": json.dumps(coordinates, separators=",:"),
    }


def workbook(rows_xml, sheets=1):
    return make_base64_zip(
        {
            "xl/workbook.xml": f"<workbook><sheets>{'<sheet/>' * sheets}</sheets></workbook>",
            "xl/worksheets/sheet1.xml": f"<worksheet><sheetData>{rows_xml}</sheetData></worksheet>",
            "xl/sharedStrings.xml": SHARED_STRINGS_XML,
            "xl/styles.xml": STYLES_XML,
        }
    )


def test_spreadsheet_import_parses_cells_and_rejects_invalid_workbooks(spark, tmp_path):
    workbooks = [
        workbook(SHEET_XML),
        workbook(SHEET_XML, sheets=2),
        workbook("<row><c><v>1</v></c></row>"),
        "AAAA",
        None,
    ]
    rows, reject_reasons, table_df = run_import(
        spreadsheet_import,
        spark,
        tmp_path,
        [("a.XLSX", encoded) for encoded in workbooks],
    )
    assert [row.field for row in rows] == [
        " name ",
        "Unnamed: 1",
        "depth",
        "seen",
        "seen.1",
    ] * 3
    assert [row.value for row in rows] == [
        *("a", "9", "0.00015", "2024-02-29 12:00:00", None),
        *[None] * 5,
        *(None, None, "False", "2024-03-01 00:00:00", "2024-03-01"),
    ]
    assert reject_reasons == {
        2: "several_sheets",
        3: "no_data_rows",
        4: "malformed",
        5: "malformed",
    }
    assert dict(table_df.select("_id", "depth").collect()) == {
        "1": "0.00015",
        "2": None,
        "3": "False",
    }


def test_reads_workbook_from_plain_file(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(base64.b64decode(workbook(SHEET_XML)))
    uploads_df = to_binary_uploads(read_uploads(spark, str(tmp_path), "plots"))
    assert (
        spreadsheet_import(spark, Landing(spark, binary_uploads=uploads_df)).count()
        == 15
    )


@pytest.fixture
def few_objects(monkeypatch):
    """Fail any task that accumulates too many Python objects while parsing XML."""
    original_rename = xml.with_local_name
    min_blocks = [sys.maxsize]

    def check_memory_and_rename(element):
        if element.tag == "row":
            # Arrow imports pandas for its first array, which must not count as memory growth.
            pa.array([])
            allocated_blocks = sys.getallocatedblocks()
            min_blocks[0] = min(min_blocks[0], allocated_blocks)
            if allocated_blocks - min_blocks[0] > 100_000:
                raise MemoryError("Parsed XML piles up.")
        return original_rename(element)

    monkeypatch.setattr(xml, "with_local_name", check_memory_and_rename)


def make_numbered_rows(count):
    return "".join(
        f"<row>{f'<c><v>{n}</v></c>' * 20}</row>" for n in range(100, 100 + count)
    )


@pytest.mark.parametrize("files, rows", [(200, 25), (1, 5000)])
def test_python_memory_is_bounded_for_many_or_large_workbooks(
    files, rows, spark, few_objects
):
    # Uploads that share a file_id are processed by the same task.
    uploads_df = spark.createDataFrame(
        [
            (1, f"{n}.xlsx", None, workbook(make_numbered_rows(rows)))
            for n in range(files)
        ],
        "file_id long, file_path string, file_uri string, file_text string",
    )
    row_counts = (
        read_spreadsheets(uploads_df).groupBy("row_no", "values").count().collect()
    )
    assert sorted(row_counts) == [
        (n, [str(100 + n)] * 20, files) for n in range(1, rows)
    ]


def test_python_memory_is_bounded_for_batch_of_xml_documents(spark, few_objects):
    xml_df = spark.range(200, numPartitions=1).selectExpr(
        f"'<a>{make_numbered_rows(25)}</a>' AS text"
    )
    extractor = xml.extract_each("row/c", xml.record(value=xml.text()))
    parsed_rows = xml_df.select(xml.from_xml("text", extractor)["value"]).collect()
    assert (
        parsed_rows == [([str(n) for n in range(100, 125) for _ in range(20)],)] * 200
    )


def test_streaming_list_reader_matches_exact_path_and_requires_well_formed_xml():
    read = xml.streaming_list_reader("b/c", xml.text()).read
    nested = b'<a xmlns:x="y"><c>0</c><x:b><c>1<c>2</c></c> <d><c>3</c></d></x:b><b><c/></b></a>'
    assert read(nested).to_pylist() == [["12", ""]]
    assert read(b"<a/>").to_pylist() == [[]]
    for malformed in (b"", b"<a><b>" + b"<c>1</c>" * 20_000, b"<a/><a/>"):
        assert read(malformed).to_pylist() == [None]


def pack_doubles(points, byte_order="<"):
    return b"".join(
        struct.pack(f"{byte_order}{len(point)}d", *point) for point in points
    )


def shapes(*records):
    framed = [
        struct.pack(">2i", number, len(rec) // 2) + rec
        for number, rec in enumerate(records, 1)
    ]
    return struct.pack(">i96x", 9994) + b"".join(framed)


def index(record_count):
    return struct.pack(">i96x", 9994) + bytes(8 * record_count)


def make_multipart_shape(shape_type, *parts):
    offsets = [sum(map(len, parts[:i])) for i in range(len(parts) + 1)]
    return struct.pack(
        f"<i32x2i{len(parts)}i", shape_type, len(parts), offsets[-1], *offsets[:-1]
    ) + pack_doubles(sum(parts, []))


def make_dbf_table(*rows):
    fields = [
        (b"name", b"C", 6),
        (b"stems", b"N", 3),
        (b"seen", b"D", 8),
        (b"wet", b"L", 1),
    ]
    descriptors = (
        b"".join(struct.pack("<11sc4xB15x", *field) for field in fields) + b"\r"
    )
    return (
        struct.pack("<B3xIHH20x", 3, len(rows), 32 + len(descriptors), 19)
        + descriptors
        + b"".join(rows)
    )


def make_geopackage():
    line_blob = (
        b"GP\0\x03"
        + bytes(36)
        + struct.pack(">BII", 0, 1002, 2)
        + pack_doubles([[1, 2, 3], [4, 5, 6]], ">")
    )
    multipoint_blob = (
        b"GP\0\x01"
        + bytes(4)
        + struct.pack("<BIIBI", 1, 4, 1, 1, 1)
        + pack_doubles([[7, 8]])
    )
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript(
            """CREATE TABLE gpkg_geometry_columns (table_name, column_name);
               INSERT INTO gpkg_geometry_columns VALUES ('trails', 'geom'), ('w"ells', 'shape');
               CREATE TABLE gpkg_contents (table_name, data_type);
               INSERT INTO gpkg_contents
                   VALUES ('w"ells', 'features'), ('lookup', 'attributes'), ('trails', 'features');
               CREATE TABLE trails (fid INTEGER PRIMARY KEY, geom, km, note);
               CREATE TABLE "w""ells" (fid INTEGER PRIMARY KEY, shape);
               CREATE TABLE lookup (code); INSERT INTO lookup VALUES (1);"""
        )
        conn.execute(
            "INSERT INTO trails VALUES (1, NULL, 0, 'unplaced'), (2, ?, 1.5, NULL)",
            [line_blob],
        )
        conn.execute('INSERT INTO "w""ells" VALUES (1, ?)', [multipoint_blob])
        conn.commit()
        return conn.serialize()


def test_geopackage_booleans_are_distinguished_from_integers(spark, tmp_path):
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.deserialize(make_geopackage())
        conn.executescript("""ALTER TABLE trails ADD open BOOLEAN DEFAULT 1;
               ALTER TABLE trails ADD paved boolean DEFAULT 0;
               ALTER TABLE trails ADD signed BOOLEAN;
               ALTER TABLE trails ADD bridges INTEGER DEFAULT 1;""")
        files = [("trails.gpkg", base64.b64encode(conn.serialize()).decode())]
    rows, _, _ = run_import(binary_layer_import, spark, tmp_path, files)
    properties = get_file_features(rows, 1)[1]
    actual = [properties.get(name) for name in ("open", "paved", "signed", "bridges")]
    assert actual == ["true", "false", None, "1"]


def test_imports_shapefiles_and_geopackages(spark, tmp_path):
    point_record = struct.pack("<i2d", 1, 5e-5, 1e16)
    shp = shapes(
        make_multipart_shape(5, CLOCKWISE_RING, HOLE_RING, CLOCKWISE_RING),
        bytes(4),
        point_record,
        make_multipart_shape(3, HOLE_RING),
    )
    dbf = make_dbf_table(
        " roça 00720240229T".encode(), b"*".ljust(19), b" roca  ***00000000?", b" " * 19
    )
    plain_files = [
        ("a.shp", shp),
        ("a.DBF", dbf),
        ("b.shp", shp),
        ("c.gpkg", make_geopackage()),
        ("d.gpkg", b"broken"),
        ("a.cpg", b"UTF-8"),
        ("a.shx", index(4)),
    ]
    complete_shapefile = {"e.dbf": dbf, "e.shx": index(4), "e.shp": shp}
    zip_contents = [
        {"first.gpkg": make_geopackage()} | complete_shapefile | {"f.shp": shp},
        complete_shapefile | {"e.shp": shp[:-8]},
        {"alone.shp": shp, "a.gpkg": make_geopackage(), "b.gpkg": b"never read"},
        {"a.txt": ""},
        complete_shapefile | {"e.shp": shapes(point_record), "e.shx": index(1)},
        {"e.shp": shp, "e.shx": index(4)},
        {"e.shp": shapes(point_record), "e.shx": index(1)},
    ]
    files = [
        (path, base64.b64encode(content).decode()) for path, content in plain_files
    ]
    files += [("packed.zip", make_base64_zip(members)) for members in zip_contents]
    rows, reject_reasons, table_df = run_import(
        binary_layer_import, spark, tmp_path, files
    )

    attributes = {"name": "roça", "stems": "7", "seen": "2024-02-29", "wet": "true"}
    point = {"g__type": "Point", "g__coordinates": "[0.00005,10000000000000000.0]"}
    first, *others = get_file_features(rows, 1)
    assert (
        first
        == drawn("MultiPolygon", [[CLOCKWISE_RING, HOLE_RING], [CLOCKWISE_RING]])
        | attributes
    )
    assert others == [point | {"name": "roca"}, drawn("LineString", HOLE_RING)]
    # Without a .cpg file, the same bytes are decoded as ISO-8859-1.
    assert get_file_features(rows, 8) == [first | {"name": "roÃ§a"}, *others]
    trail = drawn("LineString", [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]])
    assert (
        get_file_features(rows, 10)
        == get_file_features(rows, 4)
        == [
            drawn("MultiPoint", [[7.0, 8.0]]) | {"__geopackage_layer": 'w"ells'},
            trail | {"km": "1.5", "__geopackage_layer": "trails"},
        ]
    )
    assert get_file_features(rows, 14) == [point]
    expected_reasons = {3: "no_index_file", 11: "no_features", 13: "null_shape"}
    assert reject_reasons == expected_reasons | dict.fromkeys((5, 9, 12), "malformed")
    ignored = read_latest_rows(
        tmp_path / "out/reports/binary_layer_import/ignored_datasets"
    )
    assert sorted(tuple(row.values()) for row in ignored) == [
        (8, "f.shp"),
        (8, "first.gpkg"),
        (10, "alone.shp"),
        (10, "b.gpkg"),
    ]
    assert table_df.count() == 3


def test_rejects_upload_when_dataset_exceeds_max_value_size(
    spark, tmp_path, monkeypatch
):
    geopackage = make_wells_geopackage([(make_point_blob(0), "x" * 5_000_000)])
    for module in (archives, binary_layers):
        monkeypatch.setattr(module, "LONGEST_VALUE_BYTES", len(geopackage) - 1)
    (tmp_path / "a").write_bytes(geopackage)
    files = [
        (1, 1, "a.gpkg", f"file:{tmp_path}/a", None),
        (
            2,
            2,
            "a.zip",
            None,
            make_base64_zip({"a.gpkg": geopackage, "b.gpkg": make_geopackage()}),
        ),
    ]
    schema = "file_id long, upload_id long, file_path string, file_uri string, file_text string"
    features_df, _ = binary_layers.read_binary_layers(
        spark.createDataFrame(files, schema)
    )
    assert dict(features_df.select("file_id", "fault").collect()) == {
        1: "too_large",
        2: "too_large",
    }


def make_point_blob(x, flags=1):
    return b"GP\0" + struct.pack("<B4xBI2d", flags, 1, 1, x, 0)


def make_wells_geopackage(rows):
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript(
            """CREATE TABLE gpkg_geometry_columns (table_name, column_name);
               INSERT INTO gpkg_geometry_columns VALUES ('wells', 'geom');
               CREATE TABLE gpkg_contents AS SELECT 'wells' AS table_name, 'features' AS data_type;
               CREATE TABLE wells (fid INTEGER PRIMARY KEY, geom, depth);"""
        )
        conn.executemany("INSERT INTO wells VALUES (NULL, ?, ?)", rows)
        conn.commit()
        return conn.serialize()


@pytest.mark.parametrize("ending", ["gpkg", "shp"])
def test_large_file_is_decoded_by_multiple_tasks(spark, monkeypatch, ending):
    def encode_partition_id_as_point(_):
        return {"type": "Point", "coordinates": [TaskContext.get().partitionId(), 0]}

    if ending == "gpkg":
        module, read = geopackages, geopackages.read_geopackages
        files = {"a.gpkg": make_wells_geopackage([(make_point_blob(0), 1)] * 3000)}
    else:
        module, read = shapefiles, shapefiles.read_shapefiles
        files = {
            "a.shp": shapes(*[bytes(4)] * 3000),
            "a.dbf": make_dbf_table(*[b" " * 19] * 3000),
        }
        files["a.shx"] = index(3000)
    monkeypatch.setattr(module, "_geometry", encode_partition_id_as_point)
    files_df = spark.createDataFrame(
        [(1, 0, "a", *file) for file in files.items()],
        "file_id long, member_no int, layer_path string, path string, content binary",
    )
    partition_sizes = [
        row["count"] for row in read(files_df).groupBy("geometry").count().collect()
    ]
    assert sum(partition_sizes) == 3000 and len(partition_sizes) > 1


def test_feature_numbering_and_rejection_span_all_geopackage_row_ranges(
    spark, tmp_path
):
    empty_point = make_point_blob(0, flags=0b10001)
    infinity = float("inf")
    valid_rows = [
        ((make_point_blob(i), None, empty_point)[i % 3], i) for i in range(1500)
    ]
    # One synthetic last row per file; all but the first are deliberately corrupt.
    last_rows = [
        (empty_point, infinity),
        (make_point_blob(0)[:-4], 1),
        (7, 1),
        (make_point_blob(0), infinity),
    ]
    files = [
        ("a.gpkg", base64.b64encode(make_wells_geopackage([*valid_rows, row])).decode())
        for row in last_rows
    ]
    rows, reject_reasons, _ = run_import(binary_layer_import, spark, tmp_path, files)
    assert {row.file_id for row in rows} == {1}
    assert [
        (feature["g__coordinates"], feature["depth"])
        for feature in get_file_features(rows, 1)
    ] == [(f"[{i}.0,0.0]", str(i)) for i in range(0, 1500, 3)]
    assert reject_reasons == dict.fromkeys((2, 3, 4), "malformed")
