"""Test that chunked reads match whole-file reads. All test data is synthetic."""

import csv
import io
import json
import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from fieldlake.plans.downloads import warehouse_download, warehouse_restore
from fieldlake.plans.layered_datasets import layered_dataset_union
from fieldlake.plans.tabular_uploads import tabular_points
from fieldlake.plans.tilesets import tileset_source_export
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources import pieces, xml_documents
from fieldlake.sources.csv_files import read_csv, read_sniffed_csv
from fieldlake.sources.geojson import split_into_chunks, read_geojson, validate_geojson
from fieldlake.sources.gpx import read_gpx
from fieldlake.sources.json_files import read_json_records
from fieldlake.sources.kml import read_kml
from fieldlake.sources.landing import Landing
from fieldlake.sources.patrols import read_patrols
from fieldlake.sources.plain_files import read_uploads
from tests.awkward_rows import make_feature_collection, feature
from tests.models.common import uploads
from tests.support import write_landing_tables, write_files, versions, read_latest_rows

FILE_SCHEMA = "file_id long, file_text string, file_uri string"


@pytest.fixture
def both_ways(spark, tmp_path):
    """Return a factory for two DataFrames of the same texts: one inline, one by file URI."""

    def make_dfs(texts):
        write_files(tmp_path, {f"_{i}": text.encode() for i, text in enumerate(texts)})
        inline_rows = [(i, text, None) for i, text in enumerate(texts)]
        uri_rows = [(i, None, f"file:{tmp_path}/_{i}") for i in range(len(texts))]
        return spark.createDataFrame(inline_rows, FILE_SCHEMA), spark.createDataFrame(
            uri_rows, FILE_SCHEMA
        )

    return make_dfs


def collect_sorted_rows(df, *sort_columns):
    return df.orderBy("file_id", *sort_columns).drop("file_uri", "written_at").collect()


@pytest.mark.parametrize(
    ("read", "piece_bytes"), [(read_csv, 1), (read_sniffed_csv, 11)]
)
def test_chunked_csv_read_matches_inline_read(
    both_ways, monkeypatch, read, piece_bytes
):
    rng = random.Random(piece_bytes)
    tokens = [*'""",,;\n\n\ra é', "\r\n", '","']
    texts = ["".join(rng.choices(tokens, k=rng.randrange(70))) for _ in range(300)]
    texts += [
        "",
        "\ufeff",
        " \n \n",
        "\n\na;b\n1;2",
        "a,b\n",
        '\ufeff"a\nb",c\n1,"never\nclosed\n',
    ]
    dfs = both_ways(texts)
    monkeypatch.setattr(pieces, "PIECE_BYTES", piece_bytes)
    header = F.when(F.col("fault").isNull(), F.col("header"))
    inline_rows, chunked_rows = (
        collect_sorted_rows(read(df).withColumn("header", header), "row_no")
        for df in dfs
    )
    assert [row.asDict() for row in chunked_rows] == [
        row.asDict() for row in inline_rows
    ]
    assert {row.fault for row in inline_rows} >= {None, "empty_file", "no_data_rows"}


def test_multiline_csv_is_read_in_parallel(both_ways, monkeypatch):
    rows = [[str(i), f'line\n"{i}",\r\nend' * (i % 4)] for i in range(20_000)]
    csv.writer(buffer := io.StringIO()).writerows([["id", "note"], *rows])
    _, uri_df = both_ways([buffer.getvalue()])
    monkeypatch.setattr(pieces, "PIECE_BYTES", 10_000)
    actual = collect_sorted_rows(
        read_csv(uri_df).withColumn("task", F.spark_partition_id()), "row_no"
    )
    assert [(row.row_no, row["values"]) for row in actual] == list(enumerate(rows, 1))
    assert (
        len({row.task for row in actual})
        == uri_df.sparkSession.sparkContext.defaultParallelism
    )


def test_line_numbers_are_preserved_across_chunks(both_ways, monkeypatch):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a", "é", "\n", "\r\n", "\r"], k=size))
        for size in range(60)
    ]
    expected = [
        (file_id, line_no, line.removesuffix("\n").removesuffix("\r"))
        for file_id, text in enumerate(texts)
        for line_no, line in enumerate(io.StringIO(text, newline="\n"), 1)
    ]
    dfs = both_ways([*texts[:-1], "\ufeff" + texts[-1]])
    monkeypatch.setattr(pieces, "PIECE_BYTES", 2)
    for files_df in dfs:
        assert (
            collect_sorted_rows(pieces.read_lines(files_df).drop("fault"), "line_no")
            == expected
        )


@pytest.mark.parametrize(
    ("read", "ending", "order"),
    [
        (read_gpx, "gpx", "feature_no"),
        (read_kml, "kml", "feature_no"),
        (partial(read_kml, points_only=True), "kml", "feature_no"),
        (read_patrols, "xml", "written_at"),
    ],
)
def test_chunked_xml_read_matches_inline_read(
    both_ways, tables, monkeypatch, read, ending, order
):
    dfs = both_ways(
        [upload["file_text"] or "" for upload in uploads(tables, None, ending)]
    )
    monkeypatch.setattr(xml_documents, "RECORDS_PER_INSTALMENT", 2)
    inline_rows, chunked_rows = (
        [
            (row.file_id, row.fault or row.asDict())
            for row in collect_sorted_rows(read(files_df), order)
        ]
        for files_df in dfs
    )
    assert chunked_rows == inline_rows and len(inline_rows) > 50


def test_chunked_geojson_validation_and_read_match_inline(
    both_ways, tables, monkeypatch
):
    valid = feature(r'"note": "é ] , \" \\", "features": [1.50, {"type": "x"}]')
    null_geometry = feature('"n": 1', "null")
    rng = random.Random(3)
    valid_collection = make_feature_collection(valid, null_geometry, valid)
    # All but the first few are intentionally invalid.
    texts = [
        "\ufeff" + valid_collection,
        f'{{"features": [1, 2], "f\\u0065atures": [{valid}, {valid}], "type": "FeatureCollection"}}',
        f'{{"type": "FeatureCollection", "features": [{valid}, {valid}], "bbox": [1, 2, 3, 4]}}',
        f'{{"type": "FeatureCollection", "features": [{valid}, {valid}], "features": null}}',
        f'{{"type": "FeatureCollection", "features": [{valid}, {valid}], "type": "Other"}}',
        f'{{"type": "FeatureCollection", "features": [{valid}] 5 [{valid}]}}',
        make_feature_collection(valid, valid, "7", "{}"),
        make_feature_collection("7", valid, "{]"),
        make_feature_collection(valid, " " * 20),
        make_feature_collection(" " * 20, valid),
        make_feature_collection(),
        valid_collection + valid_collection,
        valid_collection[:-30],
        "",
    ]
    for pos in rng.choices(range(len(valid_collection)), k=300):
        texts.append(
            valid_collection[:pos]
            + rng.choice(["", *'"\\[]{},: '])
            + valid_collection[pos + 1 :]
        )
    texts += [upload["file_text"] or "" for upload in uploads(tables, None, ".geojson")]
    inline_df, uri_df = both_ways(texts)
    monkeypatch.setattr(pieces, "PIECE_BYTES", 13)
    validation_results = collect_sorted_rows(validate_geojson(inline_df))
    assert collect_sorted_rows(validate_geojson(uri_df)) == validation_results
    assert [row.features for row in validation_results[:4]] == [3, 2, 2, None]
    assert collect_sorted_rows(
        read_geojson(uri_df), "feature_no"
    ) == collect_sorted_rows(read_geojson(inline_df), "feature_no")
    assert split_into_chunks(uri_df.filter("file_id = 0")).count() == 3


@pytest.mark.parametrize("read", [layered_dataset_union, tileset_source_export])
def test_job_results_match_for_inline_and_chunked_geojson(
    spark, tmp_path, monkeypatch, read
):
    features = [feature(f'"n": {i}', *["null"] * (i % 9 < 5)) for i in range(40)]
    content = make_feature_collection(*features).encode()
    files = {
        "a.geojson": content,
        "b.geojson": content,
        "cut_short.geojson": content[:-40],
    }
    input_dir = str(write_files(tmp_path / "in", files))
    inline_df = read_uploads(spark, input_dir, "plots")
    monkeypatch.setattr(pieces, "PIECE_BYTES", 150)
    uri_df = read_uploads(spark, input_dir, "plots")
    assert uri_df.filter("file_text IS NOT NULL").isEmpty()
    inline_rows, chunked_rows = (
        read(spark, Landing(spark, upload_files=df)).collect()
        for df in (inline_df, uri_df)
    )
    assert sorted(chunked_rows) == sorted(inline_rows) and len(inline_rows) >= 80


def session(index):
    values = {"location": {"x": index, "y": 1.5}, "note": 'é ] , " \\'}
    envelope = {
        "sessionId": 1,
        "schemaHash": "h",
        "deviceId": "d",
        "db": {"uid": f"s{index}"},
    }
    return envelope | {"records": [{"fieldValues": values}]}


def test_json_array_is_read_in_parallel(both_ways, monkeypatch):
    _, uri_df = both_ways([json.dumps([{"n": i} for i in range(20_000)])])
    monkeypatch.setattr(pieces, "PIECE_BYTES", 5_000)
    actual = collect_sorted_rows(
        read_json_records(uri_df).withColumn("task", F.spark_partition_id()), "row_no"
    )
    assert [(row.row_no, *row["values"]) for row in actual] == [
        (i + 1, str(i)) for i in range(20_000)
    ]
    assert (
        len({row.task for row in actual})
        == uri_df.sparkSession.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("read", [tabular_points])
def test_job_results_match_for_inline_and_chunked_json_arrays(
    spark, tmp_path, monkeypatch, read
):
    table = json.dumps(
        [{"x": i, "y": 1, f"k{i // 9}": "v"} for i in range(40)]
    ).encode()
    backup = json.dumps([session(i) for i in range(40)]).encode()
    files = {
        "a.json": table,
        "b.JSON": backup,
        "cut_short.json": backup[:-40],
        "c.jpg": b"\xff]",
    }
    input_dir = str(write_files(tmp_path / "in", files))
    coord_columns = {"lon_column": "x", "lat_column": "y"}
    inline_df = read_uploads(spark, input_dir, "plots", **coord_columns)
    monkeypatch.setattr(pieces, "PIECE_BYTES", 150)
    uri_df = read_uploads(spark, input_dir, "plots", **coord_columns)
    assert uri_df.filter("file_text IS NOT NULL").isEmpty()
    inline_rows, chunked_rows = (
        read(spark, Landing(spark, upload_files=df)).collect()
        for df in (inline_df, uri_df)
    )
    assert sorted(chunked_rows) == sorted(inline_rows) and len(inline_rows) >= 40


def test_importer_reads_large_files_in_chunks(main, spark, tmp_path, monkeypatch):
    waypoint_template = (
        '<waypoints id="{}" x="1" y="2"><groups><observations/></groups></waypoints>'
    )
    waypoints = "".join(map(waypoint_template.format, range(300)))
    files = {
        "a.csv": ("_id;n\n" + "".join(f'r{i};"{i}\n"\n' for i in range(500))).encode(),
        "b.xml": f'<patrol xmlns="x/patrol"><legs><days>{waypoints}</days></legs></patrol>'.encode(),
        "d.geojson": make_feature_collection(
            *(feature(f'"n": {i}') for i in range(200))
        ).encode(),
        "e.json": json.dumps([{"_id": f"j{i}", "n": i} for i in range(150)]).encode(),
        "f.json": json.dumps([session(i) for i in range(50)]).encode(),
        "c.csv": "site\nSão João\n".encode("cp1252") * 100,
    }
    monkeypatch.setattr(pieces, "PIECE_BYTES", 1000)
    assert (
        main(
            "dataset_import",
            "--files",
            write_files(tmp_path / "in", files),
            "--target",
            "t",
        )
        == 0
    )
    assert Warehouse(spark, str(tmp_path / "out/warehouse")).tables().collect() == [
        ("t", 1200)
    ]
    (rejected,) = read_latest_rows(tmp_path / "out/quarantine/dataset_import/rejects")
    assert rejected["fault"] == "not_utf8"
    (parsed_path,) = tmp_path.glob("out/lake/**/b_parsed.geojson")
    features = json.loads(parsed_path.read_bytes())["features"]
    assert [int(feat["properties"]["waypoint_id"]) for feat in features] == list(
        range(300)
    )


def test_restore_recovers_all_tables_and_is_idempotent(spark, tmp_path):
    edge_cases = {
        "a.b": ' "x",\r\n\\ 😀 ',
        "A.b": "\ufeff",
        "line\nbreak": "1",
        "blank": "",
        "void": None,
    }
    cells_by_key = {
        ("_hidden", "2"): edge_cases,
        ("_hidden", "10"): {},
        ("a/b %2F", "x"): {"n": "007"},
    }
    rows = [
        {"table_name": key[0], "row_id": key[1], "cells": cells}
        for key, cells in cells_by_key.items()
    ]
    warehouse_download(
        spark,
        write_landing_tables(tmp_path / "in", warehouse_rows=rows),
        str(tmp_path / "old"),
    )
    download_dir = (
        versions(tmp_path / "old/exports/warehouse_download/tables")[-1] / "tables"
    )
    # Synthetic files that warehouse_download would never produce.
    extra_files = {
        "own.CSV": b"_id,a,b\n2,x,y\n,,z\n",
        "latin.csv": b"a\n\xe3\n",
        "notes.txt": b"a\n1",
    }
    write_files(download_dir, extra_files)

    for _ in range(2):
        restored_cells = warehouse_restore(
            spark, str(download_dir), str(tmp_path / "new")
        ).collect()
    assert sorted(restored_cells) == sorted(
        [
            ("_hidden", "2", 2, *cell)
            for cell in (edge_cases | {"_id": "2"}).items()
            if cell[1]
        ]
        + [
            ("_hidden", "10", 1, "_id", "10"),
            ("own", "2", 2, "_id", "2"),
            ("own", "2", 2, "b", "z"),
        ]
        + [("a/b %2F", "x", 1, "_id", "x"), ("a/b %2F", "x", 1, "n", "007")]
    )
    assert read_latest_rows(tmp_path / "new/warehouse/rows") == []
    assert Warehouse(spark, str(tmp_path / "new/warehouse")).table(
        "_hidden"
    ).columns == ["_id", *sorted(edge_cases)]
    rejected = read_latest_rows(tmp_path / "new/quarantine/warehouse_restore/rejects")
    assert dict(row.values() for row in rejected) == {
        "latin.csv": "not_utf8",
        "notes.txt": "not_csv",
    }


def test_bundle_with_non_utf8_table_is_rejected_without_reserving_target_name(
    main, spark, tmp_path
):
    table_names = (
        "deployments",
        "human_readable_labels",
        "labels",
        "sound_file_summary",
    )
    bundle = {f"{name}.csv": b"deployment_id\n1\n" for name in table_names}
    warehouse = Warehouse(spark, str(tmp_path / "out/warehouse"))
    for encoding, status, table_count in [
        ("cp1252", "not_utf8", 0),
        ("utf-8", "accepted", 5),
    ]:
        files = bundle | {
            "sites.csv": "site_id\nSão João\n".encode(encoding),
            "a.wav": b"\xff",
        }
        input_dir = write_files(tmp_path / encoding, files)
        assert (
            main("acoustic_bundle_load", "--files", input_dir, "--target", "frogs") == 0
        )
        (report_row,) = read_latest_rows(
            tmp_path / "out/reports/acoustic_bundle_load/bundles"
        )
        assert (report_row["status"], warehouse.tables().count()) == (
            status,
            table_count,
        )


def test_catalog_with_unreadable_table_is_rejected(main, spark, tmp_path):
    files = {
        "DataTable.csv": b"Id\n1\n",
        "Level1.csv": "Id\nSão João\n".encode("cp1252"),
    }
    input_dir = write_files(
        tmp_path / "in", files | {"Data.ddb": b"deliberately not SQLite" * 100}
    )
    assert (
        main(
            "camera_catalog_load", "--files", input_dir, "--unpack", "--target", "ridge"
        )
        == 0
    )
    rejected = read_latest_rows(
        tmp_path / "out/quarantine/camera_catalog_load/catalogs"
    )
    errors = {row["catalog_table"]: row["fault"] for row in rejected}
    assert errors == {"level_1": "not_utf8", None: "unreadable_catalog"}
    assert Warehouse(spark, str(tmp_path / "out/warehouse")).tables().isEmpty()
