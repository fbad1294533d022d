"""Tests for the CLI, job parameters, and missing or empty input."""

import base64
import inspect
import json
import sqlite3
from contextlib import closing
from datetime import date

import pytest

from fieldlake import cli
from fieldlake.functions.text import to_double
from fieldlake.plans.metrics import daily_metrics_snapshot
from fieldlake.plans.tabular_uploads import form_export_import
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.landing import SCHEMAS
from tests.awkward_rows import make_edge_case_rows, make_base64_zip
from tests.support import write_landing_tables, read_latest_rows


def test_folder_is_read_as_single_bundle(main, tmp_path):
    (tmp_path / "the bundle/old").mkdir(parents=True)
    for name in ("sites", "old/sites", "labels"):
        (tmp_path / f"the bundle/{name}.csv").write_text("a\n1\n")
    assert (
        main(
            "acoustic_bundle_validation",
            "--files",
            tmp_path / "the bundle",
            "--target",
            "frogs",
        )
        == 0
    )
    (result,) = read_latest_rows(
        tmp_path / "out/reports/acoustic_bundle_validation/result"
    )
    assert result["duplicate_tables"] == ""
    assert (
        result["missing_tables"]
        == "deployments, human_readable_labels, sound_file_summary"
    )


def test_zipped_sqlite_catalog_loads_like_csv_export(main, spark, tmp_path):
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript(
            """CREATE TABLE DataTable (Id INTEGER PRIMARY KEY, SpeciesSeen, Note);
               INSERT INTO DataTable VALUES (7, 'tapir, "young"', NULL);
               CREATE TABLE MarkersTable (Id); INSERT INTO MarkersTable VALUES (1);"""
        )
        content = conn.serialize()
    members = {
        "Data.ddb": content,
        "Backups/Data.ddb": content,
        "ridge/1.jpg": b"\xff\xd8",
    }
    (tmp_path / "cameras.zip").write_bytes(base64.b64decode(make_base64_zip(members)))
    assert (
        main(
            "camera_catalog_load",
            "--files",
            tmp_path / "cameras.zip",
            "--unpack",
            "--target",
            "ridge",
        )
        == 0
    )
    warehouse = Warehouse(spark, str(tmp_path / "out/warehouse"))
    assert warehouse.tables().collect() == [("ridge_data", 1)]
    assert warehouse.table("ridge_data").collect() == [("7", None, 'tapir, "young"')]
    assert [file.read_bytes() for file in tmp_path.glob("out/lake/**/1.jpg")] == [
        b"\xff\xd8"
    ]
    assert [file.read_bytes() for file in tmp_path.glob("out/lake/**/Data.ddb")] == [
        content
    ]


def test_syncs_bucket_folder_to_lake_folder(main, tmp_path):
    files = {"same.geojson": b"{}", "other.geojson": b"[]", "new.tif": b"\xff" * 100}
    lake = tmp_path / "out/lake"
    for name, content in files.items():
        path = tmp_path / "bucket/1/any/2001/01" / f"x_k.{name}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    mirror_dir = lake / "change_detection/alerts/1/2001/01/k"
    mirror_dir.mkdir(parents=True)
    for name in ("same", "other"):
        (mirror_dir / f"x_k.{name}.geojson").write_bytes(b"{}")
    assert (
        main(
            "alert_bucket_sync",
            "--bucket",
            tmp_path / "bucket",
            "--lake",
            lake,
            "--today",
            "2001-02-01",
        )
        == 0
    )
    synced_rows = read_latest_rows(tmp_path / "out/reports/alert_bucket_sync/result")
    assert sorted(row["status"] for row in synced_rows) == ["changed", "new"]
    assert {
        file.name.removeprefix("x_k."): file.read_bytes()
        for file in mirror_dir.rglob("x_k.*")
    } == files


def test_exports_selected_tables_as_feature_collections(main, landing, tmp_path):
    assert (
        main(
            "table_geojson_export",
            "--source",
            landing,
            "--tables",
            "odd_12",
            "absent",
            "--collections",
        )
        == 0
    )
    (file,) = tmp_path.glob("out/exports/**/*.geojson")
    features = json.loads(file.read_bytes())["features"]
    assert [feature["id"] for feature in features] == [
        "a",
        "b",
        "bare",
        "c",
        "d",
        "e",
        "f",
    ]
    assert features[0]["geometry"]["coordinates"] == [1.5, 0.00001]


def test_missing_source_folder_raises_instead_of_reading_as_empty(main, tmp_path):
    with pytest.raises(FileNotFoundError):
        main("warehouse_export_all", "--source", tmp_path / "misspelt")


def test_applies_today_and_lookback_options(main, tmp_path):
    history_rows = [
        {"seq": n, "territory_id": str(n), "alert_year": "2001", "alert_month": str(n)}
        for n in (1, 2)
    ]
    source = write_landing_tables(tmp_path / "in", alert_history=history_rows)
    assert (
        main(
            "alert_history_statistics",
            "--source",
            source,
            "--today",
            "2001-03-31",
            "--lookback-months",
            1,
        )
        == 0
    )
    assert [
        row["alert_date"]
        for row in read_latest_rows(
            tmp_path / "out/reports/alert_history_statistics/result"
        )
    ] == ["2/2001"]


def test_pull_with_failed_attachments_exits_nonzero_after_writing_all_tables(
    main, spark, tmp_path, capsys
):
    assert (
        main(
            "field_pull",
            "--source",
            write_landing_tables(tmp_path / "in", **make_edge_case_rows()),
        )
        == 1
    )
    assert "3 attachments" in capsys.readouterr().err
    row_counts = dict(
        Warehouse(spark, str(tmp_path / "out/warehouse")).tables().collect()
    )
    assert row_counts == {
        "odd_10_observations": 3,
        "odd_10_tracks": 2,
        "odd_10_categories": 2,
    }


def test_acoustic_project_is_loaded_only_once(main, tmp_path):
    source = write_landing_tables(
        tmp_path / "in", upload_files=make_edge_case_rows()["upload_files"]
    )
    for expected in ("accepted", "name_taken"):
        assert main("acoustic_bundle_load", "--source", source) == 0
        results = read_latest_rows(
            tmp_path / "out/reports/acoustic_bundle_load/bundles"
        )
        assert [row["status"] for row in results if row["upload_id"] == 1] == [expected]
    assert read_latest_rows(tmp_path / "out/warehouse/rows") == []


def test_unavailable_source_leaves_only_its_own_metrics_null(spark, tmp_path):
    source = write_landing_tables(
        tmp_path, datasets=[{"source_kind": "mapping"}], warehouse_rows=[]
    )
    (tmp_path / "lake_files.parquet").write_text("deliberately not Parquet")
    row = daily_metrics_snapshot(spark, source, today=date(2030, 1, 2)).first()
    assert (row.row_id, row.comapeo__project_count, row.warehouse__tables_total) == (
        "20300102",
        1,
        0,
    )
    assert (row.datalake__file_count, row.auth0__users) == (None, None)


@pytest.mark.parametrize(
    "name",
    [
        "table_geojson_export",
        "field_tracks_load",
        "forest_alert_patches",
        "observation_category_suggest",
        "stream_upsert",
    ],
)
def test_empty_tables_produce_no_rows_or_files(name, spark, tmp_path):
    source = write_landing_tables(tmp_path / "in", **dict.fromkeys(SCHEMAS, ()))
    job = cli.find_jobs()[name]
    accepts_destination = "destination" in inspect.signature(job).parameters
    assert job(
        spark, source, *([str(tmp_path)] if accepts_destination else [])
    ).isEmpty()
    assert not [*tmp_path.glob("lake/**/part-*"), *tmp_path.glob("exports/**/part-*")]
