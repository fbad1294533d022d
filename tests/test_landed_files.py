"""Test that uploads of any size are never truncated or overwritten. All test data is synthetic."""

import base64
import hashlib
import json
import zipfile
from pathlib import Path

import pytest

from fieldlake.cli import find_jobs
from fieldlake.plans.importer import dataset_import
from fieldlake.plans.layered_datasets import layered_dataset_union
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.archives import read_members
from fieldlake.sources.plain_files import read_uploads
from tests.awkward_rows import make_feature_collection, feature
from tests.support import (
    files_below,
    write_landing_tables,
    write_files,
    inject_write_failure,
    read_latest_rows,
)


def test_each_bundle_upload_lands_in_its_own_directory(main, tmp_path):
    first_upload = {
        "DataTable.csv": b"Id\n1\n",
        "cam 1/a.avi": b"\xff\x00",
        "_notes/.b.pdf": b"%\xe2",
        "c": b"",
    }
    second_upload = first_upload | {"DataTable.csv": b"Id\n2\n"}
    for i, files in enumerate((first_upload, second_upload)):
        input_dir = write_files(tmp_path / f"in{i}", files)
        assert (
            main("camera_catalog_load", "--files", input_dir, "--target", "ridge") == 0
        )
    landed_uploads = [
        *map(files_below, tmp_path.glob("out/lake/camera_catalog_load/sources/ridge/*"))
    ]
    assert landed_uploads in (
        [first_upload, second_upload],
        [second_upload, first_upload],
    )


def test_archive_member_over_2gb_is_read_in_full(spark, tmp_path):
    block, digest = bytes(1 << 24), hashlib.md5()
    with zipfile.ZipFile(
        tmp_path / "long.zip", "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        archive.writestr("sites.csv", "a\n1\n")
        with archive.open("night.wav", "w", force_zip64=True) as member:
            for _ in range(129):
                member.write(block)
                digest.update(block)
    members_df = read_members(
        read_uploads(spark, str(tmp_path / "long.zip"), "t"), lambda paths: {0, 1}
    )
    assert members_df.select(
        "size_bytes", "md5_hex", "content", "content_fault"
    ).collect() == [
        (4, hashlib.md5(b"a\n1\n").hexdigest(), b"a\n1\n", None),
        (129 << 24, digest.hexdigest(), None, "too_large"),
    ]


def test_unions_50k_features_into_one_collection(spark, tmp_path):
    common_fields = {"upload_id": 1, "channel": "layers", "target_name": "plots"}
    text = make_feature_collection(
        *(feature(f'"n": {n}, "wet": true, "code": "{n}"') for n in range(10_000))
    )
    layers = [
        common_fields | {"file_id": n, "file_path": f"{n}.geojson", "file_text": text}
        for n in range(5)
    ]
    layers.append(
        common_fields
        | {"file_id": 5, "file_path": "5.geojson", "text_fault": "too_large"}
    )
    layered_dataset_union(
        spark,
        write_landing_tables(tmp_path / "in", upload_files=layers),
        str(tmp_path / "out"),
    )
    (rejected,) = read_latest_rows(
        tmp_path / "out/quarantine/layered_dataset_union/rejects"
    )
    assert (rejected["file_id"], rejected["fault"]) == (5, "too_large")
    (content,) = files_below(tmp_path / "out/lake").values()
    features = json.loads(content)["features"]
    assert [feat["id"] for feat in features] == [str(n) for n in range(1, 50_001)]
    assert features[-1]["properties"] == {
        "n": 9999,
        "wet": True,
        "code": "9999",
        "__geopackage_layer": "4",
    }


def test_importer_writes_copies_and_preview_before_warehouse_load(
    spark, tmp_path, monkeypatch
):
    csv_file = {
        "file_path": "in/t.csv",
        "file_text": 'z;y;x\n"a,b";2;1\nshort',
        "data_source": "Own",
    }
    geojson_file = {
        "file_path": "g.geojson",
        "file_text": make_feature_collection(feature('"n": 1.50', extra=', "id": 7')),
    }
    files = [csv_file, csv_file | {"lon_column": "x", "lat_column": "y"}, geojson_file]
    uploads = [
        file | {"file_id": n, "upload_id": n, "target_name": "t"}
        for n, file in enumerate(files)
    ]
    source = write_landing_tables(tmp_path / "in", upload_files=uploads)
    inject_write_failure(monkeypatch, tmp_path / "out/warehouse/rows")
    with pytest.raises(InterruptedError):
        dataset_import(spark, source, str(tmp_path / "out"))

    assert len(read_latest_rows(tmp_path / "out/reports/dataset_import/preview")) == 3
    assert Warehouse(spark, str(tmp_path / "out/warehouse")).tables().isEmpty()
    landed_files = files_below(tmp_path / "out/lake/dataset_import/copies/t")
    copies = {
        (int(path[0]), path.partition("/")[2]): content
        for path, content in landed_files.items()
    }
    assert (
        copies[0, "t_parsed.csv"]
        == copies[1, "t_parsed.csv"]
        == b'z,y,x\r\n"a,b",2,1\r\nshort,,\r\n'
    )
    assert (
        copies[0, "t_transformed.csv"]
        == b'_id,z,y,x,data_source\r\n1,"a,b",2,1,Own\r\n2,short,,,Own\r\n'
    )
    points = json.loads(copies[1, "t_transformed.geojson"])["features"]
    assert [point["geometry"] for point in points] == [
        {"type": "Point", "coordinates": [1, 2]},
        None,
    ]
    assert b'"id":7,' in copies[2, "g_parsed.geojson"]
    assert all(
        b'{"n":1.50}' in copies[2, f"g_{stage}.geojson"]
        for stage in ("parsed", "transformed")
    )


@pytest.mark.parametrize("job", ["bundle_landing", "map_export_attachments"])
def test_rerun_does_not_overwrite_existing_lake_files(job, outcome_of, spark, landing):
    first_result = outcome_of(job)
    files_before = files_below(Path(first_result.run.lake))
    checksums = {row.lake_path: row.md5_hex for row in first_result.rows if row.md5_hex}
    assert {
        path: hashlib.md5(content).hexdigest() for path, content in files_before.items()
    } == checksums

    rerun_rows = find_jobs()[job](
        spark, landing, first_result.run.destination
    ).collect()
    assert files_before.items() <= files_below(Path(first_result.run.lake)).items()
    if job == "bundle_landing":
        assert {row.folder for row in rerun_rows}.isdisjoint(
            path.rpartition("/")[0] for path in files_before
        )
    else:
        assert {row.status for row in rerun_rows} == {"exists"}
