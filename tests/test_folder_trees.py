"""Compare listings of real directories with ``os.walk``. All test data is synthetic."""

import errno
import hashlib
import os
import random

import pytest
from pyspark import TaskContext

from fieldlake.plans.inventory import lake_inventory
from fieldlake.plans.metrics import lake_usage
from fieldlake.sources import folder_tree
from fieldlake.sources.landing import Landing
from fieldlake.sources.plain_files import read_lake_listing
from tests.support import assert_same_rows, files_below, write_files, read_latest_rows

PARTITION_VALUES = ["a", "A", "_b", ".c", "d e%20", "ชื่อ", "x=1", "[*]:?"]


def test_inventory_matches_os_walk(spark, tmp_path):
    rng = random.Random(1)
    root = tmp_path / "the lake"
    paths = (
        "/".join(rng.choices(PARTITION_VALUES, k=rng.randint(1, 5))) + ".jpg"
        for _ in range(400)
    )
    files = {path: rng.randbytes(rng.randrange(3)) for path in paths}
    (write_files(root, files) / "empty/folder").mkdir(parents=True)
    expected = [
        (path, "file", 1, len(content), hashlib.md5(content).hexdigest())
        for path, content in files.items()
    ]
    for folder, *_ in list(os.walk(root))[1:]:
        sizes = [len(content) for content in files_below(root / folder).values()]
        expected.append(
            (os.path.relpath(folder, root), "folder", len(sizes), sum(sizes), None)
        )
    assert_same_rows(
        lake_inventory(spark, str(root), str(tmp_path / "out")).collect(), expected
    )

    live_source = Landing(spark, lake_files=read_lake_listing(spark, str(root)))
    for usage_df in lake_usage(spark, None, str(tmp_path / "out")), lake_usage(
        spark, live_source
    ):
        totals = usage_df.groupBy().sum("files", "empty_files").first()
        assert totals == (len(files), list(files.values()).count(b""))
        assert (
            "checksum" not in usage_df._jdf.queryExecution().executedPlan().toString()
        )


def test_unreadable_entries_are_reported_not_skipped(spark, tmp_path, monkeypatch):
    root = write_files(
        tmp_path / "lake", {"fine": b"1", "locked/a": b"2", os.fsdecode(b"\xff"): b"3"}
    )
    (root / "loop").symlink_to(root)
    (root / "dangling").symlink_to(root / "nothing")
    original_list_entries = folder_tree._local_entries

    def list_entries_with_permission_error(path):
        if path.endswith("lake/locked"):
            raise OSError(errno.EACCES, "made up for the test")
        return original_list_entries(path)

    monkeypatch.setattr(
        folder_tree, "_local_entries", list_entries_with_permission_error
    )
    assert sorted(
        row.path for row in lake_inventory(spark, str(root), str(tmp_path)).collect()
    ) == ["fine", "locked"]
    errors = dict(
        row.values()
        for row in read_latest_rows(tmp_path / "quarantine/lake_inventory/rejects")
    )
    symlink_errors = dict.fromkeys(["loop", "dangling"], "not_a_file")
    assert errors == symlink_errors | {
        "locked": "unreadable",
        "\ufffd": "name_not_utf8",
    }
    with pytest.raises(OSError, match="Cannot list"):
        read_lake_listing(spark, str(root))
    with pytest.raises(FileNotFoundError):
        lake_inventory(spark, str(tmp_path / "absent"))


def test_directories_at_same_depth_are_listed_in_parallel(spark, tmp_path, monkeypatch):
    original_list_entries = folder_tree._local_entries

    def list_entries_with_partition_id_as_size(path):
        return (
            (*entry[:2], TaskContext.get().partitionId(), *entry[3:])
            for entry in original_list_entries(path)
        )

    monkeypatch.setattr(
        folder_tree, "_local_entries", list_entries_with_partition_id_as_size
    )
    root = write_files(tmp_path, {f"{i}/file": b"" for i in range(200)})
    partition_ids = {
        row.size_bytes for row in folder_tree.list_files(spark, str(root)).collect()
    }
    assert len(partition_ids) == spark.sparkContext.defaultParallelism
