"""Tests for physical plan properties that determine the cost of a job at scale."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from fieldlake.concurrency import together
from fieldlake.operators.column_names import rename_cells
from fieldlake.plans.alert_sync import MirrorState
from fieldlake.plans.forest_alerts import forest_alert_id_collisions
from fieldlake.plans.naming import normalize_identifiers
from fieldlake.plans.page_audit import page_pull_audit
from fieldlake.plans.patrols import patrol_attributes
from fieldlake.run import Run
from fieldlake.sinks import csv_tables
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.landing import Landing
from fieldlake.storage import Location, new_scratch_path, scratch_scope, stage
from tests.support import write_landing_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_lookback_filter_is_pushed_down(plan_of, spark, landing):
    plan = plan_of(forest_alert_id_collisions(spark, landing))
    assert "GreaterThanOrEqual(alert_date,2023-12-01)" in plan


def test_normalize_identifiers_does_not_read_file_contents(plan_of, spark, landing):
    assert "file_text" not in plan_of(normalize_identifiers(spark, landing))


@pytest.mark.parametrize("job", [page_pull_audit])
def test_json_is_parsed_once_and_in_the_jvm(job, plan_of, spark, landing):
    plan = plan_of(job(spark, landing))
    assert len(re.findall(r"StartsWith\(page_json#", plan)) == 1
    assert "Python" not in plan


def test_xml_is_parsed_once(plan_of, spark, landing):
    assert plan_of(patrol_attributes(spark, landing)).count("read_xml(") == 1


def test_skew_join_is_used_when_catalog_is_too_large_to_broadcast(plan_of, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    records_df = session.range(60_000).selectExpr(
        "id",
        "if(id % 10 = 0, string(id), 'hot') AS table_name",
        "map('a.b', string(id)) AS cells",
    )
    mapping_df = records_df.selectExpr(
        "table_name", "'a.b' AS original_column", "'ab' AS sql_column"
    )
    renamed_df = rename_cells(records_df, stage(mapping_df.distinct()))
    non_null_count_df = renamed_df.agg(F.count(F.col("cells")["ab"]))
    assert non_null_count_df.collect() == [(60_000,)]
    assert "skew=true" in plan_of(non_null_count_df)


def test_single_file_document_table_is_spread_across_partitions(spark, tmp_path):
    rng = random.Random(1)
    files = [
        {"file_id": n, "file_text": rng.randbytes(10_000).hex()} for n in range(300)
    ]
    uploads_df = Landing(
        spark, write_landing_tables(tmp_path, upload_files=files)
    ).uploads()
    partition_sizes = [
        row[1] for row in uploads_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism


def test_scratch_path_is_under_checkpoint_dir(spark):
    scratch_path = new_scratch_path(spark, "label")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.startswith(checkpoint_dir)


def test_scratch_scope_deletes_staged_files_on_exit(spark):
    with scratch_scope():
        (staged_df,) = together(spark, lambda: stage(spark.range(1)))
        file = Location(spark, staged_df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()


@pytest.fixture(scope="module")
def unbroadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.fixture(scope="module")
def warehouse(unbroadcast, tmp_path_factory):
    """Return a warehouse with two typed tables in different buckets; ``plots`` is written twice."""
    warehouse = Warehouse(unbroadcast, str(tmp_path_factory.mktemp("warehouse")))
    for day_offset, name in enumerate(["forest", "plots", "plots"]):
        columns = f"'{name}' AS table_name", "string(id) AS row_id", "'x' AS note"
        day_expr = f"date'2025-01-01' + int(id + {day_offset}) AS day"
        warehouse.upsert_typed(unbroadcast.range(100).selectExpr(*columns, day_expr))
    return warehouse


def nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from nodes(plan.children().apply(i))


def find_shuffle_nodes(df):
    plan = df._jdf.queryExecution().executedPlan()
    return [node for node in nodes(plan) if node.nodeName() == "Exchange"]


def test_wide_table_record_joins_only_mappings_for_its_own_keys(unbroadcast):
    mapping_df = unbroadcast.range(1000).selectExpr(
        "'form' AS table_name",
        "'visits/' || id AS original_column",
        "'c' || id AS sql_column",
    )
    records_df = unbroadcast.createDataFrame(
        [
            (0, "form", {"visits/2": "", "visits/1": "b"}),
            (1, "form", None),
            (2, "other", {"visits/1": "c"}),
            (3, "form", {"visits/7": "a", "note": "x"}),
            (4, "form", {"visits/7": "d", "note": "y"}),
        ],
        "n int, table_name string, cells map<string,string>",
    )
    renamed_df = rename_cells(records_df, mapping_df)
    assert dict(renamed_df.select("n", "cells").collect()) == {
        0: {"c2": None, "c1": "b"},
        1: {},
        2: {"visits/1": "c"},
        3: {"c7": "a", "note": "x"},
        4: {"c7": "d", "note": "y"},
    }
    plan = renamed_df._jdf.queryExecution().executedPlan()
    joined_rows = [
        row
        for node in nodes(plan)
        if "Join" in node.nodeName()
        for row in node.executeCollect()
    ]
    assert max(row.getSizeInBytes() for row in joined_rows) < 1000


def test_empty_cells_of_wide_csv_are_not_shuffled(unbroadcast, tmp_path, monkeypatch):
    original_write_parts = csv_tables.write_parts
    shuffle_bytes = []

    def measure_shuffle_or_write(lines_df, folder, suffix):
        if folder != str(tmp_path):
            return original_write_parts(lines_df, folder, suffix)
        lines_df.collect()
        shuffle_bytes.append(
            sum(
                node.metrics().apply("dataSize").value()
                for node in find_shuffle_nodes(lines_df)
            )
        )

    monkeypatch.setattr(csv_tables, "write_parts", measure_shuffle_or_write)
    columns = (
        "'form' AS dataset",
        "string(id) AS row_id",
        "map('k' || id, 'a') AS cells",
    )
    for row_count in (500, 2000):
        df = unbroadcast.range(row_count).selectExpr(*columns, "id AS position")
        csv_tables.write_csv(df, str(tmp_path))
    assert 0 < shuffle_bytes[1] < 5 * shuffle_bytes[0]


def test_reading_one_table_prunes_files_of_other_tables(warehouse):
    files = [set(warehouse.rows([name]).inputFiles()) for name in ("forest", "plots")]
    assert all(files) and files[0].isdisjoint(files[1])


def test_row_counts_do_not_scan_value_columns(plan_of, warehouse):
    assert sorted(warehouse.tables().collect()) == [("forest", 100), ("plots", 100)]
    assert not re.search("ReadSchema: .*(cells|typed_)", plan_of(warehouse.tables()))


def test_buckets_without_changes_are_not_shuffled(warehouse):
    scans = [
        node
        for shuffle in find_shuffle_nodes(warehouse.rows())
        for node in nodes(shuffle)
        if "Scan" in node.nodeName()
    ]
    shuffled_files = {file for scan in scans for file in scan.relation().inputFiles()}
    assert shuffled_files == set(warehouse.rows(["plots"]).inputFiles())


def test_date_filter_is_pushed_down_to_typed_table(plan_of, warehouse):
    filtered_df = (
        warehouse.table("forest").filter("day >= date'2025-04-01'").select("_id")
    )
    plan = plan_of(filtered_df)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(typed_\w+\.day,2025-04-01\)", plan
    )
    assert "note:" not in plan and filtered_df.count() == 10


def test_checksum_comparison_does_not_shuffle_file_contents(
    unbroadcast, landing, tmp_path
):
    changes_df = MirrorState(
        Run(unbroadcast, "sync", landing, str(tmp_path)), date.min
    ).changes()
    shuffle_outputs = [
        shuffle.output().toString() for shuffle in find_shuffle_nodes(changes_df)
    ]
    assert shuffle_outputs and not any(
        "file_text" in columns for columns in shuffle_outputs
    )


def test_stage_falls_back_to_warehouse_dir_without_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    session = spark.newSession()
    session.conf.get = {"spark.sql.warehouse.dir": str(tmp_path)}.get
    staged_df = stage(session.range(3))
    assert staged_df.count() == 3 and all(
        str(tmp_path) in file for file in staged_df.inputFiles()
    )
