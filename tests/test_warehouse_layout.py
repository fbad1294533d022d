"""Tests for which files are scanned and rewritten when reading and writing a large table."""

import io
import random
import re
from contextlib import redirect_stdout
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldlake.plans.warehouse_queries import (
    alert_month_report,
    alert_totals_reconcile,
    open_warehouse,
)
from fieldlake.sinks import keyed_table
from fieldlake.sinks.keyed_table import ROWS_PER_FILE, KeyedTable
from fieldlake.sinks.warehouse import PARTITION_DATE_COLUMN, ROWS_SCHEMA, Warehouse
from tests.support import files_below, write_landing_tables, read_latest_rows

MILLION = 1_000_000


def count_parquet_rows(files):
    return sum(
        pq.read_metadata(str(file).removeprefix("file://")).num_rows for file in files
    )


def scans_cell_columns(df):
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return bool(re.search("ReadSchema: .*(cells|typed_)", plan.getvalue()))


def test_small_upserts_to_large_table_have_low_read_and_write_amplification(
    spark, tmp_path
):
    def make_rows(ids_df, value_expr):
        columns = (
            "'big' AS table_name",
            "md5(string(id)) AS row_id",
            f"map('v', {value_expr}) AS cells",
        )
        return ids_df.selectExpr(*columns)

    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.upsert_named(make_rows(spark.range(MILLION), "'first'"))
    initial_files = set(tmp_path.glob("rows/0*/*/*.parquet"))
    for i in range(keyed_table.COMPACTION_THRESHOLD):
        warehouse.upsert_named(make_rows(spark.range(i, i + 1, 1, 1), "'second'"))

    assert list(tmp_path.glob("rows/*-snapshot"))
    assert (
        count_parquet_rows(set(tmp_path.glob("rows/0*/*/*.parquet")) - initial_files)
        < 20
    )
    matched_df = warehouse.rows_matching(make_rows(spark.range(1), "''").drop("cells"))
    assert [row.cells for row in matched_df.collect()] == [{"v": "second"}]
    scanned_files = initial_files & {
        Path(file.removeprefix("file://")) for file in matched_df.inputFiles()
    }
    assert (
        len(scanned_files) == 1 and count_parquet_rows(scanned_files) <= ROWS_PER_FILE
    )
    counts = warehouse.table("big").groupBy("v").count().collect()
    assert dict(counts) == {"first": MILLION - 8, "second": 8}


def test_key_lookup_scans_only_matching_files(spark, tmp_path):
    key_columns = ["table_name", "row_id", "field"]
    table = KeyedTable(
        spark,
        str(tmp_path),
        "table_name string, row_id string, field bigint",
        key_columns,
    )
    cells_df = (
        spark.range(MILLION)
        .selectExpr("'hot'", "md5(string(id DIV 2))", "id % 2")
        .toDF(*key_columns)
    )
    all_files = table.put(cells_df).inputFiles()
    matched_df = table.read(spark.sql("SELECT md5('7') AS row_id, 'hot' AS table_name"))
    assert matched_df.count() == 2 and len(matched_df.inputFiles()) == 1 < len(
        all_files
    )
    assert table.read(spark.sql("SELECT 'other' AS table_name")).inputFiles() == []


@pytest.mark.parametrize("has_base", [False, True])
def test_partial_compaction_does_not_lose_rows_or_restore_deleted_rows(
    spark, tmp_path, monkeypatch, has_base
):
    monkeypatch.setattr(keyed_table, "INDEX_FROM_BYTES", 10_000)
    schema = "id bigint, value string"
    rng = random.Random(1)
    expected = dict.fromkeys(range(0, 300, 7), "base") if has_base else {}
    base_df = (
        spark.createDataFrame(list(expected.items()), schema) if has_base else None
    )
    options = {
        "bucket": F.col("id") % 2,
        "compact_after": 3,
        "obsolete": F.col("value").isNull(),
    }
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], base_df, **options)
    for batch_size in (200, 20, 20, 20, 300, 20):
        batch = {
            key: rng.choice([None, rng.randbytes(99).hex()])
            for key in rng.sample(range(300), batch_size)
        }
        table.put(spark.createDataFrame(list(batch.items()), schema).coalesce(1))
        expected |= batch
        assert dict(table.read().dropna().collect()) == {
            k: v for k, v in expected.items() if v
        }
    matched_rows = table.read(spark.range(0, 300, 11)).dropna().collect()
    assert dict(matched_rows) == {
        key: value for key, value in expected.items() if value and key % 11 == 0
    }
    assert list(tmp_path.glob("index/*-snapshot"))
    base_versions = {file.read_text()[:8] for file in tmp_path.glob("*/*/_REPLACES")}
    assert base_versions >= {"00000001", "0" if has_base else ""}


def test_month_report_prunes_partitions_and_rows_can_change_month(spark, tmp_path):
    def make_alerts(count, month):
        return spark.range(count).selectExpr(
            "'alerts' AS table_name",
            "md5(string(id)) AS row_id",
            "string(id) AS alert_id",
            "2025 AS year_detec",
            f"int({month}) AS month_detec",
            f"make_date(2025, int({month}), 9) AS {PARTITION_DATE_COLUMN}",
        )

    def build_report(month, lookback):
        today = date(2025, month, 20)
        return alert_month_report(
            spark, None, str(tmp_path), today=today, lookback_months=lookback
        )

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for df in make_alerts(90, "id % 3 + 1"), make_alerts(1, 3), make_alerts(1, 3):
        warehouse.upsert_typed(df)
    assert read_latest_rows(tmp_path / "warehouse/rows") == []
    for month, count in {1: 29, 2: 30, 3: 31}.items():
        report_df = build_report(month, 0)
        assert {Path(file).parent.name for file in report_df.inputFiles()} == {
            f"bucket=20250{month}"
        }
        assert [(row.alert_month, row.alerts) for row in report_df.collect()] == [
            (month, count)
        ]

    warehouse.upsert_named(
        make_alerts(2, 1).withColumn("cells", F.expr("map('month_detec', '1')"))
    )
    assert build_report(1, 0).first().alerts == 31
    assert dict(build_report(3, None).select("alert_month", "alerts").collect()) == {
        1: 31,
        2: 29,
        3: 30,
    }


def test_listing_columns_does_not_scan_cells_after_base_is_compacted(spark, tmp_path):
    base_rows = [{"table_name": "plots", "row_id": "1", "cells": {"ab": "old"}}]
    source = write_landing_tables(tmp_path / "in", warehouse_rows=base_rows)
    base_df = spark.read.parquet(f"{source}/warehouse_rows.parquet")
    warehouse = Warehouse(spark, str(tmp_path / "out"), base_df)
    warehouse.compact()
    record = ("plots", "1", {"a.b": "new", "c": None}, 1)
    warehouse.upsert(
        spark.createDataFrame([record], f"{ROWS_SCHEMA}, position int"), unique=True
    )
    assert sorted(row.column_name for row in warehouse.columns().collect()) == [
        "_id",
        "ab",
        "c",
    ]
    assert not scans_cell_columns(warehouse.columns()) and scans_cell_columns(
        warehouse.rows()
    )
    assert not any(source in file for file in warehouse.rows().inputFiles())


def test_sql_resolves_every_table_by_exact_name(main, spark, tmp_path):
    cells_by_table = {
        "Plots": {"Name": "upper", "name": "lower"},
        "plots": {"site": "s"},
        "a.b `c`": {"x.y": "odd"},
        "change_alerts": {
            "territory_id": "1",
            "year_detec": "2025",
            "month_detec": "09",
        },
    }
    rows = [
        {"table_name": name, "row_id": "1", "cells": cells}
        for name, cells in cells_by_table.items()
    ]
    source = write_landing_tables(tmp_path / "in", warehouse_rows=rows)
    destination = tmp_path / "out"
    sites_df = spark.sql(
        "SELECT 'sites' AS table_name, 's' AS row_id, 2.5D AS hectares"
    )
    Warehouse(spark, str(destination / "warehouse")).upsert_typed(sites_df)
    files_before = files_below(destination / "warehouse")

    session = open_warehouse(spark, str(destination), source)
    assert {table.name for table in session.catalog.listTables()} == {
        *cells_by_table,
        "sites",
    }
    assert spark.catalog.listTables() == []
    sql = """SELECT Name AS a, name AS b, `x.y` AS c, hectares * 2 AS d FROM Plots
        JOIN plots USING (_id) JOIN `a.b ``c``` USING (_id) JOIN sites ON sites._id = site"""
    assert main("warehouse_query", "--source", source, "--sql", sql) == 0
    result = read_latest_rows(destination / "reports/warehouse_query/result")
    assert result == [{"a": "upper", "b": "lower", "c": "odd", "d": 5.0}]
    monthly_totals = alert_totals_reconcile(spark, source, str(destination)).collect()
    assert monthly_totals == [(1, 2025, 9, 1, None, "unreported")]
    assert files_below(destination / "warehouse") == files_before
