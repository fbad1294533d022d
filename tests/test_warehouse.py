import random
from datetime import date

import pytest

from fieldlake.sinks.keyed_table import KeyedTable
from fieldlake.sinks.warehouse import ROWS_SCHEMA, Warehouse
from fieldlake.sources.plain_files import to_warehouse_rows
from tests.support import read_latest_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    base_rows = [
        ("plots", "1", {"name": "old", "size": "2"}),
        ("other", "1", {"name": "other"}),
    ]
    return Warehouse(
        spark, str(tmp_path), spark.createDataFrame(base_rows, ROWS_SCHEMA)
    )


def records(spark, *rows):
    numbered_rows = [("plots", *row, position) for position, row in enumerate(rows)]
    return spark.createDataFrame(numbered_rows, f"{ROWS_SCHEMA}, position bigint")


def content(warehouse, table="plots"):
    return sorted(
        (row.asDict() for row in warehouse.table(table).collect()),
        key=lambda row: row["_id"],
    )


def test_upsert_overwrites_only_given_cells_and_rerun_writes_nothing(
    spark, warehouse, tmp_path
):
    batch_df = records(
        spark,
        ("1", {"size": "", "a.b": "x"}),
        ("2", {"name": "a"}),
        ("2", {"size": "3"}),
        ("", {}),
    )
    warehouse.upsert(batch_df)
    warehouse.upsert(batch_df)
    assert (
        read_latest_rows(tmp_path / "rows")
        == read_latest_rows(tmp_path / "columns")
        == []
    )
    assert content(warehouse) == [
        {"_id": "1", "ab": "x", "name": "old", "size": None},
        {"_id": "2", "ab": None, "name": "a", "size": "3"},
    ]


def test_column_mapping_is_stable_across_runs_and_compaction(
    spark, warehouse, tmp_path
):
    warehouse.upsert(records(spark, ("1", {"a.b": "first"})), unique=True)
    warehouse.compact()
    without_base = Warehouse(spark, str(tmp_path))
    without_base.upsert(
        records(spark, ("1", {"ab": "newcomer", "a.b": "second"})), unique=True
    )
    assert content(without_base) == [
        {"_id": "1", "ab": "second", "ab_001": "newcomer", "name": "old", "size": "2"}
    ]


def test_uncommitted_write_is_invisible_and_can_be_retried(spark, warehouse, tmp_path):
    def interrupt_commit(catalog, stored):
        raise InterruptedError

    batch_df = records(spark, ("1", {"name": "new"}))
    with pytest.raises(InterruptedError):
        warehouse.upsert(batch_df, unique=True, before_commit=interrupt_commit)
    assert list(tmp_path.glob("rows/*/*/*.parquet"))
    assert content(warehouse)[0]["name"] == "old"
    warehouse.upsert(batch_df, unique=True)
    assert content(warehouse) == [{"_id": "1", "name": "new", "size": "2"}]


def test_typed_tables_preserve_column_types(spark, warehouse):
    schema = "table_name string, row_id string, day date, share float, total smallint"
    for total in (1, 2):
        warehouse.upsert_typed(
            spark.createDataFrame(
                [("daily", "a", date(2024, 2, 29), 0.5, total)], schema
            )
        )
    assert warehouse.table("daily").dtypes[1:] == [
        ("day", "date"),
        ("share", "float"),
        ("total", "smallint"),
    ]
    assert content(warehouse, "daily") == [
        {"_id": "a", "day": date(2024, 2, 29), "share": 0.5, "total": 2}
    ]


def test_replace_truncates_only_listed_tables(spark, warehouse):
    df = records(spark, ("2", {"label": "new"})).drop("position")
    warehouse.replace(df, df)
    assert sorted(row[:2] for row in warehouse.rows().collect()) == [
        ("other", "1"),
        ("plots", "2"),
    ]
    warehouse.replace(df, df.limit(0))
    assert warehouse.tables().collect() == [("other", 1)]


def test_keyed_table_compacts_automatically(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, run int", ["id"], compact_after=3
    )
    for run in range(3):
        table.put(spark.range(run, run + 2).selectExpr("id", f"{run} AS run"))
    assert sorted(table.read().collect()) == [(0, 0), (1, 1), (2, 2), (3, 2)]
    assert all("-snapshot/" in file for file in table.read().inputFiles())


def test_wide_table_can_be_used_as_base(spark, tmp_path):
    wide_df = spark.createDataFrame(
        [(1, "a", None)], "_id int, `Site.Name` string, depth double"
    )
    warehouse = Warehouse(spark, str(tmp_path), to_warehouse_rows(wide_df, "plots"))
    assert content(warehouse) == [{"_id": "1", "Site.Name": "a", "depth": None}]


def test_random_batch_upserts_match_row_by_row_upserts(spark, warehouse):
    rng = random.Random(1)
    expected = {"1": {"name": "old", "size": "2"}}
    for _ in range(3):
        batch = []
        for row_id in rng.choices(["1", "1", "1", *map(str, range(30))], k=60):
            keys = rng.sample(["name", "size", "a", "b"], rng.randrange(4))
            batch.append(
                (row_id, {key: rng.choice(["x", "y", "", None]) for key in keys})
            )
            expected.setdefault(row_id, {}).update(batch[-1][1])
        warehouse.upsert(records(spark, *batch))

    def drop_empty_cells(cells):
        return {name: value for name, value in cells.items() if value}

    actual = {row.pop("_id"): drop_empty_cells(row) for row in content(warehouse)}
    assert actual == {
        row_id: drop_empty_cells(cells) for row_id, cells in expected.items()
    }


def test_write_is_not_lost_during_concurrent_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], spark.range(1))

    def write_then_compact(df, version):
        del table._write
        table._write(df, version)
        table.compact()

    table._write = write_then_compact
    table.put(spark.range(1, 2))
    assert sorted(table.read().collect()) == [(0,), (1,)]


def test_typed_and_untyped_upserts_to_same_row_merge_cells(spark, warehouse):
    def make_typed_df(size):
        return spark.createDataFrame(
            [("plots", "1", size)], "table_name string, row_id string, size int"
        )

    warehouse.upsert_typed(make_typed_df(3))
    assert content(warehouse) == [{"_id": "1", "name": "old", "size": 3}]
    warehouse.upsert(records(spark, ("1", {"name": "new"})), unique=True)
    assert content(warehouse) == [{"_id": "1", "name": "new", "size": 3}]
    warehouse.upsert_typed(make_typed_df(4))
    warehouse.compact()
    assert warehouse.rows(["plots"]).collect() == [
        ("plots", "1", {"name": "new", "size": "4"})
    ]


def test_truncated_table_stays_empty_after_compaction(spark, warehouse):
    df = records(spark, ("1", {})).drop("position")
    warehouse.replace(df, df.limit(0))
    warehouse.compact()
    assert warehouse.tables().collect() == [("other", 1)]
