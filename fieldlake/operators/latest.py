"""Last-write-wins deduplication at row or cell level.

These use aggregations rather than windows to tolerate skew. Each task partially aggregates before
the shuffle, so even an id written a billion times sends only one row per input partition to the
final task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.expressions import ColumnOrName, apply_sql, as_column


def hash_prefixed_keys(keys: Sequence[str]) -> list[ColumnOrName]:
    """Prepend a hash of ``keys`` to speed up sorting without changing the grouping.

    Windows and string aggregations sort by their keys, and Spark's sort is fast only when the
    first eight bytes differ, which is rarely the case for table names.
    """
    return [F.xxhash64(*keys).alias("_hash"), *keys]


def latest(
    df: DataFrame, keys: Sequence[str], order: ColumnOrName, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key, plus any extra aggregates."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), order).alias("_winner")
    latest_df = df.groupBy(*hash_prefixed_keys(keys)).agg(latest_row, *extra_aggs)
    return latest_df.select(*keys, "_winner.*", *latest_df.columns[len(keys) + 2 :])


def latest_with_faults(
    df: DataFrame, keys: Sequence[str], order: ColumnOrName
) -> DataFrame:
    """Deduplicate valid rows with ``latest``; rows with a fault pass through individually."""
    keyed_df = df.withColumn(
        "_apart", F.when(F.col("fault").isNotNull(), as_column(order))
    )
    return latest(keyed_df, [*keys, "_apart"], order).drop("_apart")


def latest_cells(df: DataFrame, keys: Sequence[str], order: ColumnOrName) -> DataFrame:
    """Return the latest ``value``, including nulls, for each key and ``field`` in ``cells``.

    ``written`` is the write order: the record's ``order``, then the entry's index in the record.
    """
    entries_df = df.select(
        *keys,
        as_column(order).alias("record"),
        F.posexplode_outer("cells").alias("entry", "field", "value"),
    ).filter(F.col("field").isNotNull())
    write_order = F.struct("record", "entry")
    return (
        entries_df.groupBy(*hash_prefixed_keys([*keys, "field"]))
        .agg(F.max(F.struct(write_order.alias("written"), "value")).alias("last"))
        .select(*keys, "field", "last.value", "last.written")
    )


def final_non_empty_cells(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each non-empty ``field`` and ``value`` after applying records by ``position``."""
    return (
        latest_cells(records, keys, "position")
        .filter(F.col("value") != "")
        .drop("written")
    )


def merge_duplicate_records(
    records: DataFrame, duplicate_keys_df: DataFrame
) -> DataFrame:
    """Merge records into one row of ``cells`` per key, given the keys that have duplicates.

    Only records with those keys are exploded into cells; the rest pass through unchanged.
    """
    keys = duplicate_keys_df.columns
    cells_df = latest_cells(
        records.join(duplicate_keys_df, keys, "left_semi"), keys, "position"
    )
    merged_df = duplicate_keys_df.join(collect_cells(cells_df, keys), keys, "left")
    return (
        records.join(duplicate_keys_df, keys, "left_anti")
        .select(*keys, "cells")
        .unionByName(merged_df)
    )


def collect_cells(
    cells_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Collect the output of ``latest_cells`` into one row per key, with cells in write order."""
    entries = F.sort_array(F.collect_list(F.struct("written", "field", "value")))
    cell_map = apply_sql(
        entries, "entries -> map_from_arrays(entries.field, entries.value)"
    )
    return (
        cells_df.groupBy(*hash_prefixed_keys(keys))
        .agg(cell_map.alias("cells"), *extra_aggs)
        .drop("_hash")
    )
