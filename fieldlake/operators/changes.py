"""Change detection: how upserting records would affect the stored tables.

Both sides have the schema ``(table_name, row_id, cells)``, with cells keyed by column name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.concurrency import together
from fieldlake.functions import cells
from fieldlake.functions.cells import ID_COLUMN
from fieldlake.functions.text import empty_to_null, is_empty
from fieldlake.operators.column_names import rename_cells
from fieldlake.operators.ordered import with_previous
from fieldlake.storage import stage

ROW_KEY = ["table_name", "row_id"]
_MIN_SEQ = -(2**63)


def _cell_diff_flags(new: Column, old: Column) -> Column:
    """Map each column to whether its value differs, listing the columns of ``new`` first.

    Missing, null and empty values compare as equal.
    """
    is_different = F.expr("(key, new, old) -> coalesce(new, '') != coalesce(old, '')")
    return F.call_function("map_zip_with", new, old, is_different)


def has_changed_cells(new: Column, old: Column) -> Column:
    """Return true if any cell present in ``new`` has a different value in ``old``."""
    return F.array_contains(
        F.slice(F.map_values(_cell_diff_flags(new, old)), 1, F.size(new)), True
    )


def differs_in_columns(new: Column, old: Column, columns: Column) -> Column:
    """Return true if the two cell maps differ in any of ``columns``."""
    changed = F.map_filter(_cell_diff_flags(new, old), lambda _, is_changed: is_changed)
    return F.arrays_overlap(F.map_keys(changed), columns)


def distinct_column_names(df: DataFrame, *keys: str) -> DataFrame:
    """Return each distinct ``column_name`` per key, including the id column."""
    names = F.array_append(F.map_keys("cells"), ID_COLUMN)
    return df.select(*keys, F.explode(names).alias("column_name")).distinct()


def _classify_sequential_writes(
    records: DataFrame, stored: DataFrame, *extra_cols: str
) -> DataFrame:
    """Classify records by comparing each cell with its previous write, avoiding a serial replay.

    The stored row is treated as the earliest write. The id is treated as a cell, so it changes
    only when the row is inserted.
    """
    history_df = records.unionByName(
        stored.withColumn("seq", F.lit(_MIN_SEQ)), allowMissingColumns=True
    )
    cells_with_id = cells.merge_cells("cells", cells.of(_id="row_id"))
    writes_df = history_df.select(
        *ROW_KEY,
        "seq",
        *extra_cols,
        F.explode(cells_with_id).alias("column_name", "value"),
    ).withColumn("value", empty_to_null("value"))
    is_changed = ~F.col("value").eqNullSafe(F.col("previous"))
    outcome = (
        F.when(F.bool_or(is_changed & (F.col("column_name") == ID_COLUMN)), "inserted")
        .when(F.bool_or(is_changed), "updated")
        .otherwise("unchanged")
    )
    return (
        with_previous(writes_df, [*ROW_KEY, "column_name"], "seq", "value")
        .filter(F.col("seq") != _MIN_SEQ)
        .groupBy("table_name", "seq", *extra_cols)
        .agg(outcome.alias("outcome"))
    )


def classify_writes(
    records: DataFrame, mapping: DataFrame, stored: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the ``outcome`` of each record when all records are applied in ``seq`` order.

    The outcome is ``inserted``, ``updated``, ``unchanged`` or ``rejected``. Records must still use
    their source keys, all covered by ``mapping``, and are deduplicated by ``seq``. ``stored`` holds
    the existing rows for their ids. Ids that occur once are classified with a single row-level
    join; only records with duplicate ids are exploded into cells.
    """
    valid_df = records.filter(~is_empty("row_id"))
    duplicates_df = valid_df.groupBy(*ROW_KEY).count().filter("count > 1").drop("count")
    mapping, stored, duplicate_keys_df = together(
        records.sparkSession,
        lambda: stage(mapping),
        lambda: stage(stored),
        lambda: stage(duplicates_df),
    )
    renamed_df = rename_cells(valid_df, mapping)
    stored_cells = F.col("stored_cells")
    outcome = (
        F.when(stored_cells.isNull(), "inserted")
        .when(has_changed_cells(F.col("cells"), stored_cells), "updated")
        .otherwise("unchanged")
    )
    record_cols = ["table_name", "seq", *extra_cols]
    single_write_df = renamed_df.join(duplicate_keys_df, ROW_KEY, "left_anti").join(
        stored.withColumnRenamed("cells", "stored_cells"), ROW_KEY, "left"
    )
    rejected_df = (
        records.filter(is_empty("row_id"))
        .select(*record_cols, F.lit("rejected"))
        .distinct()
    )
    multi_write_df = _classify_sequential_writes(
        renamed_df.join(duplicate_keys_df, ROW_KEY, "left_semi").dropDuplicates(
            ["seq"]
        ),
        stored.join(duplicate_keys_df, ROW_KEY, "left_semi"),
        *extra_cols,
    )
    return multi_write_df.union(single_write_df.select(*record_cols, outcome)).union(
        rejected_df
    )


def _batch_schema_changes(
    records: DataFrame, mapping: DataFrame, stored_columns: DataFrame, batch_col: str
) -> DataFrame:
    """Return the existing (``shared``) and new (``added``) columns per table and batch."""
    name = F.col("column_name")
    has_id = ~is_empty("row_id")
    source_key = F.explode_outer(F.when(has_id, F.map_keys("cells"))).alias(
        "original_column"
    )
    is_added = F.col("has_id") & F.col("is_stored").isNull()
    return (
        records.select("table_name", batch_col, has_id.alias("has_id"), source_key)
        .distinct()
        .join(mapping, ["table_name", "original_column"], "left")
        .withColumn("column_name", F.explode(F.array("sql_column", F.lit(ID_COLUMN))))
        .join(
            stored_columns.withColumn("is_stored", F.lit(True)),
            stored_columns.columns,
            "left",
        )
        .groupBy("table_name", batch_col)
        .agg(
            F.collect_set(F.when(F.col("is_stored"), name)).alias("shared"),
            F.sort_array(F.collect_set(F.when(is_added, name))).alias("added"),
        )
    )


def preview_changes(
    records: DataFrame,
    mapping: DataFrame,
    stored: DataFrame,
    stored_columns: DataFrame,
    batch_col: str,
) -> DataFrame:
    """Summarize the inserts, updates and new columns per table if each batch were applied alone.

    Records must still use their source keys, all covered by ``mapping``. They are deduplicated by
    ``position``, and those without an id are not counted. ``stored`` holds at least the existing
    rows for their ids, and ``stored_columns`` the ``distinct_column_names`` of their tables. A
    record is an update if it differs from its stored row in a column the batch and table share.
    """
    keys = ["table_name", batch_col]
    schema_changes_df = stage(
        _batch_schema_changes(records, mapping, stored_columns, batch_col)
    )
    old_cells = F.col("stored_cells")
    is_update = old_cells.isNotNull() & differs_in_columns(
        F.col("cells"), old_cells, F.col("shared")
    )
    counts_df = (
        rename_cells(records.filter(~is_empty("row_id")), mapping)
        .join(stored.withColumnRenamed("cells", "stored_cells"), ROW_KEY, "left")
        .join(schema_changes_df, keys)
        .select(
            *keys,
            "position",
            old_cells.isNull().alias("is_new"),
            is_update.alias("is_update"),
        )
        .distinct()
        .groupBy(*keys)
        .agg(
            F.count_if("is_new").alias("new_rows"),
            F.count_if("is_update").alias("updates"),
        )
    )
    return (
        schema_changes_df.join(counts_df, keys, "left")
        .fillna(0, ["new_rows", "updates"])
        .select(
            *keys,
            F.array_contains("shared", ID_COLUMN).alias("table_exists"),
            "new_rows",
            "updates",
            F.size("added").cast("bigint").alias("new_columns"),
            F.array_join("added", ",").alias("new_column_names"),
        )
    )
