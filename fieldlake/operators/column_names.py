"""Map the keys of semi-structured records to stable, unique column names.

Records have the schema ``(table_name, cells, position)``, where ``position`` is the write order.
A mapping has the schema ``(table_name, original_column, sql_column)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import cells
from fieldlake.functions.cells import ID_COLUMN
from fieldlake.functions.identifiers import MAX_NAME_LENGTH, column_name
from fieldlake.operators.key_lookup import MAX_NARROW_KEYS, with_lookup_map
from fieldlake.operators.latest import hash_prefixed_keys
from fieldlake.operators.unique_names import assign_unique_names

_MAX_STEM_LENGTH = MAX_NAME_LENGTH - len("_001")


def _add_numeric_suffix(name: str, number: int) -> str:
    return f"{name[:_MAX_STEM_LENGTH]}_{number:03d}"


def _collision_group() -> Column:
    """Return the prefix a name shares with its suffixed variants.

    Names can only collide if they have the same prefix.
    """
    return F.regexp_replace(F.substring("name", 1, _MAX_STEM_LENGTH), r"[_\d]+\z", "")


def map_new_keys(
    records: DataFrame,
    mapping: DataFrame,
    leaf_first_tables: DataFrame,
    replacements: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Return mapping rows for keys missing from ``mapping``, named in first-seen order."""
    candidates_df = (
        records.withColumn("keys", F.map_keys("cells"))
        .groupBy(*hash_prefixed_keys(["table_name", "keys"]))
        .agg(F.min("position").alias("position"))
        .select(
            "table_name",
            "position",
            F.posexplode("keys").alias("entry", "original_column"),
        )
        .groupBy(*hash_prefixed_keys(["table_name", "original_column"]))
        .agg(F.min(F.struct("position", "entry")).alias("first_seen"))
        .join(mapping, ["table_name", "original_column"], "left_anti")
        .join(
            leaf_first_tables.withColumn("leaf_first", F.lit(True)),
            "table_name",
            "left",
        )
        .withColumn(
            "name", column_name("original_column", F.col("leaf_first"), replacements)
        )
    )
    assigned_df = assign_unique_names(
        candidates_df.withColumn("family", _collision_group()),
        mapping.withColumnRenamed("sql_column", "name").withColumn(
            "family", _collision_group()
        ),
        family=["table_name", "family"],
        order=["first_seen", "original_column"],
        numbered=_add_numeric_suffix,
        reserved=[ID_COLUMN],
    )
    return assigned_df.select(
        "table_name", "original_column", F.col("name").alias("sql_column")
    )


def _with_renames(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add a ``_renames`` map that covers at least the record's keys that need renaming."""
    changed_df = mapping.filter("original_column != sql_column")
    if (
        not changed_df.groupBy("table_name")
        .count()
        .filter(F.col("count") > MAX_NARROW_KEYS)
        .isEmpty()
    ):
        lookup_df = changed_df.groupBy("table_name", "original_column").agg(
            F.last("sql_column").alias("sql_column")
        )
        return with_lookup_map(records, lookup_df, "_renames")

    pairs = F.collect_list(cells.entry(F.col("original_column"), F.col("sql_column")))
    # Grouping by more than the join key forces a new shuffle if this side is too large to
    # broadcast. Spark needs that shuffle to split a skewed table's partition in the join.
    renames_df = (
        changed_df.groupBy(*hash_prefixed_keys(["table_name"]))
        .agg(cells.from_entries(pairs).alias("_renames"))
        .select("table_name", "_renames")
    )
    return records.join(renames_df, "table_name", "left")


def rename_cells(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rename the keys of ``cells`` to their column names and convert empty strings to null.

    If a stored mapping maps two keys to the same column, the later entry wins.
    """
    renamed = cells.from_entries(
        F.zip_with(
            F.map_entries("cells"),
            cells.values_at("_renames", F.map_keys("cells")),
            lambda cell, name: cells.entry(
                F.coalesce(name, cell["key"]), cell["value"]
            ),
        )
    )
    mapped_cells = F.when(F.col("_renames").isNull(), F.col("cells")).otherwise(renamed)
    return (
        _with_renames(records, mapping)
        .withColumn(
            "cells", F.coalesce(cells.empties_to_null(mapped_cells), cells.of())
        )
        .drop("_renames")
    )
