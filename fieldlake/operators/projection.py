"""Projection helpers for expensive expressions and nested arrays."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import cells
from fieldlake.functions.expressions import ColumnOrName, alias_columns


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated exactly once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, which could
    parse a document twice. Wrapping the columns in a generator blocks that predicate pushdown.
    """
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(**columns)))))


def explode_numbered(
    df: DataFrame,
    items: ColumnOrName,
    position_col: str,
    item_col: str,
    outer: bool = False,
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position.

    With ``outer``, a null or empty array produces one row in which both new columns are null.
    """
    exploded_df = df.select(
        "*", F.posexplode_outer(items).alias(position_col, item_col)
    )
    if not outer:
        # Filtering after the explode stops Catalyst from adding a size check that re-evaluates
        # ``items``.
        exploded_df = exploded_df.filter(F.col(position_col).isNotNull())
    return exploded_df.withColumn(position_col, F.col(position_col) + 1)


def explode_vertices(features: DataFrame) -> DataFrame:
    """Explode ``lines`` to one row per non-null ``vertex``, with ``line_no`` and ``vertex_no``."""
    lines_df = explode_numbered(features, "lines", "line_no", "line")
    return explode_numbered(lines_df, "line", "vertex_no", "vertex").filter(
        "vertex IS NOT NULL"
    )


def explode_table_cells(df: DataFrame) -> DataFrame:
    """Unpivot ``header`` and ``values`` into ``column_no``, ``field`` and ``value``.

    Short rows are padded with nulls, and values beyond the header are dropped.
    """
    aligned = F.slice(F.arrays_zip("header", "values"), 1, F.size("header"))
    return (
        explode_numbered(df, aligned, "column_no", "cell")
        .withColumns({"field": F.col("cell.header"), "value": F.col("cell.values")})
        .drop("header", "values", "cell")
    )


def with_id_in_cells(df: DataFrame) -> DataFrame:
    """Add ``row_id`` to ``cells`` so a row is retained even if all its other cells are empty."""
    id_cell = cells.of(**{cells.ID_COLUMN: "row_id"})
    return df.withColumn("cells", cells.merge_cells("cells", id_cell))


def explode_non_empty_cells(
    df: DataFrame, *keys: str, repeat: Iterable[str] = ()
) -> DataFrame:
    """Explode ``cells`` into one ``field`` and ``value`` row per non-empty cell."""
    exploded_df = df.select(
        *keys, F.explode_outer("cells").alias("field", "value"), *repeat
    )
    return exploded_df.filter(F.col("value") != "")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
