"""Window calculations that stay parallel under heavy key skew.

A regular window sends all rows of a key to one task. Here each key's rows are split into blocks by
the order column, which must be an integer that is unique within the key. Blocks are processed
independently, then linked by a second window over just one row per block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.expressions import ColumnOrName
from fieldlake.storage import stage

# A block spans about a million order values, so a key with 10^12 rows has about a million blocks.
BLOCK_BITS = 20


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add ``previous``, the lag of ``value_col`` within each key (null for the key's first row)."""
    # The hash doesn't change the grouping; it only gives the sort a high-cardinality first column.
    keys = [F.xxhash64(*keys), *keys]
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks_df = df.withColumn("_block", F.shiftright(order, block_bits)).withColumns(
        {
            "previous": F.lag(value_col).over(block_window),
            "_block_end": F.last(value_col).over(full_block_window),
            "_inside": F.when(F.row_number().over(block_window) > 1, F.col("_block")),
        }
    )
    # The first row of each block goes to the null partition; other rows stay partitioned by block.
    prev_block_end = F.lag("_block_end").over(
        Window.partitionBy(*keys, "_inside").orderBy(order)
    )
    previous = F.when(F.col("_inside").isNull(), prev_block_end).otherwise(
        F.col("previous")
    )
    return blocks_df.select(*df.columns, previous.alias("previous"))


def with_offset(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    size_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add ``offset``, the running total of ``size_col`` per key, excluding the current row."""
    blocks_df = df.withColumn("_block", F.shiftright(order, block_bits))
    block_cumsum = F.sum(size_col).over(Window.partitionBy(*keys).orderBy("_block"))
    block_starts_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(F.sum(size_col).alias(size_col))
        .select(*keys, "_block", (block_cumsum - F.col(size_col)).alias("_start"))
    )
    row_cumsum = F.sum(size_col).over(
        Window.partitionBy(*keys, "_block").orderBy(order)
    )
    offset = F.col("_start") + row_cumsum - F.col(size_col)
    return blocks_df.join(block_starts_df, [*keys, "_block"]).select(
        *df.columns, offset.alias("offset")
    )


def with_ordinal(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Add ``place``, a unique id that increases with ``order`` (with gaps), and stage the rows."""
    return stage(
        df.orderBy(*order).withColumn("place", F.monotonically_increasing_id())
    )


def filter_non_empty_ranges(ranges: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the distinct ranges that contain at least one key, without their bound columns.

    ``low`` and ``high`` are inclusive bounds, given as structs with the columns of ``keys_df``.
    This is a sweep line: keys and bounds are sorted together, and a range is non-empty if more keys
    precede its end than its start. That avoids a cross join, however much the ranges overlap.
    """
    key_cols = keys_df.columns
    range_id = F.struct(*ranges.drop("low", "high").columns).alias("range")

    def select_bound(bound_col: str, tiebreaker: int) -> DataFrame:
        key_fields = (F.col(bound_col)[name].alias(name) for name in key_cols)
        return ranges.select(*key_fields, range_id, F.lit(tiebreaker).alias("turn"))

    events_df = (
        select_bound("low", 0)
        .union(select_bound("high", 2))
        .unionByName(keys_df.withColumn("turn", F.lit(1)), True)
    )
    sorted_df = with_ordinal(events_df, *key_cols, "turn").selectExpr(
        "place", "range", "turn % 2 AS keys"
    )
    bounds_df = with_offset(sorted_df, [], "place", "keys").filter("range IS NOT NULL")
    counts_df = bounds_df.groupBy("range").agg(
        (F.max("offset") - F.min("offset")).alias("keys")
    )
    return counts_df.filter("keys > 0").select("range.*")
