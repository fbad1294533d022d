"""Look up values for the keys of sparse rows without joining a table's full lookup to each row.

With flattened repeat groups, a table's number of distinct keys grows with its row count, while
each row uses only a few of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import cells
from fieldlake.operators.latest import hash_prefixed_keys

# Up to this many keys, it is cheaper to join a table's full lookup to each row. This threshold
# only affects performance, not results.
MAX_NARROW_KEYS = 256


def _hash_keys(keys: Column) -> Column:
    return F.unhex(F.sha2(F.to_json(keys), 256))


def with_lookup_map(df: DataFrame, lookup_df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``, a map of the lookup entries for the keys in each row's ``cells``.

    The map is null if no key matches. ``lookup_df`` has three columns: the table (same column name
    as in ``df``), a key that is unique within that table, and a value. Rows of a table that have
    the same key set share one lookup.
    """
    table_col, key_col, value_col = lookup_df.columns
    sorted_keys = F.sort_array(F.map_keys("cells"))
    join_keys = ["_key_set", table_col]
    lookup_map = F.map_from_entries(
        F.collect_list(cells.entry(F.col(key_col), F.col(value_col)))
    )
    # Group by more than the join key so Spark can split a skewed key set in the join.
    maps_df = (
        df.select(table_col, sorted_keys.alias("_keys"))
        .distinct()
        .withColumn("_key_set", _hash_keys(F.col("_keys")))
        .select(*join_keys, F.explode_outer("_keys").alias(key_col))
        .join(lookup_df, [key_col, table_col])
        .groupBy(*hash_prefixed_keys(join_keys))
        .agg(lookup_map.alias(output_col))
        .select(*join_keys, output_col)
    )
    return (
        df.withColumn("_key_set", _hash_keys(sorted_keys))
        .join(maps_df, join_keys, "left")
        .drop("_key_set")
    )
