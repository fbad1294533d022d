"""Ragged records as ``map<string,string>`` columns, called cells.

A map keeps what a wide row cannot: each record has its own keys, and an absent key differs from a
null value. None of these functions depends on ``spark.sql.mapKeyDedupPolicy``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.expressions import (
    ColumnOrName,
    apply_sql,
    as_column,
    alias_columns,
)

ID_COLUMN = "_id"

# SQL template that deduplicates the ``entries`` array by key, keeping the last occurrence.
LAST_PER_KEY_SQL = """if(
    size(array_distinct({entries}.key)) = size({entries}),
    {entries},
    transform(
        array(sort_array(transform({entries}, (entry, place) ->
            named_struct('key', entry.key, 'place', place)))),
        by_key -> transform(
            sort_array(filter(by_key, (it, at) -> NOT it.key <=> get(by_key, at + 1).key).place),
            place -> {entries}[place]))[0])"""

_FROM_ENTRIES_SQL = (
    f"entries -> map_from_entries({LAST_PER_KEY_SQL.format(entries='entries')})"
)

# Spark map lookups are linear scans. Above this many keys, ``map_zip_with`` is faster because it
# hashes the keys once.
_MAX_DIRECT_LOOKUP_KEYS = 24

_VALUES_AT_SQL = f"""if(
    size({{keys}}) <= {_MAX_DIRECT_LOOKUP_KEYS},
    transform({{keys}}, key -> {{cells}}[key]),
    slice(
        map_values(map_zip_with(
            map_from_arrays({{keys}}, {{keys}}),
            coalesce({{cells}}, map()),
            (key, _, found) -> found)),
        1,
        size({{keys}})))"""

_MERGE_CELLS_SQL = f"""layers -> CASE
    WHEN layers[1] IS NULL THEN layers[0]
    WHEN layers[0] IS NULL THEN layers[1]
    ELSE map_concat(
        transform(
            array(array_except(map_keys(layers[0]), map_keys(layers[1]))),
            kept -> map_from_arrays(kept, {_VALUES_AT_SQL.format(cells="layers[0]", keys="kept")}))[0],
        layers[1])
    END"""


def entry(key: Column, value: Column) -> Column:
    return F.struct(key.alias("key"), value.alias("value"))


def from_entries(entries: ColumnOrName) -> Column:
    """Build a map from ``entry`` structs, keeping the last value for duplicate keys."""
    return apply_sql(entries, _FROM_ENTRIES_SQL)


def from_row(header: ColumnOrName, values: ColumnOrName) -> Column:
    """Map header names to row values, padding short rows with null and dropping extra values."""
    return from_entries(
        F.transform(header, lambda name, index: entry(name, F.get(values, index)))
    )


def of(*columns: str, **values: ColumnOrName) -> Column:
    """Build a cells map from named columns and keyword arguments, casting values to string."""
    by_name = {name: name for name in columns} | values
    string_values = F.array(
        *(as_column(value).cast("string") for value in by_name.values())
    )
    return F.map_from_arrays(F.lit(list(by_name)), string_values).cast(
        "map<string,string>"
    )


def values_at(cells: ColumnOrName, keys: ColumnOrName) -> Column:
    """Look up distinct keys, returning null for missing ones, in time linear in both inputs."""
    lookup_sql = _VALUES_AT_SQL.format(cells="both.cells", keys="both.keys")
    return apply_sql(
        F.struct(*alias_columns(cells=cells, keys=keys)), f"both -> {lookup_sql}"
    )


def merge_cells(base: ColumnOrName, overrides: ColumnOrName) -> Column:
    """Merge two cells maps. Values in ``overrides`` win even if null; a null map has no keys."""
    return apply_sql(F.array(base, overrides), _MERGE_CELLS_SQL)


def drop_keys(cells: ColumnOrName, *keys: str) -> Column:
    return F.map_filter(cells, lambda key, _: ~key.isin(*keys))


def drop_null_values(cells: ColumnOrName) -> Column:
    return F.map_filter(cells, lambda _, value: value.isNotNull())


def empties_to_null(cells: ColumnOrName) -> Column:
    return F.transform_values(cells, lambda _, value: F.when(value != "", value))
