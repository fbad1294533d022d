"""A warehouse of any number of tables with evolving schemas, written together in one Spark job.

All tables share one keyed table, so a run that touches thousands of them needs no per-table loop.
Dated rows are bucketed by month, and all other rows by a hash of the table name. Within a bucket,
files are range-partitioned by table and id, so operations on some tables or rows skip the files of
the others.

Dynamic-schema rows store their columns as strings in the ``cells`` map, so adding a column needs no
rewrite. Fixed-schema rows store them as typed Parquet columns, in a struct named after the schema;
``layouts/`` lists those structs. An append-only catalog records every column with its type and the
source key that maps to it, if any.
"""

import hashlib
import posixpath
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldlake.concurrency import together
from fieldlake.functions import cells
from fieldlake.functions.cells import ID_COLUMN
from fieldlake.functions.expressions import is_true, quote_identifier
from fieldlake.operators.changes import (
    ROW_KEY,
    distinct_column_names,
    has_changed_cells,
)
from fieldlake.operators.column_names import map_new_keys, rename_cells
from fieldlake.operators.latest import merge_duplicate_records
from fieldlake.operators.projection import union_all
from fieldlake.sinks.keyed_table import KeyedTable
from fieldlake.sinks.versions import VersionedOutput
from fieldlake.storage import Location, create_empty_df, stage

ROWS_SCHEMA = "table_name string, row_id string, cells map<string,string>"
CATALOG_SCHEMA = (
    "table_name string, original_column string, sql_column string, data_type string"
)
COLUMN_MAPS_SCHEMA = "table_name string, column_map array<struct<original_column:string,sql_column:string>>"

_STORED_COLUMN_ALIASES = {"cells": "stored_cells", "month": "stored_month"}

# Part of the storage format: a warehouse must be read with the bucket count it was written with.
TABLE_BUCKETS = 16
# Optional date column for ``upsert_typed`` that sets a row's month partition. It is not stored.
PARTITION_DATE_COLUMN = "filed_under"

# Dates in the first and last month to read, inclusive.
MonthRange = tuple[date, date]
ALL_MONTHS = date.min, date.max


def _bucket() -> Column:
    """Return a row's bucket: its ``month`` as YYYYMM or, if null, a hash of its table name."""
    return F.coalesce(
        "month", F.crc32(F.col("table_name").cast("binary")) % TABLE_BUCKETS
    )


def _with_null_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.lit(None).cast("int"))


def _with_partition_tombstones(changed_df: DataFrame) -> DataFrame:
    """Add a tombstone in ``stored_month`` for each row that moves to a different ``month``.

    Rows with null ``cells`` are also marked as deleted.
    """
    no_move = F.col("stored_cells").isNull() | F.col("month").eqNullSafe(
        F.col("stored_month")
    )
    copies = F.explode(F.when(no_move, F.lit([False])).otherwise(F.lit([False, True])))
    is_old = F.col("is_old")
    updates = {
        "month": F.when(is_old, F.col("stored_month")).otherwise(F.col("month")),
        "deleted": F.when(is_old | F.col("cells").isNull(), True),
    }
    return (
        changed_df.withColumn("is_old", copies)
        .withColumns(updates)
        .drop("is_old", *_STORED_COLUMN_ALIASES.values())
    )


def _column_maps_to_catalog(column_maps: DataFrame) -> DataFrame:
    """Convert stored column maps to catalog entries, keeping the first non-null pair per key."""
    pairs = cells.from_entries(F.expr("""filter(
            cast(reverse(column_map) AS array<struct<key:string, value:string>>),
            pair -> pair.key IS NOT NULL AND pair.value IS NOT NULL)"""))
    return column_maps.select(
        "table_name",
        F.explode(pairs).alias("original_column", "sql_column"),
        F.lit("string").alias("data_type"),
    )


def _struct_to_cells(layout: str, field_names: Sequence[str]) -> Column:
    return cells.of(**{name: F.col(layout)[name] for name in field_names})


class Warehouse:
    """The tables in ``folder``, layered over any pre-existing ``stored_rows``.

    ``column_maps`` lists the form tables with their stored mappings. For these tables, column names
    are derived from slash-separated keys leaf first. ``replacements`` are string substitutions
    applied to a key before its column name is derived.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored_rows: DataFrame | None = None,
        column_maps: DataFrame | None = None,
        replacements: Sequence[tuple[str, str]] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._replacements = replacements
        self._rows = KeyedTable(
            spark,
            f"{folder}/rows",
            self._stored_schema,
            ROW_KEY,
            None if stored_rows is None else _with_null_month(stored_rows),
            bucket=_bucket(),
            obsolete=is_true("deleted"),
        )
        self._catalog = VersionedOutput(spark, f"{folder}/columns")
        self._layouts: dict[str, StructType] = {}
        if column_maps is None:
            column_maps = create_empty_df(spark, COLUMN_MAPS_SCHEMA)
        self._column_maps = column_maps.filter("column_map IS NOT NULL")

    def rows(
        self, tables: Sequence[str] | None = None, months: MonthRange = ALL_MONTHS
    ) -> DataFrame:
        """Return the current ``(table_name, row_id, cells)`` of ``tables``, or of all tables.

        Partitions outside ``months`` are pruned; rows without a month are always read.
        """
        return self._with_cells(self._current(tables, months)).drop("month")

    def rows_matching(self, keys: DataFrame) -> DataFrame:
        """Like ``rows``, filtered by distinct ``table_name`` or ``(table_name, row_id)`` keys."""
        return self._with_cells(self._matching(keys)).drop("month")

    def tables(self, table_filter: DataFrame | None = None) -> DataFrame:
        """Return the existing tables with their row counts in ``stored_rows``.

        ``table_filter`` optionally restricts the result to a set of distinct table names.
        """
        df = self._current() if table_filter is None else self._matching(table_filter)
        return df.groupBy("table_name").agg(F.count("*").alias("stored_rows"))

    def catalog(self) -> DataFrame:
        """Return each table's ``original_column`` with its ``sql_column`` and ``data_type``."""
        return self._entries().filter("original_column IS NOT NULL")

    def columns(self, table_filter: DataFrame | None = None) -> DataFrame:
        """Return ``(table_name, column_name, data_type)`` for all tables, or ``table_filter``.

        Columns come from the catalog, plus ``_id`` for each non-empty table. Cells are read only
        for base rows that ``compact`` has not migrated yet.
        """
        entries = self._entries().withColumnRenamed("sql_column", "column_name")
        dfs = [
            entries,
            self.tables(table_filter).withColumn("column_name", F.lit(ID_COLUMN)),
        ]
        if (base := self._rows.base) is not None:
            dfs.append(
                distinct_column_names(base, "table_name").filter(
                    F.col("column_name") != ID_COLUMN
                )
            )
        columns_df = union_all(dfs)
        if table_filter is not None:
            columns_df = columns_df.join(table_filter, "table_name", "left_semi")
        dtype = F.coalesce(F.max_by("data_type", "original_column"), F.lit("string"))
        return columns_df.groupBy("table_name", "column_name").agg(
            dtype.alias("data_type")
        )

    def table(self, name: str, months: MonthRange = ALL_MONTHS) -> DataFrame:
        """Return one table as a wide DataFrame: ``_id``, then its typed columns sorted by name.

        Predicate pushdown and column pruning apply to rows written with ``upsert_typed``.
        """
        columns = self.columns(self._names([name])).drop("table_name")
        return self._wide(name, dict(columns.collect()), months)

    def create_views(self, table_filter: DataFrame | None = None) -> list[str]:
        """Register all tables, or those in ``table_filter``, as temp views; return their names."""
        schemas = defaultdict(dict)
        for name, column, dtype in self.columns(table_filter).collect():
            schemas[name][column] = dtype
        names = sorted(name for name in schemas if name and ID_COLUMN in schemas[name])

        def create_view(name: str) -> None:
            self._wide(name, schemas[name], ALL_MONTHS).createOrReplaceTempView(
                quote_identifier(name)
            )

        together(self._spark, *(partial(create_view, name) for name in names))
        return names

    def catalog_after(self, records: DataFrame) -> DataFrame:
        """Preview the catalog that would result from these records, without writing anything."""
        return self.catalog().unionByName(self._new_entries(records))

    def add_columns(self, records: DataFrame) -> DataFrame:
        """Add a string column for each new key in the records; return the new catalog entries."""
        return self._extend_catalog(self._new_entries(records))

    def upsert(
        self,
        records: DataFrame,
        unique: bool = False,
        before_commit: Callable[[DataFrame, DataFrame], object] | None = None,
    ) -> None:
        """Upsert ``(table_name, row_id, cells, position)`` records in ``position`` order.

        A record overwrites the cells it contains, even with null, and leaves the rest unchanged.
        Empty strings are stored as null, and records without an id are skipped. Set ``unique`` if
        ids are unique within each table, to skip the deduplication shuffles. ``before_commit`` is
        called with the updated catalog and the stored rows that match the records; no rows are
        committed until it returns.
        """
        rows = records.filter(F.col("row_id") != "")
        keys = rows.select(*ROW_KEY) if unique else rows.select(*ROW_KEY).distinct()

        def deduplicate() -> DataFrame:
            if unique:
                return rows
            duplicate_keys = stage(
                rows.groupBy(*ROW_KEY).count().filter("count > 1").drop("count")
            )
            return (
                rows
                if duplicate_keys.isEmpty()
                else merge_duplicate_records(rows, duplicate_keys)
            )

        _, stored_df, rows = together(
            self._spark,
            lambda: self.add_columns(records),
            lambda: self._look_up(keys),
            deduplicate,
        )
        catalog = self.catalog()
        hooks = (
            [partial(before_commit, catalog, stored_df.drop("month"))]
            if before_commit
            else []
        )
        self._rows.put(
            self._ragged_changes(rename_cells(rows, catalog), stored_df), *hooks
        )

    def upsert_named(self, rows: DataFrame) -> None:
        """Upsert unique ``(table_name, row_id, cells)`` rows whose cell keys are column names."""
        _, stored_df = together(
            self._spark,
            lambda: self._declare(rows),
            lambda: self._look_up(rows.select(*ROW_KEY)),
        )
        self._rows.put(self._ragged_changes(rows, stored_df))

    def upsert_typed(self, *dfs: DataFrame) -> None:
        """Atomically upsert fixed-schema DataFrames with ``table_name`` and a unique ``row_id``.

        If a DataFrame has ``PARTITION_DATE_COLUMN``, its rows are partitioned by that date's month.
        """
        entry_dfs, layouts = [], []
        for df in dfs:
            names, dtypes = map(
                list, zip(*df.drop(*ROW_KEY, PARTITION_DATE_COLUMN).dtypes)
            )
            layouts.append(self._layout_for(names, dtypes))
            column_types = F.explode(F.map_from_arrays(F.lit(names), F.lit(dtypes)))
            tables = df.select("table_name").distinct()
            entry_dfs.append(
                tables.select("*", column_types.alias("sql_column", "data_type"))
            )
        entries = union_all(entry_dfs).withColumn(
            "original_column", F.col("sql_column")
        )
        new_entries = entries.join(
            self.catalog(), ["table_name", "original_column"], "left_anti"
        )
        keys = union_all(df.select(*ROW_KEY) for df in dfs)
        _, stored_df = together(
            self._spark,
            lambda: self._extend_catalog(new_entries),
            lambda: stage(self._matching(keys)),
        )
        self._rows.put(
            union_all(map(partial(self._typed_changes, stored_df), dfs, layouts))
        )

    def replace(self, tables: DataFrame, rows: DataFrame) -> None:
        """Atomically overwrite the tables listed in ``tables.table_name`` with ``rows``."""
        names = tables.select("table_name").distinct()
        stored_df = self._with_cells(self._matching(names)).withColumnsRenamed(
            _STORED_COLUMN_ALIASES
        )
        new, old = F.col("cells"), F.col("stored_cells")
        is_changed = (
            new.isNull() | old.isNull() | (F.map_entries(new) != F.map_entries(old))
        )
        changed_df = (
            rows.select(*ROW_KEY, new)
            .join(stored_df, ROW_KEY, "full")
            .filter(is_changed)
        )
        self._rows.put(
            _with_partition_tombstones(_with_null_month(changed_df)),
            lambda: self._declare(rows),
        )

    def compact(self) -> None:
        """Rewrite all tables as one snapshot, migrating the base rows into it."""
        if (base := self._rows.base) is not None:
            self._declare(base)
        self._rows.compact()

    def _stored_schema(self) -> str:
        files = Location(self._spark, f"{self._folder}/layouts").glob("typed_*")
        self._layouts = self._layouts | {
            posixpath.basename(file): StructType.fromDDL(
                Location(self._spark, file).read_text()
            )
            for file in files
            if posixpath.basename(file) not in self._layouts
        }
        struct_ddls = [
            f"{name} struct<{layout.toDDL()}>" for name, layout in self._layouts.items()
        ]
        return ", ".join(
            [ROWS_SCHEMA, "month int, deleted boolean, layout string", *struct_ddls]
        )

    def _names(self, tables: Sequence[str]) -> DataFrame:
        names = F.explode(F.lit(list(tables)).cast("array<string>"))
        return self._spark.range(1, numPartitions=1).select(names.alias("table_name"))

    def _month_buckets(self, months: MonthRange) -> set[int]:
        first, last = (day.year * 100 + day.month for day in months)
        return {
            bucket for bucket in self._rows.written_buckets() if first <= bucket <= last
        }

    def _current(
        self, tables: Sequence[str] | None = None, months: MonthRange = ALL_MONTHS
    ) -> DataFrame:
        if tables is None:
            hash_buckets = set(range(TABLE_BUCKETS))
            buckets = (
                None
                if months == ALL_MONTHS
                else hash_buckets | self._month_buckets(months)
            )
            return self._rows.read(buckets=buckets).filter("deleted IS NULL")
        hash_buckets = {zlib.crc32(name.encode()) % TABLE_BUCKETS for name in tables}
        df = self._rows.read(
            None, hash_buckets | self._month_buckets(months), self._names(tables)
        )
        return df.filter(
            F.col("table_name").isin(list(tables)) & F.col("deleted").isNull()
        )

    def _matching(self, keys: DataFrame) -> DataFrame:
        buckets = range(TABLE_BUCKETS)
        if written_buckets := self._rows.written_buckets():
            month_buckets = {
                bucket for bucket in written_buckets if bucket >= TABLE_BUCKETS
            }
            buckets = month_buckets | self._rows.buckets_of(_with_null_month(keys))
        return self._rows.read(keys, buckets).filter("deleted IS NULL")

    def _wide(
        self, name: str, columns: dict[str, str], months: MonthRange
    ) -> DataFrame:
        rows = self._current([name], months)
        dtypes = {
            column: dtype for column, dtype in columns.items() if column != ID_COLUMN
        }

        def project(layout: str | None, fields: Sequence[str]) -> DataFrame:
            value_cols = [
                F.col(layout if column in fields else "cells")[column]
                .try_cast(dtype)
                .alias(column)
                for column, dtype in sorted(dtypes.items())
            ]
            layout_df = rows.filter(F.col("layout").eqNullSafe(layout))
            return layout_df.select(F.col("row_id").alias(ID_COLUMN), *value_cols)

        compatible_layouts = {
            layout: schema.names
            for layout, schema in self._layouts.items()
            if {*schema.names} <= {*dtypes}
        }
        return union_all(
            project(layout, fields)
            for layout, fields in {None: (), **compatible_layouts}.items()
        )

    def _with_cells(self, stored_df: DataFrame, *extra_cols: Column) -> DataFrame:
        all_cells = F.col("cells")
        for name in self._layouts.keys() & stored_df.columns:
            merged = F.map_concat(
                "cells", _struct_to_cells(name, self._layouts[name].names)
            )
            all_cells = F.when(F.col("layout") == name, merged).otherwise(all_cells)
        return stored_df.select(
            *ROW_KEY, all_cells.alias("cells"), "month", *extra_cols
        )

    @cached_property
    def _stored_catalog(self) -> DataFrame:
        return _column_maps_to_catalog(self._column_maps)

    def _entries(self) -> DataFrame:
        stored_df = self._stored_catalog
        versions = self._catalog.complete()
        if not versions:
            return stored_df
        return stored_df.unionByName(
            self._spark.read.schema(CATALOG_SCHEMA).parquet(*versions)
        )

    def _declare(self, rows: DataFrame) -> None:
        """Register the rows' columns without a source key, so any key can still map to them."""
        columns = distinct_column_names(rows, "table_name").filter(
            F.col("column_name") != ID_COLUMN
        )
        entries = columns.selectExpr(
            "table_name",
            "string(NULL) AS original_column",
            "column_name AS sql_column",
            "'string' AS data_type",
        )
        self._extend_catalog(
            entries.join(self._entries(), ["table_name", "sql_column"], "left_anti")
        )

    def _new_entries(self, records: DataFrame) -> DataFrame:
        leaf_first_tables = self._column_maps.select("table_name")
        mappings = map_new_keys(
            records, self.catalog(), leaf_first_tables, self._replacements
        )
        return mappings.withColumn("data_type", F.lit("string"))

    def _extend_catalog(self, entries: DataFrame) -> DataFrame:
        # Columns are committed before rows, so a retry after a failure in between reuses the names.
        with self._catalog.new() as folder:
            entries.write.parquet(folder)
        return self._spark.read.schema(CATALOG_SCHEMA).parquet(folder)

    def _look_up(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match the distinct ``keys``.

        Staging tells Spark their size, so a small result is joined without shuffling the records.
        """
        return stage(self._with_cells(self._matching(keys)))

    @staticmethod
    def _ragged_changes(rows: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return changed rows in storage format, with a null month as any cell may be the date."""
        new, old = F.col("cells"), F.col("stored_cells")
        joined_df = rows.select(*ROW_KEY, new).join(
            stored_df.withColumnsRenamed(_STORED_COLUMN_ALIASES), ROW_KEY, "left"
        )
        changed_df = joined_df.filter(old.isNull() | has_changed_cells(new, old))
        return _with_partition_tombstones(
            _with_null_month(
                changed_df.withColumn("cells", cells.merge_cells(old, new))
            )
        )

    def _layout_for(self, names: Sequence[str], dtypes: Sequence[str]) -> str:
        ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in zip(names, dtypes))
        layout = f"typed_{hashlib.sha256(ddl.encode()).hexdigest()[:12]}"
        if not (
            file := Location(self._spark, f"{self._folder}/layouts/{layout}")
        ).exists():
            file.write_text(ddl)
        return layout

    def _typed_changes(
        self, stored_df: DataFrame, df: DataFrame, layout: str
    ) -> DataFrame:
        """Return changed rows in storage format. Cells that ``df`` lacks are kept as strings."""
        names = df.drop(*ROW_KEY, PARTITION_DATE_COLUMN).columns
        day = (
            F.col(PARTITION_DATE_COLUMN)
            if PARTITION_DATE_COLUMN in df.columns
            else F.lit(None).cast("date")
        )
        month = F.when(F.year(day).between(1, 9999), F.year(day) * 100 + F.month(day))
        incoming_df = df.select(
            *ROW_KEY, F.struct(*names).alias(layout), month.alias("month")
        )

        # Same-layout rows already store their extra cells separately, so skip the string conversion.
        masked_df = stored_df.withColumn("layout", F.nullif("layout", F.lit(layout)))
        previous_df = self._with_cells(
            masked_df, F.col(layout).alias("before")
        ).withColumnsRenamed(_STORED_COLUMN_ALIASES)
        is_unchanged = F.col(layout).eqNullSafe(F.col("before")) & F.expr(
            "month <=> stored_month"
        )
        changed_df = (
            incoming_df.join(previous_df, ROW_KEY, "left")
            .filter(~is_unchanged)
            .drop("before")
        )
        extra_cells = F.coalesce(cells.drop_keys("stored_cells", *names), cells.of())
        return _with_partition_tombstones(
            changed_df.withColumns({"cells": extra_cells, "layout": F.lit(layout)})
        )
