"""Expand rows that reference files into rows of their contents, using bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlake.functions.expressions import ColumnOrName, as_column

_BATCH_BYTES = 16 << 20


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition across all cores, as Spark cannot estimate the work that small rows represent."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _estimate_bytes(value: object) -> int:
    if isinstance(value, str | bytes):
        return len(value)
    return value.nbytes if isinstance(value, pa.Array) else 0


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values[0], pa.Array):
        return pa.concat_arrays(values)
    return pa.array(values, arrow_type)


def expand_rows(
    df: DataFrame,
    expand_fn: Callable[..., Iterable[tuple]],
    arguments: Sequence[ColumnOrName],
    added_schema: str | StructType,
    dropped: Sequence[str] = (),
    row_bytes: int = 1024,
) -> DataFrame:
    """Emit one row per tuple from ``expand_fn(*arguments)``, adding the ``added_schema`` columns.

    Unlike exploding a UDF result, this streams its output instead of materializing the full
    expansion of a row or batch. ``row_bytes`` is the estimated row size excluding top-level strings
    and bytes. A column may instead supply all its values as single-element Arrow arrays, whose
    sizes also count towards the batch size.
    """
    new_schema = (
        StructType.fromDDL(added_schema)
        if isinstance(added_schema, str)
        else added_schema
    )
    base_schema = df.drop(*dropped, *new_schema.names).schema
    arrow_types = to_arrow_schema(new_schema).types

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_batch() -> pa.RecordBatch:
            source_indices, *new_columns = zip(*rows)
            base_columns = [
                column.take(source_indices)
                for column in batch.columns[: len(base_schema)]
            ]
            return pa.record_batch(
                [*base_columns, *map(_to_arrow_array, new_columns, arrow_types)],
                base_schema.names + new_schema.names,
            )

        for batch in batches:
            rows, buffered_bytes = [], 0
            for source_index, values in enumerate(
                zip(*batch.columns[len(base_schema) :])
            ):
                for row in expand_fn(*(value.as_py() for value in values)):
                    rows.append((source_index, *row))
                    buffered_bytes += row_bytes + sum(map(_estimate_bytes, row))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_batch()
                        rows, buffered_bytes = [], 0
            if rows:
                yield build_batch()

    arg_cols = [
        as_column(arg).alias(f"_argument_{i}") for i, arg in enumerate(arguments)
    ]
    return df.select(*base_schema.names, *arg_cols).mapInArrow(
        expand_batches, StructType([*base_schema, *new_schema])
    )
