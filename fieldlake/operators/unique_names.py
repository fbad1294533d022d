"""Assign unique names in order, resolving collisions with the first available numeric suffix."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_unique_names(
    candidates_df: DataFrame,
    existing_df: DataFrame,
    family: Sequence[str],
    order: Sequence[str],
    numbered: Callable[[str, int], str],
    reserved: Sequence[str] = (),
) -> DataFrame:
    """Keep each candidate's ``name`` if unused, or replace it with its first unused variant.

    Variants are generated by ``numbered``. Candidates are processed in ``order``, after the names
    in ``existing_df``. This is inherently sequential, but only among names that can collide. The
    caller must give such names equal ``family`` column values in both DataFrames; these groups are
    resolved in parallel, each in a single pass.
    """

    def resolve_collisions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key = None
        used_names = set()
        next_suffix = {}
        for batch in batches:
            names = []
            columns = batch.select(["name", "is_claim", *family])
            for name, is_candidate, *key in zip(
                *(column.to_pylist() for column in columns)
            ):
                if key != current_key:
                    current_key = key
                    used_names = set(reserved)
                    next_suffix = {}
                if is_candidate and name in used_names:
                    base_name, counter_key = name, numbered(name, 0)
                    suffix = next_suffix.get(counter_key, 1)
                    while (name := numbered(base_name, suffix)) in used_names:
                        suffix += 1
                    next_suffix[counter_key] = suffix + 1
                used_names.add(name)
                names.append(name)
            name_index = batch.schema.get_field_index("name")
            yield batch.set_column(name_index, "name", pa.array(names, pa.string()))

    sorted_df = (
        candidates_df.withColumn("is_claim", F.lit(True))
        .unionByName(existing_df.select(*family, "name"), allowMissingColumns=True)
        .repartition(*family)
        .sortWithinPartitions(*family, "is_claim", *order)
    )
    return (
        sorted_df.mapInArrow(resolve_collisions, sorted_df.schema)
        .filter("is_claim")
        .drop("is_claim")
    )
