"""Partition raw layer file records by range so that a large file can be decoded in parallel."""

import json
import re
import struct
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import geo, json_nodes
from fieldlake.operators.row_streams import expand_rows

FILE_KEYS = ["file_id", "member_no"]
# A range spans 256 records.
RANGE_BITS = 8


def spread(records_df: DataFrame, keys: Sequence[str], index_column: str) -> DataFrame:
    """Repartition the records by their file's ``keys`` and by ranges of ``index_column``."""
    num_partitions = records_df.sparkSession.sparkContext.defaultParallelism
    return records_df.repartition(
        num_partitions, *keys, F.shiftright(index_column, RANGE_BITS)
    )


def _to_plain_decimal_json(geometry: dict) -> str:
    def format_decimal(match: re.Match) -> str:
        return np.format_float_positional(float(match[0]), trim="0")

    return re.sub(
        r"[\d.]++e[-+]\d++", format_decimal, json.dumps(geometry, allow_nan=False)
    )


def decode_shapes(
    records_df: DataFrame, decode: Callable[[bytes], dict | None]
) -> DataFrame:
    """Repartition the records and replace the binary ``shape`` with its decoded ``geometry``.

    ``decode`` returns GeoJSON or ``None``. Records that fail to decode are flagged with a ``fault``.
    """

    def decode_record(shape: bytes | None, fault: str | None) -> Iterator[tuple]:
        try:
            geometry = None if shape is None else decode(shape)
            yield geometry and _to_plain_decimal_json(geometry), fault
        except (struct.error, LookupError, RecursionError, ValueError):
            yield None, "malformed"

    partitioned_df = spread(records_df, FILE_KEYS, "record_no")
    return (
        expand_rows(
            partitioned_df,
            decode_record,
            ["shape", "fault"],
            "shape string, fault string",
        )
        .withColumn("geometry", geo.geometry_from_node(json_nodes.parse("shape")))
        .drop("shape")
    )
