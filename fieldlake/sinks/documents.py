"""Write each GeoJSON FeatureCollection or CSV table as a single file, regardless of size.

Tasks serialize and sort lines into scratch files in parallel. Each document is then assembled by
copying byte ranges from those files, so no task holds more than one chunk of it in memory.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.sinks.files import is_unsafe_path
from fieldlake.storage import Location, create_temp_folder
from fieldlake.task_io import open_file, put

# Target number of lines a task sorts at a time. Affects parallelism only, not the output.
LINES_PER_PART = 20_000

# File extension -> (prefix, line separator, suffix).
_DELIMITERS_BY_EXTENSION = {
    ".geojson": (b'{"type":"FeatureCollection","features":[\n', b",\n", b"\n]}\n"),
    ".csv": (b"", b"\r\n", b"\r\n"),
}


def _concat_runs_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Concatenate the bytes of consecutive rows with the same key in each (key, bytes) batch."""
    for batch in batches:
        runs, start = pc.run_end_encode(batch[0]), 0
        for key, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield key, b"".join(batch[1][start:end].to_numpy(zero_copy_only=False))
            start = end


def _write_fragments(lines: DataFrame) -> DataFrame:
    """Write separator-prefixed lines to scratch files and return each fragment's byte range."""
    scratch_dir = create_temp_folder(lines.sparkSession, "fragments")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = uuid.uuid4().hex
        keys = []
        offsets = [0]

        def iter_and_index_chunks() -> Iterator[bytes]:
            for key, chunk in _concat_runs_by_key(batches):
                keys.append(key)
                offsets.append(offsets[-1] + len(chunk))
                yield chunk

        if not put(scratch_dir, file_name, iter_and_index_chunks()):
            raise OSError(f"Cannot create files in {scratch_dir}")
        if keys:
            uris = [f"{scratch_dir}/{file_name}"] * len(keys)
            yield pa.record_batch(
                {"key": keys, "uri": uris, "start": offsets[:-1], "end": offsets[1:]}
            )

    separator = F.coalesce(
        *(
            F.when(F.col("path").endswith(ext), F.lit(delimiters[1]))
            for ext, delimiters in _DELIMITERS_BY_EXTENSION.items()
        )
    )
    key_fields = F.split("key", " ", 2)
    return (
        lines.select(
            F.concat_ws(" ", "part", "path").alias("key"),
            F.concat(separator, F.col("line").cast("binary")).alias("text"),
            "position",
        )
        .repartition("key")
        .sortWithinPartitions(F.xxhash64("key"), "key", "position")
        .drop("position")
        .mapInArrow(write_partition, "key string, uri string, start long, end long")
        .select(
            key_fields[1].alias("path"),
            key_fields[0].cast("long").alias("part"),
            "uri",
            "start",
            "end",
        )
    )


def write_documents(lines: DataFrame, folder: str) -> DataFrame:
    """Write one file per ``path`` from its ``line`` values, ordered by ``part`` and ``position``.

    A ``.geojson`` path gets a FeatureCollection and a ``.csv`` path gets CRLF-terminated rows.
    Writes are lazy and happen when the returned DataFrame is evaluated. That DataFrame lists the
    rejected paths with their ``fault``.
    """
    spark = lines.sparkSession
    root_uri = Location(spark, folder).uri()

    def assemble_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        open_cached = lru_cache(64)(open_file)

        def iter_document_chunks(
            path: str, byte_ranges: Iterable[tuple]
        ) -> Iterator[bytes]:
            prefix, separator, suffix = _DELIMITERS_BY_EXTENSION[
                "." + path.rpartition(".")[2]
            ]
            yield prefix
            for index, (*_, uri, start, end) in enumerate(byte_ranges):
                start += 0 if index else len(separator)
                yield open_cached(uri).read_at(end - start, start)
            yield suffix

        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (path, is_unsafe), byte_ranges in groupby(rows, itemgetter(0, 1)):
            if is_unsafe or not put(
                root_uri, path, iter_document_chunks(path, byte_ranges)
            ):
                fault = "unsafe_path" if is_unsafe else "unusable_name"
                yield pa.record_batch({"path": [path], "fault": [fault]})

    # Set the partition count explicitly: byte-range rows are tiny relative to the I/O they trigger.
    return (
        _write_fragments(lines)
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .sortWithinPartitions("path", "part", "start")
        .select("path", is_unsafe_path("path").alias("unsafe"), "uri", "start", "end")
        .mapInArrow(assemble_documents, "path string, fault string")
    )
