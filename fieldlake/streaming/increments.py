"""Helpers for processing a stream in micro-batches.

Most field data can arrive months late and must still be included, so state can never be evicted.
That makes executor state stores unsuitable. State is stored in keyed tables instead, and each
micro-batch reads only the files for its own keys. Merges into these tables are idempotent and
order-independent, so Spark's checkpoint only needs to provide at-least-once delivery.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming.listener import StreamingQueryProgress

from fieldlake.run import Run
from fieldlake.sinks.versions import VersionedOutput
from fieldlake.storage import scratch_scope, stage


def process_available_batches(
    run: Run,
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> list[StreamingQueryProgress]:
    """Call ``batch_fn(batch_df, batch_id)`` on all new data since the last run, then stop."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_fn(stage(batch_df, session=run.spark), batch_id)

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .option("checkpointLocation", run.folder("state", "stream"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query.recentProgress


def append_idempotent(
    output: VersionedOutput, batch_id: int, write: Callable[[str], None]
) -> None:
    """Write a micro-batch as a new output version, unless a previous attempt committed it."""
    suffix = f"-increment-{batch_id}"
    if not any(version.endswith(suffix) for version in output.complete()):
        with output.new(suffix) as version:
            write(version)
