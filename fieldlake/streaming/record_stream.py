"""Incrementally upsert a stream of variable-schema records into warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions import cells
from fieldlake.functions.cells import ID_COLUMN
from fieldlake.functions.text import empty_to_null, is_empty
from fieldlake.operators.changes import ROW_KEY
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.operators.latest import collect_cells, latest_cells
from fieldlake.operators.projection import with_id_in_cells
from fieldlake.run import Run
from fieldlake.sources.landing import Source
from fieldlake.storage import stage
from fieldlake.streaming.increments import process_available_batches

_LEDGER_SCHEMA = (
    "table_name string, row_id string, field string, value string, last_seq bigint"
)


def stream_upsert(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Upsert records that may be late or duplicated, and return every cell the stream has written.

    A state table tracks the ``seq`` that last wrote each cell, so a late record updates only the
    cells that no newer record has written.
    """
    run = Run(spark, "stream_upsert", source, destination)
    cell_state = run.state("cells", _LEDGER_SCHEMA, [*ROW_KEY, "field"])

    def upsert_records(records_df: DataFrame) -> None:
        latest_df = latest_cells(with_id_in_cells(records_df), ROW_KEY, "seq").select(
            *ROW_KEY,
            "field",
            empty_to_null("value").alias("value"),
            F.col("written.record").alias("last_seq"),
        )
        # Also accept an equal seq, so a batch replayed after a restart is still written to the
        # warehouse tables.
        updates_df = cell_state.merge(
            latest_df, lambda new, old: new["last_seq"] >= old["last_seq"]
        )
        rows_df = collect_cells(
            updates_df.withColumn("written", F.col("last_seq")),
            ROW_KEY,
            F.min("last_seq").alias("position"),
        )
        run.warehouse.upsert(
            stage(rows_df.withColumn("cells", cells.drop_keys("cells", ID_COLUMN))),
            unique=True,
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run.together(
            lambda: upsert_records(accepted(batch_df)), lambda: run.quarantine(batch_df)
        )

    stream_df = run.landing.stream("incoming_records", files_per_increment)
    process_available_batches(
        run, flag_faults(stream_df, no_id=is_empty("row_id")), process_batch
    )
    return cell_state.read()
