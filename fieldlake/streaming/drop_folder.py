"""Stream new and modified files from a watched folder.

Spark's file source tracks files by name only, so it misses in-place modifications. Each run
therefore compares the folder against a checksum ledger first, and copies the changed files to an
inbox that the stream reads.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.expressions import is_true
from fieldlake.operators.row_streams import repartition_evenly
from fieldlake.run import Run
from fieldlake.sources.folder_tree import list_files
from fieldlake.sources.landing import Landing
from fieldlake.sources.plain_files import compute_file_md5, read_folder_contents
from fieldlake.storage import Location, stage

_FILE_STATUS_COLUMNS = ["file_path", "size_bytes", "modified_at"]
_LEDGER_SCHEMA = (
    "file_path string, size_bytes bigint, modified_at timestamp, file_md5 string"
)


def _flag_edited_files(candidates_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Add ``is_edited`` and each file's previously recorded ``file_md5``."""
    joined_df = repartition_evenly(
        candidates_df.join(
            ledger_df.select("file_path", "file_md5"), "file_path", "left"
        )
    )
    current_md5 = compute_file_md5(
        F.when(F.col("file_md5").isNotNull(), F.col("file_uri"))
    )
    return stage(
        joined_df.withColumn("is_edited", ~is_true(current_md5 == F.col("file_md5")))
    )


def ingest_changed_files(
    run: Run,
    folder: str,
    table: str,
    to_rows: Callable[[DataFrame], DataFrame],
    with_text: bool,
) -> Landing:
    """Append new and modified files to ``table`` in the job's inbox, and return the inbox.

    Only files whose size or modification time changed are read. Each is copied first, so a retried
    micro-batch reads the same bytes. ``to_rows`` receives the copies with their contents, their
    original ``file_path`` and a shared ``landed_at``. After an interrupted run, an unchanged file
    may be ingested again.
    """
    inbox = run.folder("state", "inbox")
    ledger = run.state("seen", _LEDGER_SCHEMA, ["file_path"])
    ledger_df = ledger.read()
    candidates_df = _flag_edited_files(
        list_files(run.spark, folder).join(
            ledger_df, _FILE_STATUS_COLUMNS, "left_anti"
        ),
        ledger_df,
    )
    edited_df = candidates_df.filter("is_edited")
    ledger_updates_df = candidates_df.filter("NOT is_edited")
    if (
        not edited_df.isEmpty()
        or not Location(run.spark, f"{inbox}/{table}.parquet").exists()
    ):
        # Clear the entries first, so these files count as edited after a crash, even if reverted.
        ledger.put(edited_df.select("file_path"))
        copy_path = F.concat(
            F.lit(f"copies/{uuid.uuid4().hex}/"), F.sha2("file_path", 256)
        )
        to_copy_df = edited_df.withColumns(
            {"path": copy_path, "content": F.lit(None).cast("binary")}
        )
        run.land_files(repartition_evenly(to_copy_df), inbox)
        copies_df = stage(read_folder_contents(to_copy_df, inbox, with_text))
        landed_df = to_rows(copies_df.withColumn("landed_at", F.current_timestamp()))
        landed_df.write.parquet(f"{inbox}/{table}.parquet", "append")
        ledger_updates_df = ledger_updates_df.unionByName(
            copies_df, allowMissingColumns=True
        )
    if not ledger_updates_df.isEmpty():
        ledger.put(ledger_updates_df.select(*_FILE_STATUS_COLUMNS, "file_md5"))
    return Landing(run.spark, inbox)
