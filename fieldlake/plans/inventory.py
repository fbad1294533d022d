"""Build an inventory of the files and folders in a filesystem directory tree."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.expressions import let, alias_columns
from fieldlake.operators.faults import accepted, flag_faults
from fieldlake.operators.row_streams import repartition_evenly
from fieldlake.run import Run
from fieldlake.sinks.versions import VersionedOutput
from fieldlake.sources.folder_tree import list_tree
from fieldlake.sources.landing import Landing, Source
from fieldlake.sources.plain_files import compute_file_md5
from fieldlake.storage import stage


def _listing_versions(run: Run) -> VersionedOutput:
    return VersionedOutput(
        run.spark, f"{run.destination}/reports/lake_inventory/listing"
    )


def listing_source(run: Run) -> Landing:
    """Locate ``lake_files`` in the landing zone, falling back to the destination's latest inventory."""
    latest_version = (
        None if run.landing.has("lake_files") else _listing_versions(run).latest()
    )
    return Landing(run.spark, latest_version) if latest_version else run.landing


def _path_prefixes(path: str) -> Column:
    """Return all prefixes of a path, e.g. ``a``, ``a/b`` and ``a/b/c`` for ``a/b/c``."""

    def build_prefixes(segments: Column) -> Column:
        return F.transform(
            segments, lambda _, i: F.array_join(F.slice(segments, 1, i + 1), "/")
        )

    return let(F.split(path, "/"), build_prefixes)


def lake_inventory(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """List every file under the source folder with its MD5, and every folder with its totals.

    Folder file counts and sizes are recursive. The file listing is also persisted as a fallback for
    ``lake_usage`` and ``daily_metrics_snapshot``. Unreadable entries are quarantined; unreadable
    files are still counted but have no checksum. Raises an error if the source folder is missing.
    """
    run = Run(spark, "lake_inventory", source, destination)
    is_file = F.col("kind") == "file"
    entries = repartition_evenly(list_tree(spark, run.landing.folder))
    tree = stage(
        entries.withColumn(
            "md5_hex", compute_file_md5(F.when(is_file, F.col("file_uri")))
        )
    )

    def write_listing() -> None:
        files = tree.filter(is_file).select(
            "file_path", "size_bytes", "md5_hex", "modified_at"
        )
        with _listing_versions(run).new() as version_path:
            files.write.parquet(f"{version_path}/lake_files.parquet")

    flagged_entries = flag_faults(tree, unreadable=is_file & F.col("md5_hex").isNull())
    run.together(write_listing, lambda: run.quarantine(flagged_entries, "file_path"))
    is_full_path = F.col("path") == F.col("file_path")
    return (
        accepted(tree)
        .withColumn("path", F.explode(_path_prefixes("file_path")))
        .groupBy(
            "path",
            F.when(is_full_path, F.col("kind")).otherwise("folder").alias("kind"),
            F.when(is_full_path, F.col("md5_hex")).alias("md5_hex"),
        )
        .agg(
            *alias_columns(
                files=F.count_if(is_file),
                size_bytes=F.sum(F.when(is_file, F.col("size_bytes"))),
            )
        )
        .fillna(0, ["size_bytes"])
        .select("path", "kind", "files", "size_bytes", "md5_hex")
    )
