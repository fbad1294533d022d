"""Track the versions of files that are delivered repeatedly under the same name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.identifiers import folder_name
from fieldlake.operators.latest import latest
from fieldlake.operators.ordered import with_offset, with_ordinal, with_previous
from fieldlake.run import Run
from fieldlake.sources.landing import Source
from fieldlake.storage import stage
from fieldlake.streaming.drop_folder import ingest_changed_files
from fieldlake.streaming.increments import process_available_batches

_FILE_KEY = ["channel", "target_name", "file_path"]
_DELIVERY_KEY = [*_FILE_KEY, "file_id"]
_METADATA_COLUMNS = [*_DELIVERY_KEY, "landed_at", "size_bytes", "md5_hex"]
_CURRENT_SCHEMA = """
    channel string, target_name string, file_path string, md5_hex string, version_no int"""
_DELIVERY_SCHEMA = (
    f"{_CURRENT_SCHEMA}, file_id bigint, landed_at timestamp, size_bytes bigint"
)


def _with_versions(deliveries_df: DataFrame) -> DataFrame:
    """Add ``version_no``, which is null if the MD5 matches the file's previous delivery."""
    ordered_df = with_ordinal(deliveries_df, "landed_at", "file_id")
    is_new_version = ~F.col("md5_hex").eqNullSafe(F.col("previous"))
    flagged_df = stage(
        with_previous(ordered_df, _FILE_KEY, "place", "md5_hex").withColumn(
            "taken", is_new_version.cast("int")
        )
    )
    version_no = F.when(is_new_version, F.col("offset") + 1).cast("int")
    return with_offset(flagged_df, _FILE_KEY, "place", "taken").select(
        *_METADATA_COLUMNS, version_no.alias("version_no")
    )


def _build_lake_path() -> Column:
    """Build a file's path in the lake.

    A path with an empty, ``.`` or ``..`` segment could resolve to another file, so it is escaped as
    a single segment.
    """
    path = F.col("file_path")
    safe_path = F.when(
        path.rlike(r"(?:^|/)\.{0,2}(?:/|\z)"), folder_name(path)
    ).otherwise(path)
    return F.concat_ws(
        "/", folder_name("channel"), folder_name("target_name"), safe_path
    )


def _prepare_deliveries(uploads_df: DataFrame) -> DataFrame:
    content = F.col("file_text").cast("binary")
    derived_cols = {
        "channel": F.coalesce("channel", F.lit("")),
        "content": content,
        "size_bytes": F.coalesce("size_bytes", F.octet_length(content)),
        "md5_hex": F.coalesce(F.lower("file_md5"), F.md5(content)),
    }
    deliveries_df = uploads_df.filter(
        "file_text IS NOT NULL OR file_md5 IS NOT NULL"
    ).withColumns(derived_cols)
    return deliveries_df.select(*_METADATA_COLUMNS, "content", "file_uri")


def stream_file_changes(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    watch: str | None = None,
    watch_name: str = "files",
    files_per_increment: int | None = None,
) -> DataFrame:
    """Ingest each new file and in-place modification once, and return all file versions.

    Deliveries are the landed uploads or, if ``watch`` is set, the files changed in that folder
    since the last run. A delivery is ``new`` if it is the first for its channel, target and path,
    ``changed`` if its MD5 differs from the previous one, and is skipped otherwise. Out-of-order
    deliveries are sequenced by landing time. The lake stores each file's current content and is
    written only when that content changes.
    """
    run = Run(spark, "stream_file_changes", source, destination)
    delivery_state = run.state("deliveries", _DELIVERY_SCHEMA, _DELIVERY_KEY)
    checksum_state = run.state("checksums", _CURRENT_SCHEMA, _FILE_KEY)

    def to_uploads(files_df: DataFrame) -> DataFrame:
        upload_cols = {"channel": F.lit("watched"), "target_name": F.lit(watch_name)}
        return files_df.withColumns(upload_cols | {"file_id": F.xxhash64("file_uri")})

    def update_current_files(
        batch_df: DataFrame, versions_df: DataFrame, stored_df: DataFrame
    ) -> None:
        sort_key = F.struct("landed_at", "file_id")
        latest_df = stage(
            latest(
                versions_df, _FILE_KEY, sort_key, F.max("version_no").alias("versions")
            )
        )
        changed_df = latest_df.join(stored_df, [*_FILE_KEY, "md5_hex"], "left_anti")
        files_df = batch_df.join(changed_df, _DELIVERY_KEY, "left_semi").withColumn(
            "path", _build_lake_path()
        )
        current_df = latest_df.selectExpr(
            *_FILE_KEY, "md5_hex", "versions AS version_no"
        )
        checksum_state.put(
            current_df.join(stored_df, current_df.columns, "left_anti"),
            lambda: run.land_files(files_df, run.folder("lake", "current")),
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        file_keys_df = batch_df.select(*_FILE_KEY).distinct()
        history_df = (
            delivery_state.read(file_keys_df)
            .select(*_METADATA_COLUMNS)
            .union(batch_df.select(*_METADATA_COLUMNS))
        )
        versions_df = stage(_with_versions(history_df.distinct()))
        run.together(
            lambda: delivery_state.merge(versions_df),
            lambda: update_current_files(
                batch_df, versions_df, checksum_state.read(file_keys_df)
            ),
        )

    landing = run.landing
    if watch:
        landing = ingest_changed_files(
            run, watch, "upload_files", to_uploads, with_text=False
        )
    process_available_batches(
        run,
        _prepare_deliveries(landing.stream("upload_files", files_per_increment)),
        process_batch,
    )
    version_no = F.col("version_no")
    latest_versions_df = checksum_state.read().select(
        *_FILE_KEY, version_no.alias("last_no")
    )
    return (
        delivery_state.read()
        .filter(version_no.isNotNull())
        .join(latest_versions_df, _FILE_KEY)
        .select(
            "file_id",
            *_FILE_KEY,
            F.when(version_no == 1, "new").otherwise("changed").alias("status"),
            *("version_no", "size_bytes", "md5_hex"),
            (version_no == F.col("last_no")).alias("is_current"),
        )
    )
