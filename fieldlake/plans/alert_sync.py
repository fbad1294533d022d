"""Incrementally mirror the change-alert provider's bucket into the lake."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.dates import (
    DEFAULT_LOOKBACK_MONTHS,
    DEFAULT_TODAY,
    lookback_start,
    month_on_or_after,
)
from fieldlake.functions.expressions import is_true
from fieldlake.functions.text import from_base64, has_extension
from fieldlake.operators.latest import latest
from fieldlake.run import Run
from fieldlake.sources.landing import Landing, Source
from fieldlake.sources.plain_files import decode_file_bytes_or_raw
from fieldlake.storage import stage

ALERTS_FOLDER = "change_detection/alerts"
IMAGE_EXTENSIONS = ("tif", "tiff")
_CONTENT_COLUMNS = ("file_text", "file_uri")
_DATED_PATH_PATTERN = r"^\d++/[^/]*+/\d++/\d++/[^/]++\z"


def _path_segment(index: int) -> Column:
    return F.get(F.split("object_path", "/"), index)


def with_lake_path(objects: DataFrame) -> DataFrame:
    """Add ``territory_id``, ``alert_key`` and ``lake_path``.

    Object paths follow ``TERRITORY/KIND/YEAR/MONTH/FILE``; any other path is kept unchanged.
    """
    territory, _, year, month, file_name = map(_path_segment, range(5))
    alert_key = F.substring_index(F.substring_index(file_name, ".", 1), "_", -1)
    images_folder = F.when(has_extension(file_name, *IMAGE_EXTENSIONS), "images")
    mirror_path = F.concat_ws(
        "/",
        F.lit(ALERTS_FOLDER),
        territory,
        year,
        month,
        alert_key,
        images_folder,
        file_name,
    )
    path = F.col("object_path")
    return objects.withColumns(
        {
            "territory_id": territory.try_cast("bigint"),
            "alert_key": alert_key,
            "lake_path": F.when(path.rlike(_DATED_PATH_PATTERN), mirror_path).otherwise(
                path
            ),
        }
    )


def recent_objects(landing: Landing, start: date, territory: int | None) -> DataFrame:
    """Return alert files from the month of ``start`` onward, optionally for one territory."""
    objects = landing.table("bucket_objects").filter(
        F.col("object_path").rlike(_DATED_PATH_PATTERN)
        & has_extension("object_path", "geojson", *IMAGE_EXTENSIONS)
        & month_on_or_after(
            _path_segment(2).try_cast("bigint"),
            _path_segment(3).try_cast("bigint"),
            start,
        )
    )
    return (
        objects
        if territory is None
        else objects.filter(_path_segment(0).try_cast("bigint") == territory)
    )


def with_content(listing: DataFrame, objects: DataFrame) -> DataFrame:
    """Join content onto the listing, which is staged so that it can be broadcast if small."""
    return objects.select("object_path", *_CONTENT_COLUMNS).join(
        stage(listing), "object_path"
    )


def changed_objects(objects: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Return new and changed objects, with the ``with_lake_path`` columns but without content.

    Adds ``status``. A checksum that is missing on either side counts as a change.
    """
    incoming = with_lake_path(objects.drop(*_CONTENT_COLUMNS)).withColumn(
        "md5_hex", F.lower(F.hex(from_base64("md5_base64")))
    )
    stored = lake_files.filter(
        F.col("file_path").startswith(f"{ALERTS_FOLDER}/")
    ).select("file_path", F.lower("md5_hex").alias("stored_md5"))
    return (
        incoming.join(stored, F.col("lake_path") == F.col("file_path"), "left")
        .filter(
            ~is_true(
                (F.col("md5_hex") == F.col("stored_md5")) & (F.col("md5_hex") != "")
            )
        )
        .withColumn(
            "status", F.when(F.col("file_path").isNull(), "new").otherwise("changed")
        )
        .drop("file_path", "stored_md5")
    )


class MirrorState:
    """A job's sync state: the lake listing plus the checksums of the files it has copied."""

    def __init__(self, run: Run, start: date, territory: int | None = None):
        self._run = run
        self._copied = run.state(
            "checksums", "file_path string, md5_hex string", ["file_path"]
        )
        self.objects = recent_objects(run.landing, start, territory)

    def changes(self) -> DataFrame:
        """Return ``changed_objects``, except those with no checksum and already copied content."""
        copied = self._copied.read()
        lake_listing = self._run.landing.table("lake_files").select(*copied.columns)
        lake_files = lake_listing.join(copied, "file_path", "left_anti").union(copied)
        is_checksum_missing = from_base64("md5_base64").isNull()
        content_metadata = {
            "content_md5": F.when(
                is_checksum_missing, F.md5(decode_file_bytes_or_raw("object_path"))
            ),
            "has_content": F.coalesce(*_CONTENT_COLUMNS).isNotNull(),
        }
        return (
            changed_objects(self.objects.withColumns(content_metadata), lake_files)
            .withColumn("md5_hex", F.coalesce("md5_hex", "content_md5"))
            .join(
                copied.toDF("lake_path", "md5_hex"),
                ["lake_path", "md5_hex"],
                "left_anti",
            )
        )

    def copy(self, changes: DataFrame) -> None:
        """Copy the objects that have content to their lake paths."""
        files = with_content(self._per_path(changes), self.objects)
        output_columns = {
            "path": F.col("lake_path"),
            "content": decode_file_bytes_or_raw("object_path"),
        }
        self._run.land_files(files.withColumns(output_columns), self._run.lake)

    def record(self, changes: DataFrame) -> None:
        """Save the checksums of copied objects. Call this last, as later runs will skip them."""
        self._copied.put(
            self._per_path(changes).selectExpr("lake_path AS file_path", "md5_hex")
        )

    @staticmethod
    def _per_path(changes: DataFrame) -> DataFrame:
        objects_with_content = changes.filter("has_content").select(
            "lake_path", "md5_hex", "landed_at", "object_path"
        )
        return latest(
            objects_with_content, ["lake_path"], F.struct("landed_at", "object_path")
        )


def alert_bucket_sync(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    today: date = DEFAULT_TODAY,
    lookback_months: int | None = DEFAULT_LOOKBACK_MONTHS,
    territory: int | None = None,
) -> DataFrame:
    """Copy the provider's new and changed alert files into the lake and return their listing."""
    run = Run(spark, "alert_bucket_sync", source, destination)
    mirror = MirrorState(run, lookback_start(today, lookback_months), territory)
    objects = stage(mirror.changes())
    mirror.copy(objects)
    mirror.record(objects)
    return objects.select(
        "object_path", "territory_id", "alert_key", "lake_path", "status"
    )
