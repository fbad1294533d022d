"""Schemas and readers for the landing zone, the Parquet tables in which source data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.text import has_extension
from fieldlake.storage import Location, create_empty_df

# Columns missing from a landing table are read as null. When ``file_uri`` is set, it points to the
# file's bytes, and ``text_fault`` gives the reason they could not be loaded into ``file_text``.
SCHEMAS = {
    "datasets": """
        dataset_id bigint, source_kind string, source_key string, dataset_name string,
        table_name string, blocked boolean, post_to array<string>,
        column_map array<struct<original_column:string, sql_column:string>>, label_set string,
        applied_labels array<string>, chosen_labels array<string>, definition_json string""",
    "forest_alerts": """
        seq bigint, dataset_id bigint, latitude double, longitude double, alert_date string,
        confidence string, landed_at timestamp""",
    "field_observations": """
        seq bigint, dataset_id bigint, doc_id string, version_id string, created_at string,
        updated_at string, deleted boolean, lat double, lon double, tags map<string,string>,
        attachments array<struct<url:string, http_status:int>>,
        gps struct<manual_location:boolean, fix:struct<fix_time:string, mocked:boolean,
            coords:struct<altitude:double, altitude_accuracy:double, heading:double, speed:double,
                accuracy:double>>>,
        preset_doc_id string, landed_at timestamp""",
    "field_tracks": """
        seq bigint, dataset_id bigint, doc_id string, created_at string, deleted boolean,
        tags map<string,string>, preset_doc_id string,
        locations array<struct<fix_time:string, latitude:double, longitude:double>>,
        landed_at timestamp""",
    "api_pages": """
        page_id bigint, dataset_id bigint, pull_id bigint, page_no int, landed_at timestamp,
        page_json string""",
    "upload_files": """
        file_id bigint, upload_id bigint, channel string, target_name string, file_path string,
        data_source string, id_column string, lon_column string, lat_column string,
        landed_at timestamp, file_text string, file_uri string, file_md5 string,
        size_bytes bigint, text_fault string""",
    "binary_uploads": """
        file_id bigint, upload_id bigint, target_name string, file_path string, data_source string,
        lon_column string, lat_column string, landed_at timestamp, file_base64 string,
        file_uri string, file_md5 string""",
    "bucket_objects": """
        object_path string, size_bytes bigint, md5_base64 string, landed_at timestamp,
        file_text string, file_uri string""",
    "alert_history": """
        seq bigint, territory_id string, type_alert string, alert_month string, alert_year string,
        total_alerts string, description_alerts string, confidence string""",
    "warehouse_rows": "table_name string, row_id string, cells map<string,string>",
    "incoming_records": """
        seq bigint, table_name string, batch_no int, row_id string, cells map<string,string>,
        landed_at timestamp""",
    "posted_alerts": "project_key string, source_id string, listed_at timestamp",
    "lake_files": "file_path string, size_bytes bigint, md5_hex string, modified_at timestamp",
}

# Processing a row of these tables costs far more than shuffling it, so they are repartitioned
# across all cores when they have too few row groups to keep the cluster busy.
_LARGE_TABLES = (
    "api_pages",
    "upload_files",
    "bucket_objects",
    "warehouse_rows",
    "field_tracks",
)
_MIN_REPARTITION_BYTES = 2 << 20
_ROW_GROUP_BYTES = 128 << 20


class MissingLandingFolderError(ValueError):
    """Raised when a job requires a landing folder but none was provided."""


class Landing:
    """Reader for a folder's ``NAME.parquet`` tables. DataFrames passed by name override them."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        if unknown_tables := overrides.keys() - SCHEMAS.keys():
            raise ValueError(f"Not landed tables: {sorted(unknown_tables)}")
        if folder and not Location(spark, str(folder)).exists():
            raise FileNotFoundError(f"No landing folder at {folder}")
        self.spark = spark
        self._folder = folder and str(folder).rstrip("/")
        self._frames = overrides

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Landing":
        return source if isinstance(source, Landing) else cls(spark, source)

    @property
    def folder(self) -> str:
        if not self._folder:
            raise MissingLandingFolderError(
                "This job reads a folder, but none was given."
            )
        return self._folder

    def _path(self, name: str) -> str:
        if not self._folder:
            raise MissingLandingFolderError(
                f"This job reads the table {name}, but no landing folder was given."
            )
        return f"{self._folder}/{name}.parquet"

    def _shared_out(self, name: str, df: DataFrame) -> DataFrame:
        if name not in _LARGE_TABLES:
            return df
        num_cores = self.spark.sparkContext.defaultParallelism
        num_files, size_bytes = Location(self.spark, self._path(name)).files_and_bytes()
        needs_repartition = (
            num_files < num_cores
            and _MIN_REPARTITION_BYTES < size_bytes < num_cores * _ROW_GROUP_BYTES
        )
        return df.repartition(num_cores) if needs_repartition else df

    def has(self, name: str) -> bool:
        if name in self._frames:
            return True
        return bool(self._folder) and Location(self.spark, self._path(name)).exists()

    def with_empty(self, name: str) -> "Landing":
        """Return a landing zone in which the named table defaults to empty if it is missing."""
        if self.has(name):
            return self
        return Landing(
            self.spark,
            self._folder,
            **self._frames,
            **{name: create_empty_df(self.spark, SCHEMAS[name])},
        )

    def table(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name].unionByName(
                create_empty_df(self.spark, SCHEMAS[name]), True
            )
        return self._shared_out(
            name, self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        )

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up files as they are added."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # Use a glob pattern so that the path can be either a single file or a folder.
        folder, _, table = self._path(name).rpartition("/")
        return self._shared_out(name, reader.parquet(f"{folder}/{{{table}}}"))

    def datasets(self, source_kind: str) -> DataFrame:
        """Return the configured datasets with the given source kind."""
        return self.table("datasets").filter(F.col("source_kind") == source_kind)

    def uploads(self, channel: str | None = None, *extensions: str) -> DataFrame:
        """Return uploads filtered by channel and extension. A null channel matches every job."""
        files_df = self.table("upload_files")
        if channel:
            files_df = files_df.filter(
                (F.col("channel") == channel) | F.col("channel").isNull()
            )
        return (
            files_df.filter(has_extension("file_path", *extensions))
            if extensions
            else files_df
        )


Source = str | Landing
