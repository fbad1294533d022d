"""Context for a single job run: its input source and output locations.

Layout of the destination folder::

    warehouse/                    tables shared by all jobs
    lake/JOB/NAME/                landed files
    quarantine/JOB/NAME/VERSION/  rejected records and their rejection reasons
    reports/JOB/NAME/VERSION/     previews, counts and lists of files to fetch
    exports/, outbox/, state/     downloads, outbound payloads and persisted job state
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.concurrency import together
from fieldlake.functions import cells, geo
from fieldlake.functions.cells import ID_COLUMN
from fieldlake.functions.identifiers import folder_name
from fieldlake.operators.faults import rejected
from fieldlake.sinks.csv_tables import read_written_csv, write_csv
from fieldlake.sinks.documents import write_documents
from fieldlake.sinks.files import write_files
from fieldlake.sinks.keyed_table import KeyedTable
from fieldlake.sinks.lines import write_geojson, write_lines
from fieldlake.sinks.versions import VersionedOutput
from fieldlake.sinks.warehouse import PARTITION_DATE_COLUMN, Warehouse
from fieldlake.sources.archives import extract_members
from fieldlake.sources.landing import Landing, Source
from fieldlake.sources.plain_files import decode_file_bytes_or_raw, compute_upload_md5
from fieldlake.storage import new_scratch_path, stage


class Run:
    """A job run. The destination defaults to a new folder in the cluster's shared scratch space."""

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        source: Source,
        destination: str | None,
        key_replacements: Sequence[tuple[str, str]] = (),
    ):
        self.spark = spark
        self.job = job
        self.landing = Landing.of(spark, source)
        self.destination = str(destination or new_scratch_path(spark, job)).rstrip("/")
        self.lake = f"{self.destination}/lake"
        self._key_replacements = key_replacements

    @cached_property
    def warehouse(self) -> Warehouse:
        """The destination warehouse, layered over the landing zone's rows and column mappings."""
        landing = self.landing
        return Warehouse(
            self.spark,
            f"{self.destination}/warehouse",
            stored_rows=(
                landing.table("warehouse_rows")
                if landing.has("warehouse_rows")
                else None
            ),
            column_maps=landing.table("datasets") if landing.has("datasets") else None,
            replacements=self._key_replacements,
        )

    def folder(self, area: str, name: str) -> str:
        return f"{self.destination}/{area}/{self.job}/{name}"

    def versions(self, area: str, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, self.folder(area, name))

    def state(
        self, name: str, schema: str, key: list[str], bucket: Column | None = None
    ) -> KeyedTable:
        """Return a keyed table that persists this job's state across runs."""
        return KeyedTable(
            self.spark, self.folder("state", name), schema, key, bucket=bucket
        )

    def together(self, *steps: Callable[[], Any]) -> list:
        return together(self.spark, *steps)

    def _write_table(self, df: DataFrame, area: str, name: str) -> DataFrame:
        with self.versions(area, name).new() as folder:
            df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def report(self, df: DataFrame, name: str) -> DataFrame:
        """Write a report and read it back."""
        return self._write_table(df, "reports", name)

    def quarantine(
        self, df: DataFrame, *columns: str, name: str = "rejects"
    ) -> DataFrame:
        """Quarantine and return rows with a ``fault``, keeping ``columns`` (all by default)."""
        rejected_df = rejected(df.select(*columns, "fault") if columns else df)
        return self._write_table(rejected_df, "quarantine", name)

    def land_lines(
        self, lines: DataFrame, name: str, area: str = "lake", extension: str = "jsonl"
    ) -> None:
        with self.versions(area, name).new() as folder:
            write_lines(lines, folder, extension)

    def land_geojson(self, features: DataFrame, name: str = "geojson") -> None:
        with self.versions("lake", name).new() as folder:
            write_geojson(features, folder)

    def land_csv(self, rows: DataFrame) -> None:
        with self.versions("lake", "csv").new() as folder:
            write_csv(rows, folder)

    def land_and_reread_csv(
        self, rows: DataFrame, area: str, id_column: str = ID_COLUMN
    ) -> DataFrame:
        """Write CSV and return ``(dataset, header, values)`` as read from the written files."""
        with self.versions(area, "csv").new() as folder:
            datasets = write_csv(rows, folder, id_column)
        return read_written_csv(datasets, folder)

    def land_definitions(self, datasets: DataFrame) -> None:
        """Write each dataset's source metadata as JSON."""
        lines = datasets.selectExpr("table_name AS dataset", "definition_json AS line")
        self.land_lines(lines.filter("line IS NOT NULL"), "definitions")

    def land_files(self, files: DataFrame, folder: str) -> None:
        """Write files under ``folder`` and quarantine invalid paths."""
        self.quarantine(write_files(files, folder), name="unwritten_files")

    def land_members(
        self, archives: DataFrame, members: DataFrame, folder: str
    ) -> None:
        self.quarantine(
            extract_members(archives, members, folder), name="unwritten_files"
        )

    def land_documents(self, lines: DataFrame, folder: str) -> None:
        self.quarantine(write_documents(lines, folder), name="unwritten_documents")

    def land_uploads(self, uploads: DataFrame, content: Column | None = None) -> None:
        """Write raw uploads to the job's ``sources/TARGET/DIGEST/``, preserving directory trees.

        The digest covers every path and file content in an upload, so only an identical upload maps
        to the same folder. Duplicate paths within an upload are written to ``DIGEST-FILE_ID/``.
        """
        file_hash = F.xxhash64("file_path", compute_upload_md5()).cast("decimal(20)")

        def make_multi_file_agg(
            keys: list[str], agg_expr: Column
        ) -> Callable[[], DataFrame]:
            groups = uploads.groupBy(*keys).agg(agg_expr, F.count("*").alias("files"))
            return lambda: stage(groups.filter("files > 1").drop("files"))

        bundle_hashes, duplicate_paths = self.together(
            make_multi_file_agg(["upload_id"], F.sum(file_hash).alias("total")),
            make_multi_file_agg(
                ["upload_id", "file_path"], F.min("file_id").alias("first")
            ),
        )
        digest = F.substring(
            F.md5(F.coalesce("total", file_hash).cast("string")), 1, 16
        )
        is_duplicate = F.col("file_id") > F.col("first")
        folder = F.concat_ws("-", digest, F.when(is_duplicate, F.col("file_id")))
        files = uploads.join(bundle_hashes, "upload_id", "left")
        files = files.join(duplicate_paths, ["upload_id", "file_path"], "left")
        output_columns = {
            "path": F.concat_ws("/", folder_name("target_name"), folder, "file_path"),
            "content": (
                decode_file_bytes_or_raw("file_path") if content is None else content
            ),
        }
        self.land_files(
            files.withColumns(output_columns), self.folder("lake", "sources")
        )

    def load_features(self, features: DataFrame, unique: bool = False) -> None:
        """Upsert ``(table_name, row_id, geometry, properties, position)``; land it as GeoJSON."""
        feature_cells = geo.feature_to_cells(
            "geometry", cells.drop_keys("properties", ID_COLUMN)
        )
        records = features.select(
            "table_name", "row_id", feature_cells.alias("cells"), "position"
        )
        self.together(
            lambda: self.warehouse.upsert(records, unique),
            lambda: self.land_geojson(
                features.withColumn("dataset", F.col("table_name"))
            ),
        )

    def load_points(
        self,
        points: DataFrame,
        properties: list[str],
        partition_date: Column,
        *related_dfs: DataFrame,
    ) -> None:
        """Like ``load_features``, for unique rows with ``lon``, ``lat`` and a fixed schema.

        Rows are partitioned by the month of ``partition_date``. ``related_dfs`` hold rows for other
        typed tables to upsert in the same step.
        """
        features = points.withColumns(
            {
                "dataset": F.col("table_name"),
                "geometry": geo.point("lon", "lat"),
                "properties": F.struct(*properties),
            }
        )
        rows = features.select(
            "table_name",
            "row_id",
            F.col("geometry.type").alias(geo.TYPE_COLUMN),
            F.col("geometry.coordinates").alias(geo.COORDINATES_COLUMN),
            *properties,
            partition_date.alias(PARTITION_DATE_COLUMN),
        )
        self.together(
            lambda: self.warehouse.upsert_typed(rows, *related_dfs),
            lambda: self.land_geojson(features),
        )
