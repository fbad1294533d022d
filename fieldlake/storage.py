"""Helpers for Spark's configured file systems and for scratch storage shared by the cluster."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_scope: ContextVar[list["Location"] | None] = ContextVar("scratch_scope", default=None)


class Location:
    """A path or URI accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def files_and_bytes(self) -> tuple[int, int]:
        summary = self._file_system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def glob(self, pattern: str = ".") -> list[str]:
        """Return sorted URIs matching ``pattern`` under this path (by default, the path itself)."""
        matches = (
            self._file_system.globStatus(self._new_path(self._path, pattern)) or []
        )
        return sorted(match.getPath().toString() for match in matches)

    def change_endings(self, pattern: str, extension: str) -> None:
        """Change the extension of the files matching ``pattern`` under this folder."""
        for uri in self.glob(pattern):
            new_uri = f"{uri.rpartition('.')[0]}.{extension}"
            if not self._file_system.rename(
                self._new_path(uri), self._new_path(new_uri)
            ):
                raise OSError(f"Could not rename {uri}")

    def touch(self) -> None:
        self._file_system.create(self._path, False).close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_path = self._new_path(
            self._path.getParent(), f".{uuid.uuid4().hex}.partial"
        )
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._path) and not self.exists():
            raise OSError(f"Could not write {self.uri()}")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which every executor can reach.

    Without that setting it lies in Spark's warehouse folder, and is removed when Spark exits.
    """
    name = f"{label}-{uuid.uuid4().hex}"
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return f"{checkpoint_dir.rstrip('/')}/fieldlake/{name}"
    folder = Location(
        spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/fieldlake-{name}"
    )
    folder._file_system.mkdirs(folder._path)
    folder._file_system.deleteOnExit(folder._path)
    return f"{folder.uri()}/{label}"


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a temp folder, deleted when the enclosing ``scratch_scope`` (or else Spark) exits."""
    folder = Location(spark, new_scratch_path(spark, label))
    folder._file_system.mkdirs(folder._path)
    if (temp_folders := _scope.get()) is None:
        folder._file_system.deleteOnExit(folder._path)
    else:
        temp_folders.append(folder)
    return folder.uri()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data staged in the block on exit. Its DataFrames must not be used afterwards."""
    token = _scope.set(temp_folders := [])
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in temp_folders:
            folder._file_system.delete(folder._path, True)


def stage(
    df: DataFrame, *partition_by: str, session: SparkSession | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet in a temp folder and read it back.

    Unlike a cache, the copy survives executor loss and lets each reader prune columns. It also
    works well as the lookup side of a join. Spark knows its actual size and broadcasts it only if
    it is small; otherwise Spark can split skewed keys on the other side, which it cannot do in a
    join that directly follows an aggregation.
    """
    spark = session or df.sparkSession
    folder = create_temp_folder(spark, "stage")
    df.write.partitionBy(*partition_by).parquet(folder, "append")
    return spark.read.schema(df.schema).parquet(folder)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return (
        spark.range(1)
        .select(F.inline(F.array(F.from_json(F.lit("{}"), schema))))
        .limit(0)
    )
