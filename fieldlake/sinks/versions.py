"""Atomic output: each write goes to a new numbered folder and is committed with a marker file."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fieldlake.storage import Location

_COMMIT_MARKER = "_COMPLETE"


class VersionedOutput:
    """A versioned output. An interrupted write leaves an uncommitted folder that readers ignore."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def complete(self) -> list[str]:
        """Return the committed versions, oldest first."""
        markers = Location(self._spark, self._folder).glob(f"[0-9]*-*/{_COMMIT_MARKER}")
        return [posixpath.dirname(marker) for marker in markers]

    def _begun(self) -> list[str]:
        return Location(self._spark, self._folder).glob("[0-9]*-*")

    def begun_after(self, version: str) -> list[str]:
        """Return the versions, committed or not, that sort after ``version``."""
        basename = posixpath.basename
        return [path for path in self._begun() if basename(path) > basename(version)]

    def latest(self) -> str | None:
        return max(self.complete(), default=None)

    @contextmanager
    def new(self, suffix: str = "") -> Iterator[str]:
        """Yield the path of a new version, and commit it if the block exits without an error."""
        existing = self._begun()
        number = (
            int(posixpath.basename(existing[-1]).split("-")[0]) + 1 if existing else 1
        )
        version = f"{self._folder}/{number:08d}-{uuid.uuid4().hex[:8]}{suffix}"
        yield version
        Location(self._spark, f"{version}/{_COMMIT_MARKER}").touch()
