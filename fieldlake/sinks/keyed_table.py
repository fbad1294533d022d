"""Merge-on-read upserts on plain Parquet: writes append changed rows; the latest row per key wins.

Every write is range-partitioned by key, and large writes index the min/max key of each file so
that lookups can skip files. Compaction is size-tiered: small writes are merged with each other,
and with a large write only once their combined size reaches its size.

A table can also be bucketed. Each version then has one folder per bucket it touches, and reads,
merges and compactions all operate per bucket.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import partial
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.concurrency import together
from fieldlake.operators.latest import latest
from fieldlake.operators.ordered import filter_non_empty_ranges
from fieldlake.operators.projection import union_all
from fieldlake.sinks.versions import VersionedOutput
from fieldlake.storage import Location, create_empty_df, stage

COMPACTION_THRESHOLD = 8
ROWS_PER_FILE = 250_000
# Smaller writes are not indexed: a full scan is faster than an index lookup.
INDEX_FROM_BYTES = 4 << 20

_SNAPSHOT_SUFFIX = "-snapshot"
# A snapshot supersedes all versions between itself and the one named in its ``_REPLACES`` file.
# Both sentinels sort before every version: ``_BASE`` keeps the base, ``_NOTHING`` supersedes it too.
_BASE, _NOTHING = "0", ""

Comparator = Callable[[Column, Column], Column]


@dataclass
class _BucketHistory:
    """The active version folders of one bucket, oldest first."""

    on_base: bool
    folders: list[str] = field(default_factory=list)

    @property
    def layers(self) -> int:
        return self.on_base + len(self.folders)


def _parse_version(folder: str) -> str:
    return basename(dirname(folder))


class KeyedTable:
    """A table with a unique, non-null key. Concurrent writers must write disjoint keys.

    ``base`` holds rows that predate the first write. It is never modified, and is read in place
    until ``compact`` migrates it into the table. ``bucket`` is a small integer derived from the
    row; a key whose bucket changes becomes a second row. A bucket's newer layers are compacted once
    it has ``compact_after`` layers, and rows matching ``obsolete`` are dropped once no older layer
    remains. Pass ``schema`` as a callable to support schema evolution.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | Callable[[], str],
        key: Sequence[str],
        base: DataFrame | None = None,
        *,
        bucket: Column | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
        obsolete: Column | None = None,
    ):
        self._spark, self._folder = spark, folder
        self._versions = VersionedOutput(spark, folder)
        self._schema = schema if callable(schema) else lambda: schema
        self._key = list(key)
        self._base, self._bucket = base, bucket
        self._compact_after = compact_after
        self._obsolete = obsolete

    @property
    def base(self) -> DataFrame | None:
        """The rows that predate the first write, or ``None`` if absent or already migrated."""
        return None if self._base is None or self._taken_over.exists() else self._base

    def written_buckets(self) -> set[int]:
        return set(self._histories())

    def buckets_of(self, keys: DataFrame) -> set[int]:
        """Return the buckets that the given keys map to."""
        if self._bucket is None:
            return {0}
        return set(keys.agg(F.collect_set(self._bucket)).first()[0])

    def read(
        self,
        lookup_keys: DataFrame | None = None,
        buckets: Collection[int] | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally filtered to ``lookup_keys``.

        ``lookup_keys`` holds distinct values of the leading key columns. The scan is pruned to
        ``buckets`` (by default those of ``lookup_keys``) and to files whose key range contains a
        lookup key. ``near`` prunes files the same way, but the caller must filter out the other
        rows in those files, which may be stale.
        """
        histories = self._histories(buckets)
        if buckets is None and lookup_keys is not None and histories:
            buckets = self.buckets_of(lookup_keys)
            histories = {b: history for b, history in histories.items() if b in buckets}
        base = self.base
        if base is not None and buckets is not None:
            base = base.filter(self._in(buckets))
        paths = self._paths(histories, near if lookup_keys is None else lookup_keys)
        return self._overlay(histories, paths, base, lookup_keys)

    def put(self, rows: DataFrame, *first: Callable[[], object]) -> DataFrame:
        """Atomically write full rows with distinct keys, and return them as stored.

        The ``first`` callbacks run concurrently with the write, which commits only if they succeed.
        """
        with self._versions.new() as version:
            together(self._spark, lambda: self._write(rows, version), *first)
        written_df = self._load(self._schema(), [version])
        # A compaction that started before this write committed may have missed it and would
        # shadow it, so write the rows again.
        if any(
            later.endswith(_SNAPSHOT_SUFFIX)
            for later in self._versions.begun_after(version)
        ):
            return self.put(written_df)
        if len(self._versions.complete()) >= self._compact_after:
            histories = self._histories().items()
            to_compact = {
                b
                for b, history in histories
                if len(history.folders) >= self._compact_after
            }
            self._snapshot(to_compact, self._newest_to_keep)
        return written_df

    def changes(
        self, rows: DataFrame, should_replace: Comparator | None = None
    ) -> DataFrame:
        """Return the rows whose key is new or for which ``should_replace(new, stored)`` is true.

        Both arguments are structs of the full row. By default, any difference counts as a change.
        """
        if self._base is None and not self._versions.complete():
            return rows
        rows = stage(rows)
        new = F.struct(*rows.columns)
        old = F.col("_stored")
        stored_df = self.read(rows.select(*self._key)).select(
            *self._key, new.alias("_stored")
        )
        is_update = should_replace(new, old) if should_replace else ~new.eqNullSafe(old)
        return (
            rows.join(stored_df, self._key, "left")
            .filter(old.isNull() | is_update)
            .drop("_stored")
        )

    def merge(
        self, rows: DataFrame, should_replace: Comparator | None = None
    ) -> DataFrame:
        """Upsert the new and changed rows, as determined by ``changes``."""
        return self.put(self.changes(rows, should_replace))

    def compact(self) -> None:
        """Rewrite all current rows as a single layer that supersedes older layers and the base."""
        base = self.base
        base_buckets = set() if base is None else self.buckets_of(base)
        self._snapshot(self.written_buckets() | base_buckets, lambda _: _NOTHING)
        if base is not None:
            self._taken_over.write_text("")

    @property
    def _taken_over(self) -> Location:
        return Location(self._spark, f"{self._folder}/_BASE_TAKEN_OVER")

    def _in(self, buckets: Collection[int]) -> Column:
        return (
            F.lit(0 in buckets)
            if self._bucket is None
            else self._bucket.isin(sorted(buckets))
        )

    def _load(self, schema: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _histories(
        self, buckets: Collection[int] | None = None
    ) -> dict[int, _BucketHistory]:
        committed = set(map(basename, self._versions.complete()))
        parent_versions = {}
        if not committed:
            return {}
        histories = defaultdict(partial(_BucketHistory, on_base=self.base is not None))
        for folder in reversed(Location(self._spark, self._folder).glob("*/bucket=*")):
            version = _parse_version(folder)
            bucket = int(folder.rpartition("=")[2])
            is_active = version in committed and version <= parent_versions.get(
                bucket, version
            )
            if is_active and (buckets is None or bucket in buckets):
                histories[bucket].folders.insert(0, folder)
                if version.endswith(_SNAPSHOT_SUFFIX):
                    parent_versions[bucket] = Location(
                        self._spark, f"{folder}/_REPLACES"
                    ).read_text()
                    histories[bucket].on_base &= parent_versions[bucket] != _NOTHING
        return dict(histories)

    def _paths(
        self, histories: dict[int, _BucketHistory], keys: DataFrame | None
    ) -> dict[str, list[str]]:
        """Map each folder to the files that may contain ``keys``, or to itself if not prunable."""
        folders = {
            (_parse_version(folder), bucket): folder
            for bucket, history in histories.items()
            for folder in history.folders
        }
        paths = {folder: [folder] for folder in folders.values()}
        if keys is None or not folders:
            return paths
        index_paths = Location(self._spark, f"{self._folder}/index").glob("*")
        indexed = set(map(basename, index_paths)) & {version for version, _ in folders}
        if indexed:
            paths |= {
                folder: [] for folder in paths if _parse_version(folder) in indexed
            }
            index_df = self._spark.read.parquet(
                *(p for p in index_paths if basename(p) in indexed)
            )
            ranges = index_df.filter(F.col("bucket").isin(list(histories)))
            matches = filter_non_empty_ranges(
                ranges, keys.select(*self._key[: len(keys.columns)])
            )
            for version, bucket, name in matches.select(
                "version", "bucket", "name"
            ).collect():
                if folder := folders.get((version, bucket)):
                    paths[folder].append(f"{folder}/{name}")
        return paths

    def _overlay(
        self,
        histories: dict[int, _BucketHistory],
        paths: dict[str, list[str]],
        base: DataFrame | None,
        lookup_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the layers and return the latest row for each key in each bucket."""
        schema = self._schema()
        merge_key = [*self._key, "_bucket"]
        bucket = F.lit(0) if self._bucket is None else self._bucket

        def load(folders: list[str]) -> DataFrame:
            return self._load(
                schema, [path for folder in folders for path in paths[folder]]
            )

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if lookup_keys is None:
                return rows
            # Unlike a semi-join, an inner join lets Spark broadcast whichever side is small.
            return rows.join(lookup_keys, lookup_keys.columns).select(*rows.columns)

        multi_layer = {
            b: history for b, history in histories.items() if history.layers > 1
        }
        oldest_folders = {
            b: history.folders[0]
            for b, history in histories.items()
            if not history.on_base
        }

        # Single-layer buckets pass through without a join.
        passthrough_dfs = [
            load([oldest_folders[b] for b in oldest_folders.keys() - multi_layer])
        ]
        if base is not None:
            passthrough_dfs.append(
                base.filter(~self._in(histories)) if histories else base
            )
        if not multi_layer:
            return filter_by_keys(union_all(passthrough_dfs))
        oldest_dfs = [
            load([oldest_folders[b] for b in oldest_folders.keys() & multi_layer])
        ]
        if base is not None:
            oldest_dfs.append(
                base.filter(self._in(multi_layer.keys() - oldest_folders))
            )

        # Only the deltas are deduplicated; the oldest layer just needs an anti-join.
        deltas = [
            history.folders[not history.on_base :] for history in multi_layer.values()
        ]
        multi_deltas = [
            f for folders in deltas if len(folders) > 1 for f in folders if paths[f]
        ]
        single_df = load([d[0] for d in deltas if len(d) == 1])
        multi_df = load(multi_deltas)
        changed_df = single_df.union(multi_df).withColumn("_bucket", bucket)
        unchanged_df = (
            union_all(oldest_dfs)
            .withColumn("_bucket", bucket)
            .join(changed_df, merge_key, "left_anti")
        )
        dfs = [
            filter_by_keys(df)
            for df in (
                union_all(passthrough_dfs),
                unchanged_df.drop("_bucket"),
                single_df,
            )
        ]
        if multi_deltas:
            versioned_df = multi_df.withColumns(
                {"_file": F.col("_metadata.file_path"), "_bucket": bucket}
            )
            dfs.append(
                latest(filter_by_keys(versioned_df), merge_key, "_file").drop(
                    "_file", "_bucket"
                )
            )
        return union_all(dfs)

    def _write(self, rows: DataFrame, version: str) -> None:
        if self._bucket is None:
            folder, partition_cols = f"{version}/bucket=0", []
        else:
            folder = version
            partition_cols = ["bucket"]
            rows = rows.withColumn("bucket", self._bucket)
        sort_cols = [*partition_cols, *self._key]
        writer = (
            rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols).write
        )
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            folder, "append", partition_cols
        )
        if Location(self._spark, version).files_and_bytes()[1] >= INDEX_FROM_BYTES:
            self._write_index(version)

    def _write_index(self, version: str) -> None:
        key = F.struct(*self._key)
        by_file = self._load(self._schema(), [version]).groupBy(
            F.lit(basename(version)).alias("version"),
            (F.lit(0) if self._bucket is None else self._bucket)
            .cast("long")
            .alias("bucket"),
            F.col("_metadata.file_name").alias("name"),
        )
        ranges = by_file.agg(F.min(key).alias("low"), F.max(key).alias("high"))
        ranges.write.parquet(f"{self._folder}/index/{basename(version)}")

    def _newest_to_keep(self, history: _BucketHistory) -> str:
        """Return the newest version to exclude from compaction, or a sentinel if there is none.

        A layer is kept while it is larger than all newer layers combined and at least two remain
        to merge. A row is therefore rewritten about once each time its layer doubles in size.
        """
        sizes = [
            Location(self._spark, folder).files_and_bytes()[1]
            for folder in history.folders
        ]
        num_kept = 0
        while num_kept < len(sizes) - 2 and sizes[num_kept] > sum(
            sizes[num_kept + 1 :]
        ):
            num_kept += 1
        if num_kept:
            return _parse_version(history.folders[num_kept - 1])
        return _BASE if history.on_base else _NOTHING

    def _snapshot(
        self, buckets: Collection[int], get_parent: Callable[[_BucketHistory], str]
    ) -> None:
        """Compact each bucket's layers that are newer than the version ``get_parent`` returns."""
        if not buckets:
            return
        with self._versions.new(_SNAPSHOT_SUFFIX) as version:
            # Create the folder first so that concurrent writers can detect the compaction.
            Location(self._spark, f"{version}/_BEGUN").touch()
            histories = self._histories(buckets)
            to_merge = {}
            fully_compacted = set()
            for bucket in buckets:
                history = histories.get(bucket, _BucketHistory(on_base=True))
                parent = get_parent(history)
                Location(
                    self._spark, f"{version}/bucket={bucket}/_REPLACES"
                ).write_text(parent)
                if parent == _NOTHING:
                    fully_compacted.add(bucket)
                if newer_folders := [
                    f for f in history.folders if _parse_version(f) > parent
                ]:
                    to_merge[bucket] = _BucketHistory(
                        history.on_base and bucket in fully_compacted, newer_folders
                    )
            base = (
                None
                if self.base is None
                else self.base.filter(self._in(fully_compacted))
            )
            rows = self._overlay(to_merge, self._paths(to_merge, None), base)
            if self._obsolete is not None:
                rows = rows.filter(~(self._obsolete & self._in(fully_compacted)))
            self._write(rows, version)
