"""Versioned result tables with atomic writes, safe under failures, reruns and concurrent reads.

Plain Parquet can't update rows, and overwriting a folder deletes the old data before the new data
is written. Each write therefore goes to a new versioned folder, which is committed once Spark
writes its ``_SUCCESS`` marker. Nothing is modified in place. Assumes a single writer per table.

Large tables are range-partitioned by key into buckets, and a lookup reads only the buckets that
contain its keys. Start the key with an id or date that increases over time, so that a batch of any
size touches only the newest buckets and those of a long-running league.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from deckspark import folders
from deckspark.plans.joins import attach, build_bloom_filter, split_by_bloom_filter
from deckspark.plans.ranges import compute_range_bounds, get_range_index
from deckspark.sources.inputs import create_empty_df

# At each check, change versions are compacted into a new snapshot if they reach this fraction of
# the old one's size, which bounds write amplification, or if there are too many to list.
COMPACTION_CHECK_INTERVAL = 24
COMPACTION_THRESHOLD_RATIO = 0.1
MAX_CHANGE_VERSIONS = 1_000
BUCKET_BYTES = 2**28
MAX_BUCKETS = 2**14
# Retain this many recent versions, even if superseded, since readers may still be using them.
RETAINED_VERSIONS = 100

_SUCCESS_MARKER_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# An "-in<number>" suffix marks a hash-bucketed version, which is always read in full.
_VERSION_FOLDER_PATTERN = re.compile(
    r"v([0-9]+)-(snapshot|changes)-[0-9a-f]+(?:-of([0-9]+)|-in[0-9]+)?"
)


class _Version(NamedTuple):
    number: int
    kind: str
    path: str
    buckets: int


class Table:
    """A merge-on-read Parquet table, stored as its latest snapshot plus subsequent changes.

    ``key`` identifies the group of rows that an upsert replaces together, such as a deck or a
    sheet. It need not be unique, but must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        changes_per_check: int = COMPACTION_CHECK_INTERVAL,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.changes_per_check = changes_per_check
        self._own: dict[str, folders.ManagedDirectory] = {}

    def next_version(self) -> int:
        """Return the version number of the next write, or 0 if nothing has been committed."""
        return next((version.number + 1 for version in self._newest_first()), 0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or those prior to version ``before``; empty if never written."""
        return self._rows(self._live(before))

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows matching ``keys_df``, which contains the full key or a prefix of it.

        A full key enables bucket pruning. The key range is also pushed down as a filter, since
        batches mostly contain recent ids and compacted snapshots are clustered by key.
        """
        versions, bucket_ids = self._live(before), None
        if not versions:
            return create_empty_df(self.spark, self.schema)
        join_keys = [name for name in self.key if name in keys_df.columns]
        if join_keys == self.key and versions[0].buckets > 1:
            bucket = self._bucket(self._bounds(versions[0]))
            (bucket_ids,) = keys_df.agg(collect_set(bucket)).first()
        leading_key = col(self.key[0])
        min_key, max_key = keys_df.agg(F.min(leading_key), F.max(leading_key)).first()
        pruned_df = self._rows(
            versions, bucket_ids, leading_key.between(min_key, max_key)
        )
        candidates_df, _ = self._sift(pruned_df, keys_df)
        # Use an inner join because Catalyst would push a semi-join below the Bloom filter.
        return attach(
            candidates_df, keys_df.select(*join_keys).distinct(), join_keys, "inner"
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``. No-op if ``version`` is already committed."""
        next_version = self.next_version()
        if version is None or version >= next_version:
            self._write(
                df.select(*self.schema.names), version or next_version, "snapshot"
            )

    def upsert(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Replace all rows for the keys in ``df`` and delete any other keys in ``cleared``.

        Only the changes are written, until enough accumulate to be compacted into a snapshot.
        An already committed ``version`` is skipped, which makes replays idempotent.
        """
        versions = self._live()
        if not versions:
            self.replace(df, version)
            return
        version = versions[-1].number + 1 if version is None else version
        if version <= versions[-1].number:
            return
        changes_df = df.select(*self.schema.names).withColumn("_removed", lit(False))
        if cleared is not None:
            tombstones_df = (
                cleared.select(*self.key).distinct().withColumn("_removed", lit(True))
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        # Store the key in column metadata so ``open_table`` can apply changes from the files alone.
        version_col = (
            lit(version).cast("long").alias("_version", metadata={"key": self.key})
        )
        changes_df = changes_df.select("*", version_col)
        num_buckets = self._buckets_if_due(*versions)
        if num_buckets is None:
            self._write(changes_df, version, "changes", self._bounds(versions[0]))
        else:
            merged_df = self._merged(self.read(), changes_df, changes_df)
            bounds = compute_range_bounds(merged_df.select(*self.key), num_buckets)
            self._write(
                merged_df if bounds else merged_df.sort(*self.key),
                version,
                "snapshot",
                bounds,
            )

    def superseded(self, kept: int = 1) -> list[str]:
        """Return the folders not needed to read or replay the last ``kept`` versions."""
        required_versions = self._live(before=self.next_version() - kept)
        min_version = required_versions[0].number if required_versions else 0
        return [
            version.path for version in self._listed() if version.number < min_version
        ]

    def expire(self, kept: int = RETAINED_VERSIONS) -> None:
        """Delete the ``superseded`` folders written by this instance, as streaming jobs must."""
        if len(self._own) > kept:
            for path in self._own.keys() & self.superseded(kept):
                self._own.pop(path).remove()

    def _buckets_if_due(self, snapshot: _Version, *changes: _Version) -> int | None:
        """Return the bucket count for a new snapshot if compaction is due, otherwise None.

        Compaction is due when enough changes have accumulated or the snapshot has too few buckets.
        A rewrite only pays off if changes keep arriving, so the first change never triggers one.
        """
        is_check_due = len(changes) % self.changes_per_check == 0
        if not changes or not (is_check_due or len(changes) == 1):
            return None
        snapshot_size, *change_sizes = (
            folders.get_total_size(self.spark, v.path) for v in (snapshot, *changes)
        )
        num_buckets = min(
            1 + (snapshot_size + sum(change_sizes)) // BUCKET_BYTES, MAX_BUCKETS
        )
        threshold_reached = (
            sum(change_sizes) >= COMPACTION_THRESHOLD_RATIO * snapshot_size
            or len(change_sizes) >= MAX_CHANGE_VERSIONS
        )
        return (
            num_buckets
            if (is_check_due and threshold_reached)
            or num_buckets > 2 * snapshot.buckets
            else None
        )

    def _bounds(self, snapshot: _Version) -> list[str]:
        if snapshot.buckets == 1:
            return []
        metadata_df = self.spark.read.parquet(f"{snapshot.path}/*.parquet")
        return metadata_df.schema["_bounds"].metadata["bounds"]

    def _bucket(self, bounds: Sequence[str]) -> Column:
        return get_range_index(
            StructType([self.schema[name] for name in self.key]), bounds
        )

    def _rows(
        self,
        versions: list[_Version],
        bucket_ids: list[int] | None = None,
        range_filter: Column | str = "true",
    ) -> DataFrame:
        def scan(versions_to_scan: list[_Version], schema: StructType) -> DataFrame:
            paths = [version.path for version in versions_to_scan]
            if bucket_ids is not None:
                bucket_dirs = {f"_bucket={bucket}" for bucket in bucket_ids}
                paths = [
                    f"{path}/{name}"
                    for path in paths
                    for name in bucket_dirs.intersection(
                        folders.list_directory(self.spark, path)
                    )
                ]
            reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
            return (
                reader.parquet(*paths).filter(range_filter)
                if paths
                else create_empty_df(self.spark, schema)
            )

        snapshot_df = scan(versions[:1], self.schema)
        if len(versions) <= 1:
            return snapshot_df
        changes_schema = (
            StructType(list(self.schema))
            .add("_version", "long")
            .add("_removed", "boolean")
        )
        changes_df = scan(versions[1:], changes_schema)
        if len(versions) == 2:
            return self._merged(snapshot_df, changes_df, changes_df)
        max_versions_df = changes_df.groupBy(*self.key).agg(
            F.max("_version").alias("_version")
        )
        latest_changes_df = attach(
            changes_df, max_versions_df, [*self.key, "_version"], "left_semi"
        )
        return self._merged(snapshot_df, changes_df, latest_changes_df)

    def _sift(self, df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose leading key may be in ``keys_df`` and definite misses."""
        leading_key = (
            col(self.key[0]).cast(self.schema[self.key[0]].dataType).alias("_leading")
        )
        bloom_filter = build_bloom_filter(keys_df.select(leading_key), "_leading")
        candidates_df, unmatched_df = split_by_bloom_filter(
            df.select("*", leading_key), bloom_filter, "_leading"
        )
        return candidates_df.drop("_leading"), unmatched_df.drop("_leading")

    def _merged(
        self, base_df: DataFrame, changes_df: DataFrame, latest_changes_df: DataFrame
    ) -> DataFrame:
        """Replace the ``base_df`` rows whose key is in ``changes_df`` with ``latest_changes_df``.

        Only rows that may match on both sides are shuffled. Uses an outer join because Catalyst
        would push an anti-join below the Bloom filter.
        """
        candidates_df, unmatched_df = self._sift(base_df, changes_df)
        changed_keys_df, _ = self._sift(changes_df.select(*self.key), base_df)
        flagged_df = attach(
            candidates_df,
            changed_keys_df.distinct().withColumn("_changed", lit(True)),
            self.key,
        )
        unchanged_df = flagged_df.filter(col("_changed").isNull()).drop("_changed")
        upserts_df = latest_changes_df.filter(~col("_removed")).dropna(subset=self.key)
        return unmatched_df.unionByName(unchanged_df).unionByName(
            upserts_df.select(*self.schema.names)
        )

    def _listed(self) -> list[_Version]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            folders.list_directory(self.spark, self.path),
        )
        return sorted(
            _Version(int(m[1]), m[2], f"{self.path}/{m[0]}", int(m[3] or 1))
            for m in matches
            if m
        )

    def _newest_first(self) -> Iterator[_Version]:
        for version in reversed(self._listed()):
            if folders.exists(self.spark, f"{version.path}/_SUCCESS"):
                yield version

    def _live(self, before: int | None = None) -> list[_Version]:
        """Return the latest snapshot and the change versions after it, oldest first."""
        live_versions = []
        for version in self._newest_first():
            if before is None or version.number < before:
                live_versions.insert(0, version)
                if version.kind == "snapshot":
                    break
        return live_versions

    def _write(
        self, df: DataFrame, version: int, kind: str, bounds: Sequence[str] = ()
    ) -> None:
        name_template = f"v{version:08d}-{kind}-{{}}" + (
            f"-of{len(bounds) + 1}" if bounds else ""
        )
        folder = folders.ManagedDirectory(self.spark, self.path, name_template)
        writer = df.write
        self._own[folder.path] = folder
        if bounds:
            # A zero-row file at the root of the version folder stores the schema and bucket bounds.
            metadata_df = df.limit(0).select(
                "*", lit(0).alias("_bounds", metadata={"bounds": bounds})
            )
            metadata_df.write.option(_SUCCESS_MARKER_CONF_KEY, "false").parquet(
                folder.path, mode="append"
            )
            bucketed_df = df.withColumn("_bucket", self._bucket(bounds)).hint(
                "rebalance", "_bucket"
            )
            writer = bucketed_df.sortWithinPartitions(
                "_bucket", *self.key
            ).write.partitionBy("_bucket")
        writer.option(_SUCCESS_MARKER_CONF_KEY, "true").parquet(
            folder.path, mode="append"
        )


def open_table(spark: SparkSession, path: str) -> Table:
    """Open an existing table for reading, inferring its schema and key from its files."""
    versions = Table(spark, path, StructType())._live()
    if not versions:
        raise FileNotFoundError(f"no table has been written to {path}")
    latest_df = spark.read.parquet(f"{versions[-1].path}/*.parquet")
    key = latest_df.schema["_version"].metadata["key"] if len(versions) > 1 else ()
    return Table(
        spark, path, latest_df.drop("_version", "_removed", "_bounds").schema, key
    )


def overwrite_table(df: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the resulting table."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df, version)
    return table.read()


def upsert_table(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    cleared: DataFrame | None = None,
    version: int | None = None,
) -> DataFrame:
    """Upsert ``df`` into the table at ``path`` and return the full resulting table."""
    table = Table(df.sparkSession, path, df.schema, key)
    table.upsert(df, cleared, version)
    return table.read()
