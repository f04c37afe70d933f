"""A Parquet table with one row per key, where each batch processes only the affected buckets.

Rows are hash-partitioned into buckets by key. A write adds a *part* to each affected bucket and is
committed once a version manifest listing all current parts has been written::

    parts/<write_id>/_bucket=7/     inserted or updated rows
    versions/0000000002.json

A bucket is fully compacted when its delta rows outnumber its base rows. Until then, delta parts
are merged only with each other, once too many have accumulated.
"""

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from orderloom.operators.joins import bloom_semi_join, bloom_anti_join
from orderloom.operators.picks import last_per_key
from orderloom.operators.summaries import create_report_df
from orderloom.sources import files
from orderloom.sources.files import join_path

BUCKET_BYTES = 256 * 2**20
MAX_BUCKETS = 2**16


def estimate_bucket_count(n_bytes: int) -> int:
    """Estimate the number of buckets for a table of about ``n_bytes``."""
    return min(max(math.ceil(n_bytes / BUCKET_BYTES), 1), MAX_BUCKETS)


@dataclass(frozen=True)
class _VersionManifest:
    """A table version that maps each bucket to its write IDs and their row counts, oldest first."""

    number: int
    n_buckets: int
    parts: dict[str, dict[str, int]]
    label: str | None = None

    def folders(
        self, buckets: Iterable[str] | None = None, ages: slice = slice(None)
    ) -> list[str]:
        return [
            f"parts/{write_id}/_bucket={bucket}"
            for bucket in (self.parts if buckets is None else buckets)
            for write_id in list(self.parts.get(bucket, ()))[ages]
        ]

    @property
    def file(self) -> str:
        return f"versions/{self.number:010d}.json"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned merge-on-read table for a single writer and any number of readers.

    Writes use the next version unless one is given. Deriving a version from the previous one, by
    reading with ``before`` and writing with ``version``, is idempotent and safe to retry.
    ``n_buckets`` takes effect when the table is first written or replaced.

    The last ``kept_versions`` versions stay readable. A writer deletes its own files once no
    retained version references them; ``superseded`` lists those left by earlier writers.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    schema: StructType | str
    n_buckets: int = 1
    max_changes: int = 8
    kept_versions: int = 4
    _made: set[str] = field(default_factory=set, init=False, repr=False, compare=False)

    def exists(self) -> bool:
        return self._version().number >= 0

    def label(self) -> str | None:
        """Return the label passed to ``replace``, or None if the table has changed since."""
        return self._version().label

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the latest one prior to version ``before``."""
        manifest = self._version(before)
        df = self._load(manifest.folders(ages=slice(1)))
        if delta_folders := manifest.folders(ages=slice(1, None)):
            delta_df = self._load(delta_folders)
            unchanged_df = bloom_anti_join(df, delta_df.select(*self.key))
            df = last_per_key(delta_df, self.key, ["_version"]).unionByName(
                unchanged_df
            )
        return df.drop("_version")

    def lookup(
        self, keys_df: DataFrame, *columns: str, before: int | None = None
    ) -> DataFrame:
        """Return rows whose key is in ``keys_df``, reading only the key and ``columns`` if given."""
        manifest = self._version(before)
        schema = self._columns()
        typed_keys_df = keys_df.select(
            [col(name).cast(schema[name].dataType) for name in self.key]
        )
        buckets = list(manifest.parts)
        if len(buckets) > 1:
            buckets_df = typed_keys_df.select(
                self._bucket(manifest.n_buckets)
            ).distinct()
            buckets = [str(bucket) for (bucket,) in buckets_df.collect()]
        df = bloom_semi_join(
            self._load(manifest.folders(buckets)), typed_keys_df
        ).select(*([*self.key, *columns] if columns else schema.names), "_version")
        if manifest.folders(buckets, slice(1, None)):
            df = last_per_key(df, self.key, ["_version"])
        return df.drop("_version")

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        label: str | None = None,
        bulk: bool = False,
    ) -> None:
        """Overwrite the table with ``df``.

        Set ``bulk`` for input with large partitions to skip the shuffle when there are few buckets.
        """
        manifest = _VersionManifest(self._checked(version), self.n_buckets, {}, label)
        self._add(manifest, self._stamped(df, manifest.number), bulk)
        self._commit(manifest)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or update rows from ``df``, which must have one row per key."""
        version_number = self._checked(version)
        previous_manifest = self._version(before=version_number)
        manifest = _VersionManifest(
            version_number, previous_manifest.n_buckets, previous_manifest.parts
        )
        self._add(manifest, self._stamped(df, version_number))
        self._compact(manifest)
        self._commit(manifest)

    def superseded(self) -> list[str]:
        """List paths that no retained version references. Do not call during a write."""

        def list_children(folder: str) -> list[str]:
            names = files.iter_names_descending(
                self.spark, join_path(self.folder, folder)
            )
            return [f"{folder}/{name}" for name in names if name != "_SUCCESS"]

        referenced_paths, all_paths = self._needed(), list_children(
            "versions"
        ) + list_children("parts")
        all_paths += [
            part
            for write_dir in referenced_paths.intersection(list_children("parts"))
            for part in list_children(write_dir)
        ]
        return sorted(
            join_path(self.folder, name) for name in set(all_paths) - referenced_paths
        )

    def _columns(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self.key), lit(n_buckets)).alias("_bucket")

    def _stamped(self, df: DataFrame, version_number: int) -> DataFrame:
        typed_columns = [
            col(column.name).cast(column.dataType) for column in self._columns()
        ]
        return df.select(
            *typed_columns, lit(version_number).cast("long").alias("_version")
        )

    def _versions(self) -> Iterator[_VersionManifest]:
        """Yield committed manifests, newest first. Truncated ones are skipped as uncommitted."""
        folder = join_path(self.folder, "versions")
        for name in files.iter_names_descending(self.spark, folder):
            with suppress(json.JSONDecodeError):
                yield _VersionManifest(
                    **json.loads(files.read_text(self.spark, join_path(folder, name)))
                )

    def _version(self, before: int | None = None) -> _VersionManifest:
        candidates = (
            manifest
            for manifest in self._versions()
            if before is None or manifest.number < before
        )
        return next(candidates, _VersionManifest(-1, self.n_buckets, {}))

    def _checked(self, version: int | None) -> int:
        latest_version = self._version().number
        if version is not None and version < latest_version:
            raise ValueError(
                f"cannot write version {version} of {self.folder}, which is at version {latest_version};"
                " a stream that has lost its checkpoint needs a new output folder"
            )
        return latest_version + 1 if version is None else version

    def _load(self, folders: list[str]) -> DataFrame:
        schema = StructType(list(self._columns())).add("_version", "long")
        if not folders:
            return create_report_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[join_path(self.folder, f) for f in folders]
        )

    def _add(
        self, version: _VersionManifest, df: DataFrame, bulk: bool = False
    ) -> None:
        """Write ``df`` as a new part in each affected bucket and add the parts to the manifest."""
        write_id = f"{version.number:010d}-{uuid.uuid4().hex[:12]}"
        path = join_path(self.folder, "parts", write_id)
        self._made.add(f"parts/{write_id}")
        bucketed_df = df.select("*", self._bucket(version.n_buckets))
        if not bulk or version.n_buckets > files.MAX_FILES_PER_TASK:
            bucketed_df = bucketed_df.hint("rebalance", "_bucket")
        writer = bucketed_df.sortWithinPartitions(
            "_bucket", *self.key
        ).write.partitionBy("_bucket")
        writer.parquet(path, compression=files.get_parquet_codec(self.spark))
        written_df = self.spark.read.schema("_version long, _bucket string").parquet(
            path
        )
        for bucket, n_rows in written_df.groupBy("_bucket").count().collect():
            version.parts.setdefault(bucket, {})[write_id] = n_rows
            self._made.add(f"parts/{write_id}/_bucket={bucket}")

    def _compact(self, version: _VersionManifest) -> None:
        folders_to_merge = []
        for bucket, parts in version.parts.items():
            base_count, *delta_counts = parts.values()
            needs_full_compaction = (
                len(delta_counts) > 1 and sum(delta_counts) > base_count
            )
            if needs_full_compaction or len(delta_counts) > self.max_changes:
                n_retained_parts = 0 if needs_full_compaction else 1
                folders_to_merge += version.folders(
                    [bucket], slice(n_retained_parts, None)
                )
                version.parts[bucket] = dict(islice(parts.items(), n_retained_parts))
        if folders_to_merge:
            self._add(
                version,
                last_per_key(self._load(folders_to_merge), self.key, ["_version"]),
            )

    def _needed(self) -> set[str]:
        retained_manifests = list(islice(self._versions(), max(self.kept_versions, 2)))
        parts = {
            folder for manifest in retained_manifests for folder in manifest.folders()
        }
        return (
            parts
            | {part.rpartition("/")[0] for part in parts}
            | {manifest.file for manifest in retained_manifests}
        )

    def _commit(self, version: _VersionManifest) -> None:
        manifest_json = json.dumps(asdict(version))
        files.write_text(
            self.spark, join_path(self.folder, version.file), manifest_json
        )
        self._made.add(version.file)
        for name in self._made - self._needed():
            fs, hadoop_path = files.get_filesystem_and_path(
                self.spark, join_path(self.folder, name)
            )
            fs.delete(hadoop_path, True)
            self._made.remove(name)


def create_table_like(source: DataFrame, folder: str, key: str) -> KeyedTable:
    """Create a keyed table with the schema of ``source`` and a bucket count sized to its files."""
    spark = source.sparkSession
    n_buckets = estimate_bucket_count(files.summarize_input_files(source).n_bytes)
    return KeyedTable(spark, folder, [key], source.schema, n_buckets)


def stored_lookup(source: DataFrame, folder: str, key: str) -> KeyedTable:
    """Materialize ``source`` as a keyed table, rebuilding it only when its input files change."""
    file_summary = files.summarize_input_files(source)
    n_buckets = estimate_bucket_count(file_summary.n_bytes)
    table = KeyedTable(source.sparkSession, folder, [key], source.schema, n_buckets)
    if file_summary.fingerprint is None or table.label() != file_summary.fingerprint:
        table.replace(source, label=file_summary.fingerprint, bulk=True)
    return table
