"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite truncates the table first and its appends become visible file by file,
so a failed job leaves the table inconsistent. Here each write goes to its own folder and, once it
succeeds, is committed by a small numbered version file listing the table's current folders::

    fact_sales/_versions/00000001.json
    fact_sales/write_id=5c0f.../sales_month=2023-11/part-00000.parquet

Readers use the latest version file, which gives them snapshot isolation: they never see a partial
or failed write, and a DataFrame stays pinned to the version it was read from. Files are never
modified or deleted. Each table supports one writer at a time.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vaultmart.operators.frames import broadcast_if_small, create_empty_df
from vaultmart.operators.validation import ContractError, enforce_schema
from vaultmart.schemas import TableSpec
from vaultmart.storage.buckets import WRITE_ID, BucketedFiles
from vaultmart.storage.folders import Folder
from vaultmart.storage.scratch import materialize

_VERSIONS_GLOB = "_versions/*.json"


class MicroBatch(NamedTuple):
    """One micro-batch of a named stream."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data folders and the last committed batch of each stream."""

    number: int
    columns: str
    buckets: int = 0
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    imported: bool = False
    """Whether the table was populated before it was bucketed."""

    @property
    def is_keyed(self) -> bool:
        """Whether keys have been enforced since the first write, so each maps to one bucket."""
        return self.buckets > 0 and not self.imported

    def successor(self, **changes: object) -> "Version":
        return replace(self, number=self.number + 1, **changes)


class Table:
    """A versioned table at ``path`` with the schema declared by ``spec``.

    When opened with a ``batch``, the table commits one write for that batch and ignores replays,
    which makes it an exactly-once sink for ``foreachBatch``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        batch: MicroBatch | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.spec = spec
        self.batch = batch

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        version = self.version()
        if version.number < 0:
            self.publish(version.successor())

    def use_buckets(self, num_buckets: int, even_if_imported: bool = False) -> None:
        """Store the table in ``num_buckets`` hash buckets, rewriting it if the count differs.

        Rows with the same key must have the same value in the bucket column. A table populated
        without bucketing does not guarantee this, so it is left unchanged unless
        ``even_if_imported`` is set, in which case it is bucketed and marked as ``imported``.
        """
        version = self.version()
        has_unbucketed_data = bool(version.folders) and not version.buckets
        if version.buckets == num_buckets or (
            has_unbucketed_data and not even_if_imported
        ):
            return
        new_version = version.successor(
            buckets=num_buckets, imported=version.imported or has_unbucketed_data
        )
        if version.folders:
            new_folders = self._write(self._rows(version, version.folders), new_version)
            new_version = replace(new_version, folders=new_folders)
        self.publish(new_version)

    def version(self) -> Version:
        """Return the latest committed version, numbered -1 if the table does not exist."""
        expected_schema = self.spec.schema.simpleString()
        latest_file = self.folder.last_name(_VERSIONS_GLOB)
        if latest_file is None:
            return Version(-1, expected_schema)
        version = Version(
            **json.loads(self.folder.read_text(f"_versions/{latest_file}"))
        )
        if version.columns != expected_schema:
            raise ContractError(
                f"{self.folder.path} holds {version.columns}, expected {expected_schema}"
            )
        return version

    def publish(self, version: Version) -> None:
        """Commit a new version. Raises ``FileExistsError`` if another writer committed first."""
        content = json.dumps(asdict(version)).encode()
        self.folder.create_file(f"_versions/{version.number:08d}.json", content)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        version = self.version()
        return self._rows(version, version.folders)

    def read_partitions(self, values: Collection[str]) -> DataFrame:
        """Read the given partitions, pruning the others before any file listing."""
        version = self.version()
        return self._rows(
            version, [f for f in version.folders if _parse_partition_value(f) in values]
        )

    def last_write(self) -> str | None:
        """Return a bookmark for ``appended_since``, or None if nothing has been written."""
        return next(reversed(self.version().folders), None)

    def appended_since(self, bookmark: str | None) -> DataFrame | None:
        """Return rows appended after a ``last_write`` bookmark, or None if overwritten since."""
        version = self.version()
        bookmarks = [None, *version.folders]
        if bookmark not in bookmarks:
            return None
        return self._rows(version, version.folders[bookmarks.index(bookmark) :])

    def stored_bytes(self) -> int:
        """Return the total size in bytes of the files in the current version."""
        return sum(map(self.folder.bytes_in, self.version().folders))

    def partitions(self) -> list[str]:
        """Return the sorted values of all non-empty partitions, without opening data files."""
        return sorted(
            {_parse_partition_value(folder) for folder in self.version().folders}
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._change(lambda version: (df, []))

    def append(
        self, df: DataFrame, before_commit: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Append ``df`` to the table.

        The ``before_commit`` hook receives the new rows, read back from their files, before they
        become visible to readers. If it raises, nothing is committed.
        """
        self._change(lambda version: (df, version.folders), before_commit)

    def append_missing(self, df: DataFrame, among: Column | None = None) -> None:
        """Insert rows whose key is not yet in the table. Existing rows are never updated.

        Pass ``among`` to narrow the lookup when only rows matching that predicate can share a key.
        """
        self._change(
            lambda version: (self._missing(df, version, among), version.folders)
        )

    def replace_partitions(self, values: Collection[str], df: DataFrame) -> None:
        """Overwrite only the given partitions, clearing any that have no rows in ``df``."""
        filtered_df = df.filter(col(self.spec.partition_by).isin(*values))
        self._change(
            lambda version: (filtered_df, _exclude_partitions(version.folders, values))
        )

    def replace_partition(self, value: str, df: DataFrame) -> None:
        """Overwrite one partition with all rows of ``df``, leaving the others unchanged."""
        self.replace_partitions(
            [value], df.withColumn(self.spec.partition_by, lit(value))
        )

    def upsert(self, df: DataFrame, stale_keys: DataFrame | None = None) -> None:
        """Upsert ``df`` by key, also removing existing rows that match ``stale_keys``."""
        key_cols = list(self.spec.key)

        def apply_upsert(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            keys_to_remove = incoming_df.select(key_cols)
            if stale_keys is not None:
                keys_to_remove = keys_to_remove.unionByName(stale_keys)
            return existing_df.join(keys_to_remove, key_cols, "left_anti").unionByName(
                incoming_df
            )

        self.merge(df, apply_upsert)

    def merge(
        self, df: DataFrame, merge_func: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Write ``merge_func(existing_df, df)``, rewriting only the partitions present in ``df``."""

        def plan_merge(version: Version) -> tuple[DataFrame, list[str]]:
            incoming_df = materialize(df) if version.folders else df
            retained_folders = []
            if self.spec.partition_by and version.folders:
                affected_partitions = (
                    incoming_df.select(self.spec.partition_by).distinct().collect()
                )
                retained_folders = _exclude_partitions(
                    version.folders, {row[0] for row in affected_partitions}
                )
            existing_df = self._rows(
                version, sorted(set(version.folders) - set(retained_folders))
            )
            return merge_func(existing_df, incoming_df), retained_folders

        self._change(plan_merge)

    def compact(self) -> None:
        """Compact the small files left by many appends into fewer, larger files."""
        partition_cols = [self.spec.partition_by] if self.spec.partition_by else []
        self._change(
            lambda version: (
                self._rows(version, version.folders).hint("rebalance", *partition_cols),
                [],
            )
        )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or uncommitted writes, for a retention job to clean up."""
        active_folders = {folder.split("/")[0] for folder in self.version().folders}
        all_folders = self.folder.names(f"{WRITE_ID}=*")
        return [
            f"{self.folder.path}/{name}"
            for name in all_folders
            if name not in active_folders
        ]

    def unfinished_folders(self) -> list[str]:
        """List the ``unused_folders`` that were never committed in any version."""
        manifests = [
            self.folder.read_text(f"_versions/{n}")
            for n in self.folder.names(_VERSIONS_GLOB)
        ]
        committed = {
            folder.split("/")[0]
            for manifest in manifests
            for folder in json.loads(manifest)["folders"]
        }
        return [
            path
            for path in self.unused_folders()
            if path.rpartition("/")[2] not in committed
        ]

    def _change(
        self,
        plan_write: Callable[[Version], tuple[DataFrame, list[str]]],
        before_commit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Write and commit a change. ``plan_write`` returns the new rows and folders to retain."""
        version = self.version()
        if self._has_taken_batch(version):
            return
        df, retained_folders = plan_write(version)
        new_folders = self._write(df, version)
        if before_commit:
            before_commit(self._rows(version, new_folders))
        batches = version.batches | (dict([self.batch]) if self.batch else {})
        self.publish(
            version.successor(folders=retained_folders + new_folders, batches=batches)
        )

    def _has_taken_batch(self, version: Version) -> bool:
        if self.batch is None:
            return False
        last_batch_id = version.batches.get(self.batch.stream, -1)
        if self.batch.number < last_batch_id:
            raise RuntimeError(
                f"{self.spec.name} holds batch {last_batch_id} of stream {self.batch.stream}, which is now "
                f"at batch {self.batch.number}: its checkpoint does not belong to this table."
            )
        return self.batch.number == last_batch_id

    def _rows(self, version: Version, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.spec.schema)
        if version.buckets:
            df = self._bucketed(version).read(
                [_parse_partition_value(folder) for folder in folders]
            )
        else:
            reader = self.spark.read.schema(f"{self.spec.ddl}, {WRITE_ID} string")
            paths = [f"{self.folder.path}/{folder}" for folder in folders]
            df = reader.option("basePath", self.folder.path).parquet(*paths)
        return df.drop(WRITE_ID)

    def _write(self, df: DataFrame, version: Version) -> list[str]:
        write_id = uuid4().hex
        partition_col = self.spec.partition_by
        write_dir = f"{WRITE_ID}={write_id}"
        if version.buckets:
            # Write one file per bucket. Spark skips the shuffle if the partitioning already matches.
            repartitioned_df = df.repartition(version.buckets, self.spec.bucket_by)
            self._bucketed(version).write(
                enforce_schema(repartitioned_df, self.spec.schema), write_id
            )
            return [write_dir]
        writer = enforce_schema(df, self.spec.schema).write.options(
            **self.spec.parquet_options
        )
        writer.parquet(f"{self.folder.path}/{write_dir}", partitionBy=partition_col)
        if not partition_col:
            return [write_dir]
        return [
            f"{write_dir}/{child}"
            for child in self.folder.names(f"{write_dir}/{partition_col}=*")
        ]

    def _missing(
        self, df: DataFrame, version: Version, among: Column | None
    ) -> DataFrame:
        if not version.folders:
            return df
        existing_df = self._rows(version, version.folders)
        if among is not None:
            existing_df = existing_df.filter(among)
        join_keys = self.spec.key_in_bucket if version.is_keyed else list(self.spec.key)
        if version.buckets and self.spec.bucket_by not in join_keys:
            existing_df = broadcast_if_small(existing_df.select(join_keys))
        return df.join(existing_df, join_keys, "left_anti")

    def _bucketed(self, version: Version) -> BucketedFiles:
        return BucketedFiles(self.spark, self.folder.path, self.spec, version.buckets)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _exclude_partitions(folders: list[str], partitions: Collection[str]) -> list[str]:
    return [
        folder for folder in folders if _parse_partition_value(folder) not in partitions
    ]
