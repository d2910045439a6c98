"""Named Parquet tables with atomic overwrites and appends, so readers never see a partial write.

Spark's built-in overwrite truncates the table first, cannot read from the table it overwrites, and loses its
properties. Here every write goes to a new directory that is committed once complete. Each table supports only one
writer at a time.
"""

import math
import secrets
import time
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr, xxhash64
from pyspark.sql.types import StructType

from tillhouse.errors import InputError
from tillhouse.settings import get_bucket_count
from tillhouse.storage.catalog import Namespace, validate_sql_name
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.folders import (
    CHANGES_FOLDER,
    IS_CHANGE_FILE,
    Layout,
    TableFolder,
    get_load_path,
)
from tillhouse.storage.scratch import new_scratch_path

# `tidy` checks whether to compact every `_TIDY_EVERY` loads, and keeps a table from exceeding `_MAX_LOADS` loads.
_TIDY_EVERY = 30
_MAX_LOADS = 1000


@dataclass(frozen=True)
class Snapshot:
    """Metadata that identifies a commit in a table's history."""

    snapshot_id: int = field(default_factory=lambda: secrets.randbits(63))
    committed_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    operation: str | None = None


class Warehouse:
    """Manages the tables of one catalog namespace, stored under `root`.

    Initialization creates the namespace if needed and syncs the catalog with storage, so a persistent metastore is
    optional. With `keep_history`, every commit is logged and stays readable. Otherwise a replaced version is
    retained for `keep_replaced` so that in-flight queries can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "sales",
        keep_history: bool = False,
        keep_replaced: timedelta = timedelta(hours=6),
    ):
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.absolute(root)
        self.namespace = Namespace(spark, namespace, self.root)
        self.keep_history = keep_history
        self.keep_replaced = keep_replaced
        self._folders: dict[str, TableFolder] = {}
        self._own_versions: set[str] = set()
        self._replaced_at: dict[str, dict[str, float]] = {}
        self._unlogged_rows: dict[str, int] = {}

        self.namespace.create()
        for name in self.stored_names():
            folder = self.folder(name)
            if self.namespace.location(name) != folder.current():
                self.namespace.point(name, folder.current(), folder.layout())

    @classmethod
    def temporary(cls, spark: SparkSession, keep_history: bool = False) -> "Warehouse":
        """Create an empty warehouse in scratch storage with a unique namespace."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"sales_{uuid4().hex[:12]}",
            keep_history,
        )

    def folder(self, name: str) -> TableFolder:
        return self._folders.setdefault(
            name, TableFolder(self.files, f"{self.root}/{validate_sql_name(name)}")
        )

    def stored_names(self) -> list[str]:
        """List the tables that have a current version under the root."""
        return [
            name for name, folder in self._all_folders().items() if folder.current()
        ]

    def exists(self, name: str) -> bool:
        return self.namespace.has(name)

    def require(self, name: str) -> None:
        if not self.exists(name):
            raise InputError(f"table {self.namespace.qualified(name)} does not exist")

    def read(self, name: str, with_hidden: bool = False) -> DataFrame:
        """Read the table's latest state, whichever session wrote it. The result stays valid after later commits."""
        self.require(name)
        folder = self.folder(name)
        version = folder.current()
        layout = folder.layout(version) if version else Layout("")
        df = self.namespace.read_files(name, layout)
        if layout.keys:
            # The catalog is only known to point to this version if this instance wrote it.
            df = _merge_on_read(
                df,
                layout,
                version not in self._own_versions or folder.has_changes(version),
            )
        return df.drop(*layout.hidden) if layout.hidden and not with_hidden else df

    def look_up(
        self, name: str, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the current rows that `key_filter` selects by key, including hidden columns.

        `read` scans change files twice. This scans each file once but sorts the selected rows, so it is only suitable
        for a subset of the table.
        """
        self.require(name)
        folder = self.folder(name)
        version = folder.current()
        if not version or not folder.has_changes(version):
            return key_filter(self.read(name, with_hidden=True))
        layout = folder.layout(version)
        df = key_filter(self.namespace.read_files(name, layout)).withColumn(
            "_until", expr(layout.next_change_sql())
        )
        return df.filter("_until IS NULL AND (_load IS NULL OR NOT _removed)").drop(
            "_removed", "_load", "_until"
        )

    def read_loads(
        self,
        name: str,
        first: int = 0,
        last: float = math.inf,
        version: str | None = None,
    ) -> DataFrame:
        """Read the net result of loads `first` through `last` in `version`, which defaults to the current one.

        An overwrite counts as a single load, with the ID of the last load it includes.
        """
        folder = self.folder(name)
        version = version or folder.current()
        layout = folder.layout(version)
        df = self._stored_rows(name, version, first, last)
        return (
            _merge_on_read(df, layout, folder.has_changes(version)).drop(*layout.hidden)
            if layout.keys
            else df
        )

    def read_merges(self, name: str, version: str, commits_df: DataFrame) -> DataFrame:
        """Read a keyed table's `version` as of each commit in `commits_df`; `_as_of` is the commit's last load ID."""
        layout = self.folder(name).layout(version)
        df = self._stored_rows(name, version, 0, math.inf)
        views = {
            "base": df.filter(f"NOT {IS_CHANGE_FILE}"),
            "changes": df.filter(IS_CHANGE_FILE),
            "commits": commits_df,
        }
        return self.spark.sql(
            layout.versions_sql("{base}", "{changes}", "{commits}"), **views
        ).drop(*layout.hidden)

    def read_changes(self, name: str, first: int) -> DataFrame:
        """Read the raw change records merged from load `first` onward."""
        return (
            self._read_files(name, self.folder(name).current(), first, math.inf)
            .filter(IS_CHANGE_FILE)
            .drop("_load")
        )

    def create(self, name: str, schema: StructType, **layout_options) -> None:
        """Create an empty table if it does not exist. See `Layout` for the supported `layout_options`."""
        folder = self.folder(name)
        if not folder.current():
            self.namespace.check_free_or_own(name)
            self._publish(
                name, folder.new_version(), self._layout(schema, layout_options)
            )

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        folders_by: str | None = None,
        load_id: int | None = None,
        snapshot: Snapshot | None = None,
        **layout_options,
    ) -> None:
        """Atomically overwrite the table with `df`, which may read from it. See `Layout` for `layout_options`.

        Table properties and streaming checkpoints are preserved, as is the last load ID unless `load_id` is given.
        `folders_by` optionally names a helper column that partitions the output files and is not stored.
        """
        if not self.folder(name).current():
            self.namespace.check_free_or_own(name)
        stored_schema = StructType(
            [column for column in df.schema if column.name != folders_by]
        )
        self._write_version(
            name,
            df,
            self._layout(stored_schema, layout_options),
            folders_by,
            load_id,
            snapshot,
        )

    def rewrite(self, name: str, df: DataFrame, load_id: int | None = None) -> None:
        """Overwrite the table's rows, including hidden columns, while preserving its layout."""
        self._write_version(name, df, self.folder(name).layout(), load_id=load_id)

    def compact(self, name: str) -> None:
        """Compact the table into one load: one file per bucket, or advisory-partition-sized files if unbucketed."""
        df = self.read(name, with_hidden=True)
        layout = self.folder(name).layout()
        if not layout.bucket_by:
            salt = xxhash64(*df.columns)
            df = (
                df.repartitionByRange(layout.sort_by, salt)
                if layout.sort_by
                else df.hint("rebalance")
            )
        self.rewrite(name, df)

    def tidy(self, name: str) -> None:
        """Compact if the table has grown 10% since its first load or nears `_MAX_LOADS`. Call before each load."""
        folder = self.folder(name)
        if (
            folder.last_appended() % _TIDY_EVERY == 0
            and len(loads := folder.loads()) > 1
        ):
            has_grown = self.files.size(folder.current()) >= 1.1 * self.files.size(
                loads[min(loads)]
            )
            if has_grown or len(loads) + _TIDY_EVERY > _MAX_LOADS:
                self.compact(name)

    def merge(
        self, name: str, changes_df: DataFrame, load_id: int | None = None
    ) -> bool:
        """Commit upserts and deletes to a keyed table, writing only the changes. Load IDs work as in `append`.

        Each change is a full row with a `_removed` flag. A key may have one upsert and one delete, in which case the
        upsert takes precedence.
        """
        folder = self.folder(name)
        if not folder.current() or not (layout := folder.layout()).keys:
            raise InputError(
                f"table {self.namespace.qualified(name)} has no keys to merge by"
            )
        load_id = folder.last_appended() + 1 if load_id is None else load_id
        if load_id <= folder.last_appended():
            return False
        self.tidy(name)
        load_df = changes_df.selectExpr("*", f"{load_id}L AS _load").to(
            StructType.fromDDL(layout.stored_columns())
        )
        self._add_load(name, load_df, load_id, None)
        return True

    def append(
        self,
        name: str,
        df: DataFrame,
        load_id: int | None = None,
        snapshot: Snapshot | None = None,
    ) -> bool:
        """Atomically append `df`, creating the table if needed. The cost is independent of earlier loads.

        Load IDs increase from 1. A `load_id` that the table has already reached is treated as a retry: nothing is
        written and False is returned.
        """
        self.create(name, df.schema)
        self.check_appendable(name, df.schema)
        last_load_id = self.folder(name).last_appended()
        load_id = last_load_id + 1 if load_id is None else load_id
        if load_id > last_load_id:
            self._add_load(name, df, load_id, snapshot)
        return load_id > last_load_id

    def append_backlog(
        self, name: str, df: DataFrame, index_col: str, snapshots: Sequence[Snapshot]
    ) -> None:
        """Commit one load per snapshot in a single pass over `df`.

        The helper column `index_col` holds each row's index into `snapshots` and is not stored.
        """
        stored_schema = df.drop(index_col).schema
        self.create(name, stored_schema)
        self.check_appendable(name, stored_schema)
        folder = self.folder(name)
        first_load_id = folder.last_load() + 1
        staging_path = folder.new_staging()
        df.write.parquet(staging_path, partitionBy=index_col)
        row_counts = dict(
            self.spark.read.schema(df.schema)
            .parquet(staging_path)
            .groupBy(index_col)
            .count()
            .collect()
        )
        if not row_counts.keys() <= set(range(len(snapshots))):
            raise ValueError(
                f"{index_col} must number one of the {len(snapshots)} snapshots"
            )

        for index, snapshot in enumerate(snapshots):
            partition_path = f"{staging_path}/{index_col}={index}"
            self.files.make_folder(partition_path)
            folder.add_load(partition_path, first_load_id + index)
            self._log(
                name,
                "append",
                first_load_id + index,
                row_counts.get(index, 0),
                snapshot,
            )
        self.files.remove(staging_path)
        self.namespace.forget_files(name, folder.layout())

    def check_appendable(self, name: str, schema: StructType) -> None:
        """Raise `InputError` if the table is keyed or its stored schema differs from `schema`."""
        folder = self.folder(name)
        if (
            folder.current()
            and folder.layout().stored_columns() != Layout.of(schema).columns
        ):
            raise InputError(
                f"table {self.namespace.qualified(name)} cannot take rows of {schema.simpleString()}"
            )

    @contextmanager
    def one_snapshot(self, names: Sequence[str], snapshot: Snapshot) -> Iterator[None]:
        """Log the block's writes as one commit per table under `snapshot`, even for tables it leaves unchanged."""
        self._unlogged_rows = row_counts = dict.fromkeys(names, 0)
        try:
            yield
        finally:
            self._unlogged_rows = {}
        for name, row_count in row_counts.items():
            self._log(
                name, "refresh", self.folder(name).last_load(), row_count, snapshot
            )

    def drop(self, name: str) -> None:
        """Drop a table along with its history and the checkpoint of the stream that writes to it."""
        self.namespace.drop(name)
        if self.folder(name).current():
            self.folder(name).mark_dropped()
        self.purge(name)

    def purge(self, name: str, but: Collection[str] = ()) -> None:
        """Delete the table's superseded versions that this instance wrote, except those in `but`."""
        self._remove_own(
            version for version in self.folder(name).superseded() if version not in but
        )

    def leftovers(self) -> list[str]:
        """List the orphaned data directories that no current table references.

        The warehouse never deletes data written by an earlier run. Pass these paths to an external cleanup process
        when no job is running and their history is no longer needed.
        """
        return [
            path
            for folder in self._all_folders().values()
            for path in folder.superseded() + folder.unfinished()
        ]

    def _all_folders(self) -> dict[str, TableFolder]:
        return {
            name: TableFolder(self.files, f"{self.root}/{name}")
            for name in self.files.names(self.root)
        }

    def _layout(self, schema: StructType, layout_options: dict) -> Layout:
        num_buckets = (
            get_bucket_count(self.spark) if layout_options.get("bucket_by") else None
        )
        return Layout.of(schema, buckets=num_buckets, **layout_options)

    def _stored_rows(
        self, name: str, version: str, first: int, last: float
    ) -> DataFrame:
        folder = self.folder(name)
        layout = folder.layout(version)
        if (
            layout.keys
            and layout.bucket_by
            and not first
            and version in self._own_versions & {folder.current()}
        ):
            # Spark only gets bucketing metadata from the catalog, and needs it to apply the changes without a shuffle.
            df = self.namespace.read_files(name, layout)
            return df.filter(
                f"_load IS NULL OR _load <= {min(last, folder.last_load())}"
            )
        return self._read_files(name, version, first, last)

    def _read_files(
        self, name: str, version: str, first: int, last: float
    ) -> DataFrame:
        folder = self.folder(name)
        paths = [
            path
            for load_id, path in folder.loads(version).items()
            if first <= load_id <= last
        ]
        return self.spark.read.schema(folder.layout(version).stored_columns()).parquet(
            *paths, recursiveFileLookup=True
        )

    def _add_load(
        self, name: str, df: DataFrame, load_id: int, snapshot: Snapshot | None
    ) -> None:
        folder = self.folder(name)
        layout = folder.layout()
        staging_path = folder.new_staging()
        row_count = self._write(
            df,
            f"{staging_path}/{CHANGES_FOLDER}" if layout.keys else staging_path,
            layout,
        )
        folder.add_load(staging_path, load_id)
        self._log(
            name, "merge" if layout.keys else "append", load_id, row_count, snapshot
        )
        self.namespace.forget_files(name, layout)

    def _write_version(
        self,
        name: str,
        df: DataFrame,
        layout: Layout,
        folders_by: str | None = None,
        load_id: int | None = None,
        snapshot: Snapshot | None = None,
    ) -> None:
        folder = self.folder(name)
        load_id = folder.last_load() if load_id is None else load_id
        previous_version = folder.current()
        version = folder.new_version()
        row_count = self._write(df, get_load_path(version, load_id), layout, folders_by)
        self._publish(name, version, layout)
        self._log(name, "replace", load_id, row_count, snapshot)
        if not self.keep_history:
            self._retire(name, previous_version)

    def _retire(self, name: str, previous_version: str | None) -> None:
        """Record when `previous_version` was replaced, and delete versions past the retention period."""
        replaced_at = self._replaced_at.setdefault(name, {})
        now = time.monotonic()
        expired = [
            version
            for version, ts in replaced_at.items()
            if now - ts >= self.keep_replaced.total_seconds()
        ]
        self._remove_own(expired)
        self._replaced_at[name] = {
            version: replaced_at[version] for version in replaced_at.keys() - expired
        }
        if previous_version:
            self._replaced_at[name][previous_version] = now

    def _write(
        self, df: DataFrame, path: str, layout: Layout, folders_by: str | None = None
    ) -> int | None:
        """Write Parquet files to a new directory. Return the row count if history is enabled, otherwise None."""
        observation = Observation()
        if layout.bucket_by:
            # Align partitions with buckets, or each task writes a file per bucket. No shuffle if already aligned.
            df = df.repartition(layout.buckets, layout.bucket_by)
        if self.keep_history:
            df = df.observe(observation, count("*").alias("rows"))
        if layout.bucket_by:
            # Bucketed writes require a table. The staging table is external, so dropping it keeps the files.
            staging_table = self.namespace.qualified(f"staging_{uuid4().hex}")
            writer = df.write.bucketBy(layout.buckets, layout.bucket_by).sortBy(
                layout.sort_by or layout.bucket_by
            )
            writer.saveAsTable(staging_table, format="parquet", path=path)
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            sorted_df = (
                df.sortWithinPartitions(layout.sort_by) if layout.sort_by else df
            )
            sorted_df.write.parquet(path, partitionBy=folders_by)
        return observation.get["rows"] if self.keep_history else None

    def _publish(self, name: str, version: str, layout: Layout) -> None:
        self.folder(name).complete(version, layout)
        self.namespace.point(name, version, layout)
        self._own_versions.add(version)

    def _log(
        self,
        name: str,
        operation: str,
        load_id: int,
        row_count: int | None,
        snapshot: Snapshot | None,
    ) -> None:
        if not self.keep_history:
            return
        if name in self._unlogged_rows:
            self._unlogged_rows[name] += row_count
            return
        snapshot = snapshot or Snapshot()
        folder = self.folder(name)
        folder.log_commit(
            {
                "snapshot_id": snapshot.snapshot_id,
                "committed_at": snapshot.committed_at.astimezone(UTC).isoformat(),
                "operation": snapshot.operation or operation,
                "added_rows": row_count,
                "folder": folder.current(),
                "load_id": load_id,
            }
        )

    def _remove_own(self, versions: Iterable[str]) -> None:
        for version in self._own_versions.intersection(versions):
            self.files.remove(version)
            self._own_versions.discard(version)


def _merge_on_read(
    stored_df: DataFrame, layout: Layout, may_have_changes: bool
) -> DataFrame:
    base_df = stored_df.filter(f"NOT {IS_CHANGE_FILE}")
    if not may_have_changes:
        return base_df.drop("_removed", "_load")
    merge_sql = layout.overlay_sql("{base}", "{changes}")
    return stored_df.sparkSession.sql(
        merge_sql, base=base_df, changes=stored_df.filter(IS_CHANGE_FILE)
    )
