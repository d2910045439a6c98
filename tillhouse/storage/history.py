"""Time travel: list and read earlier versions of a table in a warehouse with history enabled."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lag

from tillhouse.errors import InputError
from tillhouse.storage.folders import extract_folder_ids
from tillhouse.storage.warehouse import Warehouse
from tillhouse.suppression import exclude_erased_customers

VIEW_KINDS = ("snapshots", "versions")
_LOG_SCHEMA = (
    "version_no int, snapshot_id bigint, committed_at timestamp, operation string, added_rows bigint, "
    "folder string, load_id bigint"
)


class TableHistory:
    """A table's commit history. Each version consists of the last overwrite up to that commit, plus the loads since.

    Only commits logged before this object was created are visible. Erased customers are excluded from every version.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._warehouse = warehouse
        self._name = name
        self._folder = warehouse.folder(name)
        log_path = self._folder.history()
        self._logged = warehouse.spark.read.schema(_LOG_SCHEMA).json(
            [log_path] if warehouse.files.exists(log_path) else []
        )
        self._is_kept = self._unexpired()

    def commits(self) -> DataFrame:
        """Return one row per commit, in order, with its parent snapshot ID and the number of rows written."""
        return (
            self._logged.withColumn(
                "parent_snapshot_id",
                lag("snapshot_id").over(Window.orderBy("version_no")),
            )
            .filter(self._is_kept)
            .select(
                "version_no",
                "snapshot_id",
                "parent_snapshot_id",
                "committed_at",
                "operation",
                "added_rows",
            )
            .orderBy("version_no")
        )

    def snapshot_at(self, timestamp: datetime) -> int | None:
        """Return the ID of the latest snapshot committed at or before `timestamp`, or None if there is none."""
        prior_commits_df = self._log.filter(col("committed_at") <= timestamp)
        latest_commit = (
            prior_commits_df.orderBy(desc("version_no")).select("snapshot_id").first()
        )
        return latest_commit.snapshot_id if latest_commit else None

    def commit(self, snapshot_id: int) -> Row:
        """Return a snapshot's `folder` and `load_id`. Raise `InputError` if it is unknown or no longer readable."""
        commit = (
            self._log.filter(col("snapshot_id") == snapshot_id)
            .select("folder", "load_id")
            .first()
        )
        if not commit or commit.folder not in self._folder.versions():
            raise InputError(f"table {self._name} has no snapshot {snapshot_id}")
        return commit

    def read(self, snapshot_id: int) -> DataFrame:
        """Read the table as of a snapshot, with the schema it had then. Only that version's files are scanned."""
        return exclude_erased_customers(
            self._warehouse, self._rows_at(self.commit(snapshot_id))
        )

    def read_all(self) -> DataFrame:
        """Return the rows of every readable version, tagged with `snapshot_id`. Versions that share files share a scan.

        Filtering on `snapshot_id` prunes the scan to that version's files and any changes merged before the next overwrite.
        """
        return exclude_erased_customers(self._warehouse, self._every_version())

    def register_views(self) -> tuple[str, str]:
        """Register `commits` and `read_all` as the temp views <namespace>_<table>_snapshots and ..._versions."""
        snapshots_view, versions_view = (
            f"{self._warehouse.namespace.name}_{self._name}_{kind}"
            for kind in VIEW_KINDS
        )
        self.commits().createOrReplaceTempView(snapshots_view)
        self.read_all().createOrReplaceTempView(versions_view)
        return snapshots_view, versions_view

    def expire(self, cutoff: datetime) -> None:
        """Expire the versions superseded at or before `cutoff`, and purge the folders that no other version references.

        Unreferenced folders from earlier runs are reported in the warehouse's `leftovers` and must be deleted separately.
        """
        (version_at_cutoff,) = (
            self._log.filter(col("committed_at") <= cutoff)
            .agg(F.max("version_no"))
            .first()
        )
        if version_at_cutoff:
            self._folder.mark_expired_before(version_at_cutoff)
            self._is_kept = self._unexpired()
            self._warehouse.purge(
                self._name,
                but={
                    path for (path,) in self._log.select("folder").distinct().collect()
                },
            )

    def row_counts(self) -> DataFrame:
        """Return the row count of each stored version, computed from the data files in a single pass."""
        version_paths = self._folder.versions()
        if any(
            self._folder.layout(version_path).keys for version_path in version_paths
        ):
            # Change files do not reveal the row count after a merge, so each version has to be read.
            counts_df = self._every_version().groupBy("snapshot_id").count()
            commit_counts_df = self._log.filter(col("folder").isin(version_paths)).join(
                counts_df, "snapshot_id", "left"
            )
            return commit_counts_df.selectExpr(
                "version_no", "snapshot_id", "nvl(count, 0) AS row_count"
            ).orderBy("version_no")
        # No data columns are read, so a placeholder schema works even if the versions have different schemas.
        scan_df = self._warehouse.spark.read.schema("unread int").parquet(
            *version_paths, recursiveFileLookup=True
        )
        file_counts_df = (
            scan_df.groupBy("_metadata.file_path")
            .count()
            .withColumns(extract_folder_ids("file_path"))
        )
        commits_df = self._log.filter(col("folder").isin(version_paths)).selectExpr(
            "bigint(substring_index(folder, '-', -1)) AS version_id",
            "load_id",
            "version_no",
            "snapshot_id",
            "0L count",
        )
        cumulative_window = Window.partitionBy("version_id").orderBy("load_id")
        return (
            commits_df.unionByName(file_counts_df, allowMissingColumns=True)
            .select(
                "version_no",
                "snapshot_id",
                F.sum("count").over(cumulative_window).alias("row_count"),
            )
            .filter("version_no IS NOT NULL")
            .orderBy("version_no")
        )

    @property
    def _log(self) -> DataFrame:
        return self._logged.filter(self._is_kept)

    def _unexpired(self) -> Column:
        return col("version_no") >= self._folder.first_kept_commit()

    def _rows_at(self, commit: Row, first_load_id: int = 0) -> DataFrame:
        return self._warehouse.read_loads(
            self._name, first_load_id, commit.load_id, commit.folder
        )

    def _every_version(self) -> DataFrame:
        readable_commits = (
            self._log.filter(col("folder").isin(self._folder.versions()))
            .drop("committed_at")
            .collect()
        )
        commits_by_folder = groupby(
            sorted(readable_commits, key=lambda commit: commit.version_no),
            lambda commit: commit.folder,
        )
        version_dfs = (
            df
            for folder, commits in commits_by_folder
            for df in self._versions_in(folder, list(commits))
        )
        empty_df = (
            self._warehouse.read(self._name)
            .selectExpr("bigint(NULL) AS snapshot_id", "*")
            .limit(0)
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            version_dfs,
            empty_df,
        )

    def _versions_in(self, folder: str, commits: Sequence[Row]) -> Iterator[DataFrame]:
        """Yield DataFrames that pair each row in `folder` with the `snapshot_id` of every commit where it is visible."""
        if len(commits) == 1:
            yield self._rows_at(commits[0]).selectExpr(
                f"{commits[0].snapshot_id}L AS snapshot_id", "*"
            )
        elif self._folder.has_changes(folder):
            yield self._warehouse.read_merges(self._name, folder, self._listed(commits))
        else:
            next_load_id = 0
            for index, commit in enumerate(commits):
                if commit.load_id >= next_load_id:
                    yield self._listed(commits[index:]).drop("_as_of").crossJoin(
                        self._rows_at(commit, next_load_id)
                    )
                    next_load_id = commit.load_id + 1

    def _listed(self, commits: Sequence[Row]) -> DataFrame:
        """Build a broadcast inline table that maps each `snapshot_id` to its last load ID.

        Spark evaluates filters on literal values at planning time, which lets it prune unneeded scans.
        """
        values_sql = ", ".join(
            f"({commit.snapshot_id}L, {commit.load_id}L)" for commit in commits
        )
        return broadcast(
            self._warehouse.spark.sql(
                f"VALUES {values_sql} AS commits(snapshot_id, _as_of)"
            )
        )
