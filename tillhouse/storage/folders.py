"""Storage layout of a table's Parquet files. Files are immutable once written:

<table>/version-000002/load-000000/   base rows, written when the table was overwritten
<table>/version-000002/load-000001/   rows appended since; for a keyed table, merged rows in a changes/ subfolder
<table>/version-000002/_layout.json   schema and bucketing; written last, so it marks the version as complete
<table>/version-000002/_origin-000001 lineage: the inputs of an incremental refresh, as of that load
<table>/progress-000000/              checkpoint of the stream that writes to the table
<table>/history-000000/               commit log with one entry per commit, if history is enabled
<table>/dropped-000003/               tombstone that marks everything with a lower number as dropped
<table>/staging-<random>/             an in-progress or failed append
"""

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from tillhouse.errors import InputError
from tillhouse.storage.files import HadoopFileSystem

CHANGES_FOLDER = "changes"
# Spark prunes files with this predicate but also re-evaluates it on every row, so it must be cheap.
IS_CHANGE_FILE = (
    f"endswith(_metadata.file_path, concat('/{CHANGES_FOLDER}/', _metadata.file_name))"
)
_LAYOUT_FILE = "_layout.json"
_LOAD_PATH_PATTERN = r".*/version-(\d+)/load-(\d+)/"


@dataclass(frozen=True)
class Layout:
    """A table's schema and physical layout.

    `bucket_by` buckets the table so that joins on that column avoid shuffling it. The column must have no nulls or
    hot keys. `sort_by` sorts the data so that filters on that column benefit from data skipping. A table with `keys`
    supports merges, which are stored as change files and applied at read time (merge-on-read). `hidden` columns are
    internal to the table's writer.
    """

    columns: str
    bucket_by: str | None = None
    buckets: int | None = None
    sort_by: str | None = None
    keys: Sequence[str] = ()
    hidden: Sequence[str] = ()

    @classmethod
    def of(cls, schema: StructType, **layout_options) -> "Layout":
        return cls(
            ", ".join(
                f"`{column.name}` {column.dataType.simpleString()}" for column in schema
            ),
            **layout_options,
        )

    def stored_columns(self) -> str:
        return (
            f"{self.columns}, _removed boolean, _load bigint"
            if self.keys
            else self.columns
        )

    def as_json(self) -> str:
        return json.dumps(asdict(self))

    def as_sql(self) -> str:
        bucket_clause = (
            f" CLUSTERED BY ({self.bucket_by}) INTO {self.buckets} BUCKETS"
            if self.bucket_by
            else ""
        )
        return f"({self.stored_columns()}) USING parquet{bucket_clause}"

    def overlay_sql(
        self, base: str, changes: str, exclude_columns: Sequence[str] = ()
    ) -> str:
        """Build the merge-on-read query that returns the current rows.

        The latest load takes precedence for each key. Within a load, an upsert takes precedence over a delete.
        """
        join_condition = self._same_key_sql()
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _load DESC, _removed)"
        excluded_sql = ", ".join(["_removed", "_load", *exclude_columns])
        return f"""
            SELECT /*+ SHUFFLE_HASH(c) */ * EXCEPT ({excluded_sql}) FROM {base} b LEFT ANTI JOIN {changes} c ON {join_condition}
            UNION ALL
            SELECT * EXCEPT ({excluded_sql}, _age) FROM (SELECT *, {row_number_sql} AS _age FROM {changes})
            WHERE _age = 1 AND NOT _removed
        """

    def versions_sql(self, base: str, changes: str, commits: str) -> str:
        """Like `overlay_sql`, but pair each of `commits` with the rows visible as of its last load, `_as_of`."""
        return f"""
            SELECT /*+ SHUFFLE_HASH(c) */ * EXCEPT (_as_of, _removed, _load)
            FROM {commits} CROSS JOIN {base} b
            LEFT ANTI JOIN {changes} c ON {self._same_key_sql()} AND c._load <= _as_of
            UNION ALL
            SELECT * EXCEPT (_as_of, _removed, _load, _until)
            FROM {commits} CROSS JOIN (SELECT *, {self.next_change_sql()} AS _until FROM {changes})
            WHERE NOT _removed AND _load <= _as_of AND (_until IS NULL OR _as_of < _until)
        """

    def next_change_sql(self) -> str:
        """Build an expression for the ID of the load that supersedes a row, or null. Base rows have a null `_load`."""
        return f"lead(_load) IGNORE NULLS OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _load, _removed DESC)"

    def _same_key_sql(self) -> str:
        return " AND ".join(
            f"b.{key} {'=' if key == self.bucket_by else '<=>'} c.{key}"
            for key in self.keys
        )


@dataclass(frozen=True)
class TableFolder:
    files: HadoopFileSystem
    path: str
    _highest_seen: dict[str, int] = field(default_factory=dict)

    def current(self) -> str | None:
        """Return the path of the latest complete version, or None if the table was since dropped or never written."""
        for folder in reversed(self._numbered(self.path, "version|dropped").values()):
            if folder.startswith(f"{self.path}/dropped"):
                break
            if self._is_complete(folder):
                return folder
        return None

    def versions(self) -> list[str]:
        """Return the paths of all complete versions, oldest first."""
        return list(
            filter(self._is_complete, self._numbered(self.path, "version").values())
        )

    def versions_since_drop(self) -> list[str]:
        last_drop_id = self._last_drop()
        return [
            version_path
            for version_path in self.versions()
            if version_id(version_path) > last_drop_id
        ]

    def superseded(self) -> list[str]:
        """Return the paths of overwritten or dropped versions, oldest first."""
        current_path = self.current()
        return [
            version_path
            for version_path in self.versions()
            if version_path != current_path
        ]

    def unfinished(self) -> list[str]:
        """Return the paths of in-progress or failed writes."""
        names = self.files.names(self.path)
        output_folders = (
            f"{self.path}/{name}"
            for name in names
            if name.startswith(("version-", "staging-"))
        )
        return [folder for folder in output_folders if not self._is_complete(folder)]

    def loads(self, version_path: str | None = None) -> dict[int, str]:
        """Return a version's load paths, keyed by load ID. Defaults to the current version."""
        version_path = version_path or self.current()
        return self._numbered(version_path, "load") if version_path else {}

    def last_load(self) -> int:
        """Return the ID of the last committed load, or 0 if there is none."""
        return max(self.loads(), default=0)

    def last_appended(self) -> int:
        """Return `last_load` for the table's writer, using a cache so the cost does not grow with the load count."""
        return self._highest(self.current(), "load", 0)

    def has_changes(self, version_path: str) -> bool:
        latest_load_path = get_load_path(
            version_path, max(self.loads(version_path), default=0)
        )
        return self.files.exists(f"{latest_load_path}/{CHANGES_FOLDER}")

    def layout(self, version_path: str | None = None) -> Layout:
        return Layout(
            **json.loads(
                self.files.read_text(f"{version_path or self.current()}/{_LAYOUT_FILE}")
            )
        )

    def state(self) -> list:
        """Return the current version path and its last load ID. Every commit changes one of them."""
        return [self.current(), self.last_load()]

    def origin(self) -> dict | None:
        """Return the table's lineage metadata, or None if none was recorded since the last commit."""
        has_origin = self.current() and self.files.exists(self._origin_file())
        return (
            json.loads(self.files.read_text(self._origin_file()))
            if has_origin
            else None
        )

    def note_origin(self, origin: dict) -> None:
        self.files.write_new(self._origin_file(), json.dumps(origin))

    def progress(self, numbers_loads: bool = True) -> str:
        """Return the checkpoint path of the table's stream.

        If the stream assigns load IDs (`numbers_loads`), raise `InputError` when loads exist but the checkpoint is
        missing. A new checkpoint would restart the IDs at 1, and those loads would be skipped as already committed.
        """
        checkpoint_path = f"{self.path}/progress-{self._last_drop():06d}"
        if (
            numbers_loads
            and not self.files.exists(checkpoint_path)
            and self.last_load()
        ):
            raise InputError(
                f"{self.path} holds loads but no stream progress; restore it, or drop the table"
            )
        return checkpoint_path

    def history(self) -> str:
        return f"{self.path}/history-{self._last_drop():06d}"

    def new_staging(self) -> str:
        return f"{self.path}/staging-{uuid4().hex}"

    def new_version(self) -> str:
        return self._next("version")

    def complete(self, version_path: str, layout: Layout) -> None:
        """Commit a fully written version, making it the current one."""
        self.files.write_new(f"{version_path}/{_LAYOUT_FILE}", layout.as_json())

    def add_load(self, staging_path: str, load_id: int) -> None:
        """Commit a fully written staging folder as the latest load of the current version."""
        version_path = self.current()
        self.files.rename(staging_path, get_load_path(version_path, load_id))
        self._highest_seen[version_path] = load_id

    def mark_dropped(self) -> None:
        self.files.make_folder(self._next("dropped"))

    def log_commit(self, entry: dict) -> None:
        """Append an entry to the commit log, assigning it the next `version_no`."""
        log_path = self.history()
        version_no = self._highest(log_path, "commit", -1) + 1
        self.files.write_new(
            f"{log_path}/commit-{version_no:06d}",
            json.dumps({"version_no": version_no, **entry}),
        )

    def first_kept_commit(self) -> int:
        return max(self._numbered(self.history(), "_expired-before"), default=0)

    def mark_expired_before(self, version_no: int) -> None:
        self.files.make_folder(f"{self.history()}/_expired-before-{version_no:06d}")

    def _highest(self, parent: str, prefix: str, default: int) -> int:
        """Return the highest sequence number in `parent`. Lists the folder once, then only probes for later numbers."""
        if parent not in self._highest_seen:
            self._highest_seen[parent] = max(
                self._numbered(parent, prefix), default=default
            )
        while self.files.exists(
            f"{parent}/{prefix}-{self._highest_seen[parent] + 1:06d}"
        ):
            self._highest_seen[parent] += 1
        return self._highest_seen[parent]

    def _origin_file(self) -> str:
        return f"{self.current()}/_origin-{self.last_load():06d}"

    def _is_complete(self, version_path: str) -> bool:
        return self.files.exists(f"{version_path}/{_LAYOUT_FILE}")

    def _numbered(self, parent: str, prefix_pattern: str) -> dict[int, str]:
        matches = filter(
            None,
            (
                re.fullmatch(rf"(?:{prefix_pattern})-(\d+)", name)
                for name in self.files.names(parent)
            ),
        )
        return dict(
            sorted((int(match[1]), f"{parent}/{match[0]}") for match in matches)
        )

    def _last_drop(self) -> int:
        return max(self._numbered(self.path, "dropped"), default=0)

    def _next(self, prefix: str) -> str:
        return f"{self.path}/{prefix}-{max(self._numbered(self.path, 'version|dropped'), default=0) + 1:06d}"


def version_id(version_path: str) -> int:
    return int(version_path.rpartition("-")[2])


def get_load_path(version_path: str, load_id: int) -> str:
    return f"{version_path}/load-{load_id:06d}"


def extract_folder_ids(
    file_path: Column | str = "_metadata.file_path",
) -> dict[str, Column]:
    """Return `version_id` and `load_id` columns parsed from a data file's path."""
    return {
        "version_id": regexp_extract(file_path, _LOAD_PATH_PATTERN, 1).cast("bigint"),
        "load_id": regexp_extract(file_path, _LOAD_PATH_PATTERN, 2).cast("bigint"),
    }
