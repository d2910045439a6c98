"""Manage the catalog namespace that exposes a warehouse's tables by name."""

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import InputError
from tillhouse.schemas import WRITE_MODE_PROPERTIES
from tillhouse.storage.folders import IS_CHANGE_FILE, Layout

_ROOT_PROPERTY = "tillhouse.root"
_LAYOUT_PROPERTY = "tillhouse.layout"
_VIEW_PROPERTY = "tillhouse.view_of"


@dataclass(frozen=True)
class Namespace:
    """Registers external tables for folders under `root`. Never modifies files, or tables that it does not own.

    A keyed table is a merge-on-read view that applies changes to the base rows of the external table `<name>_files`.
    """

    spark: SparkSession
    name: str
    root: str

    def create(self) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {validate_sql_name(self.name)} LOCATION {_sql_literal(self.root)}"
        )

    def is_listed(self) -> bool:
        return bool(
            self.spark.sql(f"SHOW NAMESPACES LIKE {_sql_literal(self.name)}").collect()
        )

    def qualified(self, table: str) -> str:
        return f"{validate_sql_name(self.name)}.{validate_sql_name(table)}"

    def table_names(self) -> list[str]:
        """Return the names of the namespace's tables and views, or an empty list if it does not exist."""
        tables = (
            self.spark.sql(f"SHOW TABLES IN {validate_sql_name(self.name)}").collect()
            if self.is_listed()
            else []
        )
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def properties(self, table: str) -> DataFrame:
        """Return the table properties as (key, value) rows."""
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}")

    def check_free_or_own(self, table: str) -> None:
        """Raise `InputError` if the table exists and is not owned by this warehouse."""
        self._own_properties(table)

    def read_files(self, table: str, layout: Layout) -> DataFrame:
        """Refresh and read the backing table, so that files written by other sessions are included."""
        backing_table = self.qualified(_backing_table_name(table, layout))
        self.spark.catalog.refreshTable(backing_table)
        return self.spark.table(backing_table)

    def forget_files(self, table: str, layout: Layout) -> None:
        """Invalidate the session's cached file listing. Unlike a refresh, this defers listing until the next query."""
        session_state = self.spark._jsparkSession.sessionState()
        session_state.catalog().refreshTable(
            session_state.sqlParser().parseTableIdentifier(
                self.qualified(_backing_table_name(table, layout))
            )
        )

    def location(self, table: str) -> str | None:
        properties = self._own_properties(table)
        if properties is None:
            return None
        description_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(properties.get(_VIEW_PROPERTY, table))}"
        )
        return next(
            row.data_type
            for row in reversed(description_df.collect())
            if row.col_name == "Location"
        )

    def point(self, table: str, folder: str, layout: Layout) -> None:
        """Set the location of `table` to `folder`, preserving its properties. Atomic unless the layout changes."""
        backing_table = self.qualified(_backing_table_name(table, layout))
        existing_properties = self._own_properties(table) or {}
        if existing_properties.get(_LAYOUT_PROPERTY) == _fingerprint(layout.as_json()):
            self.spark.sql(
                f"ALTER TABLE {backing_table} SET LOCATION {_sql_literal(folder)}"
            )
            return
        for name in {table, _backing_table_name(table, layout)}:
            self.drop(name)
        existing_properties.pop(_VIEW_PROPERTY, None)
        fingerprints = {
            _ROOT_PROPERTY: _fingerprint(self.root),
            _LAYOUT_PROPERTY: _fingerprint(layout.as_json()),
        }
        properties = WRITE_MODE_PROPERTIES | existing_properties | fingerprints
        self.spark.sql(
            f"CREATE TABLE {backing_table} {layout.as_sql()} OPTIONS (recursiveFileLookup 'true') "
            f"LOCATION {_sql_literal(folder)} {_properties_sql(properties)}"
        )
        if layout.keys:
            base_sql, changes_sql = (
                f"(SELECT * FROM {backing_table} WHERE {predicate})"
                for predicate in (f"NOT {IS_CHANGE_FILE}", IS_CHANGE_FILE)
            )
            view_properties_sql = _properties_sql(
                properties | {_VIEW_PROPERTY: _backing_table_name(table, layout)}
            )
            view_sql = layout.overlay_sql(base_sql, changes_sql, layout.hidden)
            self.spark.sql(
                f"CREATE VIEW {self.qualified(table)} {view_properties_sql} AS {view_sql}"
            )

    def drop(self, table: str) -> None:
        properties = self._own_properties(table) or {}
        if _VIEW_PROPERTY in properties:
            self.spark.sql(f"DROP VIEW {self.qualified(table)}")
            self.drop(properties[_VIEW_PROPERTY])
        elif properties:
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")

    def _own_properties(self, table: str) -> dict[str, str] | None:
        if not self.has(table):
            return None
        properties = dict(self.properties(table).collect())
        if properties.get(_ROOT_PROPERTY) != _fingerprint(self.root):
            raise InputError(
                f"{self.qualified(table)} exists and does not belong to the warehouse at {self.root}"
            )
        return properties


def validate_sql_name(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a lower-case SQL name")
    return name


def _backing_table_name(table: str, layout: Layout) -> str:
    return f"{table}_files" if layout.keys else table


def _properties_sql(properties: dict[str, str]) -> str:
    return f"TBLPROPERTIES ({', '.join(f'{_sql_literal(key)} = {_sql_literal(value)}' for key, value in properties.items())})"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _fingerprint(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
