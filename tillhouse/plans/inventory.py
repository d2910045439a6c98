"""Reports on warehouse table totals, version history and properties."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions import money
from tillhouse.schemas import LAYER_TABLES, WRITE_MODE_PROPERTIES
from tillhouse.storage.history import TableHistory
from tillhouse.storage.warehouse import Warehouse

_REVENUE_COLUMN = {"silver": "line_total", "gold": "revenue"}


def compute_table_totals(
    warehouse: Warehouse, table_names: Sequence[str] = LAYER_TABLES
) -> DataFrame:
    """Return one row per table with its layer, `present` flag, row count and total revenue."""
    catalog_tables = warehouse.namespace.table_names()
    return compute_dataframe_totals(
        warehouse.spark,
        {
            name: warehouse.read(name) if name in catalog_tables else None
            for name in table_names
        },
    )


def compute_dataframe_totals(
    spark: SparkSession, tables: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Compute the same report as `compute_table_totals` from DataFrames. None marks a missing table."""
    amount_dfs = (
        df.selectExpr(f"'{name}'", "1L", _get_revenue_column(name))
        for name, df in tables.items()
        if df is not None
    )
    # Placeholder rows keep empty and missing tables in the report without affecting the totals.
    placeholder_rows = (
        f"('{name}', bigint({'NULL' if df is None else 0}), double(NULL))"
        for name, df in tables.items()
    )
    placeholder_df = spark.sql(
        f"VALUES {', '.join(placeholder_rows)} AS listed(table_name, weight, amount)"
    )
    return (
        reduce(DataFrame.union, amount_dfs, placeholder_df)
        .groupBy("table_name")
        .agg(F.sum("weight").alias("row_count"), money.total("amount").alias("revenue"))
        .selectExpr(
            "table_name",
            "substring_index(table_name, '_', 1) AS layer",
            "row_count IS NOT NULL AS present",
            "row_count",
            "revenue",
        )
    )


def audit_history(
    warehouse: Warehouse, table_names: Sequence[str] = LAYER_TABLES
) -> DataFrame:
    """Query the history views for the row count and revenue of every readable version of each table."""
    queries = [
        """SELECT '' AS table_name, 0 AS version_no, 0L AS snapshot_id, now() AS committed_at, 0L AS row_count,
            0D AS revenue WHERE false"""
    ]
    for name in filter(warehouse.exists, table_names):
        snapshots_view, versions_view = TableHistory(warehouse, name).register_views()
        queries.append(f"""
            SELECT /*+ BROADCAST(totals) */ '{name}', version_no, snapshot_id, committed_at, nvl(row_count, 0), revenue
            FROM {snapshots_view} LEFT JOIN (
                SELECT snapshot_id, count(*) AS row_count, {money.total_sql(_get_revenue_column(name))} AS revenue
                FROM {versions_view} GROUP BY snapshot_id
            ) totals USING (snapshot_id)
        """)
    return warehouse.spark.sql(" UNION ALL ".join(queries))


def get_write_modes(
    warehouse: Warehouse, table_names: Sequence[str] = LAYER_TABLES
) -> DataFrame:
    """Return each table's row-level write mode properties from the catalog."""
    property_dfs = (
        warehouse.namespace.properties(name).selectExpr(f"'{name}'", "key", "value")
        for name in table_names
    )
    properties = reduce(DataFrame.union, property_dfs).toDF(
        "table_name", "property_name", "property_value"
    )
    return properties.filter(col("property_name").isin(*WRITE_MODE_PROPERTIES))


def _get_revenue_column(table_name: str) -> str:
    return _REVENUE_COLUMN.get(table_name.split("_")[0], "double(NULL)")
