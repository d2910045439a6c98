"""Row-level changes to unified sales.

A change set has one row per sale ID: either a full silver row to upsert or a tombstone marked `_removed`.
Corrections are such rows from amendments and branch files, with any number per sale ID. The latest amendment takes
precedence; without one, the file whose name sorts last does. Arrival order does not affect the result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    row_number,
    struct,
)

from tillhouse.functions.times import SECONDS_PER_HOUR, time_bucket
from tillhouse.operators.bronze import cells_to_bronze, add_lineage_columns
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import with_previous_row
from tillhouse.operators.silver import clean_cells
from tillhouse.operators.unify import deduplicate_sales, survivor_order
from tillhouse.schemas import AMENDMENT_SOURCE, SALE_COLUMNS, SILVER_COLUMNS

_CHANGE_COLUMNS = ("change_id", "changed_at", "change_type")


def select_winning_corrections(corrections: DataFrame) -> DataFrame:
    """Deduplicate corrections into a change set, keeping the highest-precedence correction for each sale."""
    latest_first = [
        desc_nulls_last(name) for name in ("changed_at", "change_id", "file_name")
    ]
    return deduplicate_sales(corrections, prefer=latest_first)


def unify_with_corrections(silver: DataFrame, corrections: DataFrame) -> DataFrame:
    """Deduplicate `silver` by sale ID, with each sale's highest-precedence correction overriding its other rows."""
    candidates = silver.withColumn("_removed", lit(False)).unionByName(
        corrections, allowMissingColumns=True
    )
    return (
        select_winning_corrections(candidates)
        .filter("NOT _removed")
        .select(silver.columns)
    )


def compute_survivor_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows that survive deduplication, plus the existing rows they supersede, marked `_removed`.

    `existing` must have at most one row per sale ID. On a tie, the existing row is kept.
    """
    deduplicated = deduplicate_sales(incoming).selectExpr("*", "false AS _removed")
    candidates = existing.selectExpr("*", "true AS _removed").unionByName(deduplicated)
    row_num = row_number().over(
        Window.partitionBy("sale_id").orderBy(*survivor_order(), desc("_removed"))
    )
    return (
        candidates.withColumn("_place", row_num)
        .filter("_place = if(_removed, 2, 1)")
        .drop("_place")
    )


def compare_versions(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Diff two unified tables, labelling each sale as `inserted`, `deleted`, `replaced` or `kept`.

    Old and new values are returned in columns suffixed `_before` and `_after`. Ingestion time is not compared.
    """
    value_cols = [*SALE_COLUMNS[1:], "source"]

    def pack_values(sales: DataFrame, alias: str) -> DataFrame:
        return sales.withColumnRenamed("_source", "source").select(
            "sale_id", struct(*value_cols).alias(alias)
        )

    outcome_expr = """
        CASE
            WHEN before IS NULL THEN 'inserted'
            WHEN after IS NULL THEN 'deleted'
            ELSE if(before <=> after, 'kept', 'replaced')
        END AS outcome
    """
    value_exprs = (
        f"{side}.{column} AS {column}_{side}"
        for side in ("before", "after")
        for column in value_cols
    )
    return (
        pack_values(older, "before")
        .join(pack_values(newer, "after"), "sale_id", "full")
        .selectExpr("sale_id", outcome_expr, *value_exprs)
    )


def classify_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Label each change's effect on `sales`: `inserted`, `replaced`, `deleted`, or `ignored` for a no-op delete."""
    existing_ids = sales.selectExpr("sale_id", "true AS _known")
    outcome_expr = """
        CASE WHEN _known THEN if(_removed, 'deleted', 'replaced') ELSE if(_removed, 'ignored', 'inserted') END
    """
    return changes.join(existing_ids, "sale_id", "left").selectExpr(
        "sale_id", f"{outcome_expr} AS outcome"
    )


def corrections_from_drops(records: DataFrame) -> DataFrame:
    """Convert the valid sales in branch files to corrections."""
    return clean_cells(cells_to_bronze(records), keep=["file_name"]).selectExpr(
        *SILVER_COLUMNS,
        "false AS _removed",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "file_name",
    )


def filter_valid_amendments(amendments: DataFrame) -> DataFrame:
    """Return cleaned upserts that are valid sales, and deletes that have a sale ID. Duplicates are not removed."""
    with_lineage = add_lineage_columns(amendments, AMENDMENT_SOURCE)
    upserts = clean_cells(
        with_lineage.filter("change_type = 'UPSERT'"), keep=_CHANGE_COLUMNS
    )
    deletes = with_lineage.filter("change_type = 'DELETE' AND sale_id <> ''")
    return upserts.unionByName(
        deletes.selectExpr("trim(sale_id) AS sale_id", *_CHANGE_COLUMNS), True
    )


def corrections_from_amendments(amendments: DataFrame) -> DataFrame:
    """Convert the valid amendments to corrections."""
    return filter_valid_amendments(amendments).selectExpr(
        *SILVER_COLUMNS,
        "change_type = 'DELETE' AS _removed",
        "changed_at",
        "change_id",
        "string(NULL) AS file_name",
    )


def filter_missing_category(sales: DataFrame) -> DataFrame:
    """Return the sales that have a product but no category."""
    return sales.filter("product <> '' AND (category IS NULL OR category = '')")


def build_category_imputations(
    sales: DataFrame, uncategorised: DataFrame | None = None
) -> DataFrame:
    """Return a change set that imputes each missing category with the product's most frequent category.

    Pass a materialized `filter_missing_category(sales)` as `uncategorised` to avoid recomputing it.
    """
    category_modes = (
        sales.filter("product <> '' AND category <> ''")
        .groupBy("product", "category")
        .count()
        .groupBy("product")
        .agg(expr("min(struct(-count, category)).category AS category"))
    )
    uncategorised = (
        filter_missing_category(sales) if uncategorised is None else uncategorised
    )
    return join_lookup(
        uncategorised.drop("category"), category_modes, ["product"]
    ).selectExpr(*SILVER_COLUMNS, "false AS _removed")


def build_sale_history(sales: DataFrame, amendments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid from its amendment until the next upsert or delete."""
    changes = filter_valid_amendments(amendments).distinct()
    first_change = changes.groupBy("sale_id").agg(F.min("changed_at").alias("valid_to"))
    original = sales.join(first_change, "sale_id", "left")

    # A bulk correction can give one ID any number of changes at one timestamp, so the first level also buckets by change_id.
    buckets = [
        expr("struct(changed_at, shiftright(change_id, 16))"),
        time_bucket("changed_at", SECONDS_PER_HOUR),
    ]
    latest_first = [desc("changed_at"), desc("change_id")]
    amended = (
        with_previous_row(changes, ["sale_id"], latest_first, ["changed_at"], buckets)
        .filter("change_type = 'UPSERT'")
        .selectExpr(
            *SILVER_COLUMNS,
            "change_id",
            "changed_at AS valid_from",
            "previous.changed_at AS valid_to",
        )
    )
    return amended.unionByName(original, allowMissingColumns=True).withColumn(
        "is_current", isnull("valid_to")
    )
