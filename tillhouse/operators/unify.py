"""Union and deduplication of the silver feeds into one row per sale id."""

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillhouse.errors import InputError
from tillhouse.operators.ordering import first_per_key
from tillhouse.schemas import BATCH_SOURCE, SALE_DETAILS

# Batch records take precedence over stream records. Ties are broken by the smallest value, with nulls last.
_SURVIVOR_ORDER = (f"_source <> '{BATCH_SOURCE}'", *SALE_DETAILS, "_ingestion_time")


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union all feeds by column name. Raises `InputError` if a column is missing from any feed."""
    column_sets = [set(feed.columns) for feed in feeds]
    if mismatched_columns := set.union(*column_sets) - set.intersection(*column_sets):
        raise InputError(f"not every feed has the columns {sorted(mismatched_columns)}")
    return reduce(DataFrame.unionByName, feeds)


@cache
def survivor_order() -> tuple[Column, ...]:
    """Return the sort order that puts the record to keep first among a sale's duplicates."""
    return tuple(expr(sort_key).asc_nulls_last() for sort_key in _SURVIVOR_ORDER)


def survivor_rank() -> Column:
    """Return `survivor_order` as a single comparable struct, for aggregates such as `min_by`."""
    return expr(
        f"struct({', '.join(f'isnull({sort_key}), {sort_key}' for sort_key in _SURVIVOR_ORDER)})"
    )


def deduplicate_sales(sales: DataFrame, prefer: Sequence[Column] = ()) -> DataFrame:
    """Deterministically keep one whole row per sale id. `prefer` takes precedence over the default sort order."""
    return first_per_key(sales, ["sale_id"], [*prefer, *survivor_order()])


def unify_sales(*feeds: DataFrame) -> DataFrame:
    return deduplicate_sales(union_feeds(*feeds))


def deduplicate_sales_unordered(*feeds: DataFrame) -> DataFrame:
    """Keep one arbitrary whole row per sale id. Avoids comparing rows, but is non-deterministic."""
    return union_feeds(*feeds).dropDuplicates(["sale_id"])
