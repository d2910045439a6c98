"""Ranking and window operations that never send a whole table, or all rows of a hot key, to a single task."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.storage.scratch import checkpoint_partitions

SortOrder = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_column: str
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_column`.

    For `n` up to 1,000, Spark also applies the limit before the shuffle, so hot keys add no extra cost.
    """
    ranked_df = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(f"{rank_column} <= {n}")


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")


def with_row_number(df: DataFrame, order: SortOrder, rank_column: str) -> DataFrame:
    """Sort by `order`, which must have no ties, and prepend a 1-based global row number as `rank_column`."""
    partitioned_df = _range_partition(df, order)
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return partitioned_df.select(
        expr(f"{offset_expr} + _position AS {rank_column}"), *df.columns
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: SortOrder, amounts: Sequence[str]
) -> DataFrame:
    """Add `running_<amount>` (including the current row) and `total_<amount>` per key, or globally if `keys` is empty.

    `order` must have no ties within a key. Sums are computed within evenly sized range partitions, then combined
    with each key's subtotals from the other partitions.
    """
    partitioned_df = _range_partition(
        df.withColumn("_key", struct(lit(0), *keys)), [*keys, *order]
    )
    range_window = "PARTITION BY _key ORDER BY _range ROWS BETWEEN"
    cross_partition_sums = (
        partitioned_df.groupBy("_range", "_key")
        .agg(*(expr(f"sum({amount}) AS {amount}") for amount in amounts))
        .selectExpr(
            "_range",
            "_key",
            "count(*) OVER (PARTITION BY _key) AS _ranges",
            *(
                f"sum({a}) OVER ({range_window} UNBOUNDED PRECEDING AND 1 PRECEDING) AS _before_{a}"
                for a in amounts
            ),
            *(f"sum({a}) OVER (PARTITION BY _key) AS _total_{a}" for a in amounts),
        )
        .filter("_ranges > 1")
    )
    # Only a partition's first and last key can span partitions, so this broadcasts at most two rows per partition.
    joined_df = partitioned_df.join(
        broadcast(cross_partition_sums), ["_range", "_key"], "left"
    )
    local_window = "PARTITION BY _range, _key"
    running_window = f"{local_window} ORDER BY _position ROWS UNBOUNDED PRECEDING"
    return joined_df.selectExpr(
        *df.columns,
        *(
            f"coalesce(_before_{a}, 0) + sum({a}) OVER ({running_window}) AS running_{a}"
            for a in amounts
        ),
        *(
            f"coalesce(_total_{a}, sum({a}) OVER ({local_window})) AS total_{a}"
            for a in amounts
        ),
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value_columns: Sequence[str],
    block_keys: Sequence[Column],
) -> DataFrame:
    """Add a `previous` struct with the `value_columns` of the key's preceding row, or null on the key's first row.

    Each of `block_keys`, listed from fine to coarse, must split the sort order into contiguous blocks. The lag is
    computed within each block, and only its first and last rows go on to the next level, so a hot key is reduced to
    two rows per coarse block.
    """
    resolved_dfs = []
    df = df.withColumn("previous", when(lit(False), struct(*value_columns)))

    def resolve_previous(window: WindowSpec) -> Column:
        # A struct inside `lag` would be built before the shuffle, so every value would be shuffled twice.
        lagged = struct(
            *(lag(column).over(window).alias(column) for column in value_columns)
        )
        return coalesce("previous", when(lag(lit(True), 1, False).over(window), lagged))

    for block_key in block_keys:
        block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
        is_interior = lag(lit(True), 1, False).over(block_window) & lead(
            lit(True), 1, False
        ).over(block_window)
        lagged_df = df.withColumn("_block", block_key).withColumns(
            {"previous": resolve_previous(block_window), "_inside": is_interior}
        )
        resolved_dfs.append(lagged_df.filter("_inside").drop("_block", "_inside"))
        df = lagged_df.filter("NOT _inside").drop("_block", "_inside")
    boundary_df = df.withColumn(
        "previous", resolve_previous(Window.partitionBy(*keys).orderBy(*order))
    )
    return reduce(DataFrame.unionByName, resolved_dfs, boundary_df)


def _range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort into evenly sized range partitions, adding each row's partition id (`_range`) and index (`_position`).

    The partition bounds come from sampling, so the result is checkpointed before anything depends on them.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The lower 33 bits of `monotonically_increasing_id` hold the row index within the partition.
    position_expr = f"monotonically_increasing_id() % {2**33}"
    return checkpoint_partitions(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _range", f"{position_expr} AS _position"
        )
    )
