"""Joins between a large, possibly skewed DataFrame and a lookup table of unknown size."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import NumericType

from tillhouse.settings import get_broadcast_limit, get_shuffle_partitions
from tillhouse.storage.scratch import materialize

_HOT_KEY_FRACTION = 0.001
_MAX_ID_RANGES = 100


class LookupTable:
    """A materialized table with one row per key, whose estimated size determines a safe join strategy."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        observation = Observation()
        size_metrics = expr("count(*) AS row_count"), expr(
            f"coalesce(sum({_row_size_expr(table)}), 0) AS bytes"
        )
        self.keys = list(keys)
        self.table = materialize(table.observe(observation, *size_metrics))
        self.row_count = observation.get["row_count"]
        self.fits_broadcast = observation.get["bytes"] <= get_broadcast_limit(
            table.sparkSession
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table; `how` is inner, left, left_semi or left_anti.

        Broadcasts the table if it fits the broadcast limit, so `df` is not shuffled. Otherwise uses a salted join.
        """
        if self.fits_broadcast:
            return df.join(broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a single-use lookup table with one row per key."""
    return LookupTable(lookup, keys).join(df, how)


def filter_by_ids(stored_df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `stored_df`, a table bucketed and sorted by the string `key`, whose key is in `ids_df`.

    Ids are assigned sequentially, so a batch's ids fall in a few narrow ranges. Pushing those down as predicates lets
    Parquet skip the rest of the table. Widely scattered ids fall back to a full scan with the same result.
    """
    ids = ids_df.select(key).filter(isnotnull(key))
    ids_by_prefix = ids.groupBy(length(key), expr(f"left({key}, length({key}) - 6)"))
    ranges = ids_by_prefix.agg(F.min(key), F.max(key)).take(_MAX_ID_RANGES + 1)
    if len(ranges) <= _MAX_ID_RANGES:
        stored_df = stored_df.filter(
            reduce(
                or_,
                (col(key).between(low, high) for *_, low, high in ranges),
                lit(False),
            )
        )
    # A shuffle hash join avoids sorting each bucket's stored rows, which outnumber the ids and are far wider.
    return stored_df.join(ids.distinct().hint("shuffle_hash"), key, "left_semi")


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts each hot key of `df` across all partitions and replicates its lookup row.

    One extra pass finds the keys that account for over 0.1% of the rows; by construction it returns at most 1,000.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_hashes = (
        df.selectExpr(f"{key_hash} AS key_hash")
        .freqItems(["key_hash"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = expr(
        f"{key_hash} IN ({', '.join(f'{hot_hash}L' for hot_hash in hot_hashes)})"
        if hot_hashes
        else "false"
    )

    # Hashing in the partition id spreads exact duplicates too and, unlike a random salt, is stable across task retries.
    hashable_columns = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    row_salt = pmod(F.hash(*hashable_columns, spark_partition_id()), num_salts)
    salted_df = df.withColumn("_salt", when(is_hot, row_salt).otherwise(0))
    replicated_df = lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _row_size_expr(table: DataFrame) -> str:
    """Return SQL estimating a row's bytes in a hash table: fixed overhead plus the length of non-numeric columns."""
    non_numeric_columns = (
        column.name
        for column in table.schema
        if not isinstance(column.dataType, NumericType)
    )
    length_exprs = (
        f"coalesce(octet_length(string({name})), 0)" for name in non_numeric_columns
    )
    return " + ".join([str(32 + 16 * len(table.columns)), *length_exprs])
