"""Sharding by proportional stratified interleaving, so every shard and every range within one keeps the data mix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from tillhouse.errors import InputError
from tillhouse.llm.numbering import (
    content_hash,
    document_seeded_fraction,
    seeded_fraction,
    with_positions,
)
from tillhouse.llm.steps import settle, flatten_struct


def assign_shards(
    docs: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a `shard` and a consecutive `slot` within it, replacing existing columns of those names.

    Rows are pseudo-randomly ordered by seed and doc_id within their stratum. Row r of n then gets the sort key
    (r + phase) / n, where the stratum's seeded phase keeps small strata from clustering in the middle. The resulting
    order is split into shards whose row counts differ by at most one. Null is treated as a separate stratum. Rows with
    a duplicate or null doc_id each get a slot, with ties broken by content hash. With fewer rows than shards, some
    shards are empty.
    """
    if num_shards < 1:
        raise InputError("there must be at least one shard")
    randomized = docs.select(
        struct("*").alias("document"),
        col(stratum_col).alias("stratum"),
        document_seeded_fraction(seed),
        content_hash(),
    )
    ranked = with_positions(
        randomized, col("stratum"), "draw", ["document.doc_id", "content"]
    )
    fraction = (col("position") + seeded_fraction(seed, "stratum")) / col("group_rows")
    with_fraction = settle(
        ranked.select("document", "stratum", fraction.alias("fraction"))
    )

    interleaved = with_positions(with_fraction, lit(0), "fraction", ["stratum"])
    sharded = interleaved.withColumn(
        "shard", expr(f"position * {num_shards} DIV group_rows")
    )
    first_position = expr(f"(shard * group_rows + {num_shards - 1}) DIV {num_shards}")
    return flatten_struct(
        sharded,
        "document",
        {"shard": col("shard").cast("int"), "slot": col("position") - first_position},
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order.

    Multiple tasks write each shard, so the number of shards does not limit parallelism.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
