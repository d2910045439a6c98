"""Deterministic, gapless row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillhouse.settings import get_shuffle_partitions

_RANGES_PER_PARTITION = 8


def seeded_fraction(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on `seed` and the values of `columns`."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def content_hash() -> Column:
    """Hash all columns of a row, to distinguish rows with a duplicate or null doc_id."""
    return xxhash64(struct("*").cast("string")).alias("content")


def document_seeded_fraction(seed: int, *columns: str) -> Column:
    """Return a seeded fraction keyed on doc_id and `columns`. Rows with a null id use their content hash to avoid skew."""
    return seeded_fraction(
        seed, "doc_id", *columns, when(isnull("doc_id"), content_hash())
    ).alias("draw")


def with_positions(
    df: DataFrame,
    group_key: Column,
    fraction_col: str,
    tiebreakers: Sequence[Column | str],
) -> DataFrame:
    """Add each row's zero-based `position` in its group, ordered by `fraction_col` then `tiebreakers`, and `group_rows`.

    `fraction_col` must be uniformly distributed over [0, 1]. It splits each group into ranges that are numbered
    independently and offset by the count of preceding rows, so a large group is spread across all partitions.
    Null keys form their own group. `df` is scanned twice.
    """
    range_count = _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    keyed = df.withColumn("_group", struct(group_key.alias("key")))
    with_ranges = keyed.withColumn("_range", floor(col(fraction_col) * range_count))
    range_offsets = (
        with_ranges.groupBy("_group", "_range")
        .count()
        .selectExpr(
            "_group",
            "_range",
            "sum(count) OVER (PARTITION BY _group ORDER BY _range) - count AS _before",
            "sum(count) OVER (PARTITION BY _group) AS group_rows",
        )
    )
    local_row_number = row_number().over(
        Window.partitionBy("_group", "_range").orderBy(fraction_col, *tiebreakers)
    )
    numbered = with_ranges.join(range_offsets, ["_group", "_range"]).withColumn(
        "position", col("_before") + local_row_number - 1
    )
    return numbered.drop("_group", "_range", "_before")
