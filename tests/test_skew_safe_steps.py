"""Check the shared join and ordering operators against reference results, on data where one key has a third of the rows."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from tests.support import (
    make_arrow_table,
    collect_multiset,
    make_df,
    physical_plan,
    collect_tuples,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup, salted_join
from tillhouse.operators.ordering import (
    with_row_number,
    with_running_totals,
    with_previous_row,
)
from tillhouse.settings import BROADCAST_LIMIT_KEY

SCHEMA = "key string, position int, amount int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    keys = ["hot"] * 50 + [None] * 25 + [f"k{n}" for n in range(75)]
    return [
        (rng.choice(keys), position, rng.randint(-5, 9))
        for position in rng.sample(range(9000), 3000)
    ]


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing, which would merge the tiny test partitions into one."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, rows, how):
    fact_df = make_df(spark, rows, SCHEMA)
    lookup_df = make_df(
        spark,
        [("hot", 1), ("k1", 2), ("absent", 3), (None, 4)],
        "key string, value int",
    )
    assert collect_multiset(
        salted_join(fact_df, lookup_df, ["key"], how)
    ) == collect_multiset(fact_df.join(lookup_df, "key", how))


def test_lookup_over_broadcast_limit_is_shuffled_without_skew(
    spark, rows, configure, many_partitions
):
    lookup_df = make_df(spark, [("hot", "x" * 2000)], "key string, value string")
    assert "BroadcastHashJoin" in physical_plan(
        join_lookup(make_df(spark, rows, SCHEMA), lookup_df, ["key"])
    )

    configure(BROADCAST_LIMIT_KEY, "1000")
    joined_df = join_lookup(make_df(spark, rows, SCHEMA), lookup_df, ["key"])
    assert "Broadcast" not in physical_plan(joined_df)
    rows_per_partition = collect_multiset(joined_df, spark_partition_id())
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_rows_are_numbered_across_partitions(spark, rows, many_partitions):
    numbered_df = with_row_number(
        make_df(spark, rows, SCHEMA), [desc("position")], "place"
    )
    expected = sorted(rows, key=lambda row: -row[1])
    assert collect_tuples(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(expected, 1)
    ]
    assert len(collect_multiset(numbered_df, spark_partition_id())) == 8


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_accumulate_across_range_partitions(
    spark, rows, keys, many_partitions
):
    totals, running_totals = Counter(), {}
    for key, position, amount in sorted(rows, key=lambda row: row[1]):
        totals[key if keys else ""] += amount
        running_totals[position] = totals[key if keys else ""]
    expected = Counter(
        (*row, running_totals[row[1]], totals[row[0] if keys else ""]) for row in rows
    )
    assert (
        collect_multiset(
            with_running_totals(
                make_df(spark, rows, SCHEMA), keys, ["position"], ["amount"]
            )
        )
        == expected
    )


@pytest.mark.parametrize("block_sizes", [[], [1], [40], [20, 400]])
def test_with_previous_row_matches_lag_per_key(spark, rows, block_sizes):
    last_position, expected = {}, {}
    for key, position, _ in sorted(rows, key=lambda row: row[1]):
        expected[position], last_position[key] = last_position.get(key), position
    block_exprs = [expr(f"position div {size}") for size in block_sizes]
    lagged_df = with_previous_row(
        make_df(spark, rows, SCHEMA), ["key"], ["position"], ["position"], block_exprs
    )
    assert collect_multiset(
        lagged_df, "position", col("previous.position").alias("before")
    ) == Counter(expected.items())


def test_numbered_rows_are_materialized_to_shared_storage(spark, rows, tmp_path):
    source_path = tmp_path / "rows.parquet"
    pq.write_table(make_arrow_table(rows, SCHEMA), source_path)
    numbered_df = with_row_number(
        spark.read.parquet(str(source_path)), ["position"], "place"
    )
    pq.write_table(make_arrow_table([], SCHEMA), source_path)
    assert (
        spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
        and "Exchange" not in physical_plan(numbered_df)
    )
    assert [row[0] for row in collect_tuples(numbered_df)] == list(
        range(1, len(rows) + 1)
    )


def test_connected_components_handles_chain_star_and_isolated_edges(spark):
    chain = [f"chain{n:03}" for n in range(60)]
    star = [f"star{n}" for n in range(40)]
    edges = [
        *pairwise(chain),
        *((leaf, "hub") for leaf in star),
        ("x", "y"),
        ("y", "x"),
        ("self", "self"),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(make_df(spark, edges, "a string, b string"))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {"self"},
        {"x", "y"},
        {"hub", *star},
        set(chain),
    ]
