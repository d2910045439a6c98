import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import assert_extra_columns_preserved, documents
from tests.support import collect_multiset, collect_tuples
from tillhouse.llm import sharding
from tillhouse.llm.numbering import document_seeded_fraction

DOC_SOURCE_SCHEMA = "doc_id bigint, source string"
ROWS_PER_SOURCE = {"hot": 700, "warm": 200, None: 90, "rare": 9, "single": 1}
ROWS = list(
    enumerate(source for source, count in ROWS_PER_SOURCE.items() for _ in range(count))
)


def assert_balanced_and_contiguous(assignments, num_shards):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert (
        max(shard_sizes[shard] for shard in range(num_shards))
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )


def test_source_proportions_hold_in_every_shard_and_window(spark):
    result = sharding.assign_shards(
        documents(spark, ROWS, DOC_SOURCE_SCHEMA), 7
    ).toArrow()
    assert_extra_columns_preserved(result)
    assert_balanced_and_contiguous(collect_tuples(result.select(["shard", "slot"])), 7)
    ordered_sources = [
        source
        for *_, source in sorted(
            collect_tuples(result.select(["shard", "slot", "source"]))
        )
    ]
    for window_size in (20, 143):
        for start in range(0, len(ROWS) - window_size, 11):
            window_counts = Counter(ordered_sources[start : start + window_size])
            assert all(
                abs(window_counts[source] - window_size * count / len(ROWS)) <= 2.5
                for source, count in ROWS_PER_SOURCE.items()
            )


def test_assignment_depends_on_seed_but_not_row_order_or_partitioning(spark, configure):
    def collect_assignments(rows, seed=0):
        return collect_multiset(
            sharding.assign_shards(
                documents(spark, rows, DOC_SOURCE_SCHEMA), 4, seed=seed
            ),
            "doc_id",
            "shard",
            "slot",
        )

    baseline = collect_assignments(ROWS)
    configure("spark.sql.shuffle.partitions", "3")
    assert (
        baseline == collect_assignments(ROWS[::-1]) != collect_assignments(ROWS, seed=1)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a")], [(1, "a")] * 5 + [(None, None)] * 4 + [(1, "b")]]
)
def test_every_row_gets_a_slot_with_small_duplicate_or_null_input(spark, rows):
    result = sharding.assign_shards(
        documents(spark, rows, DOC_SOURCE_SCHEMA).selectExpr("*", "'old' AS shard"), 8
    ).toArrow()
    assert collect_multiset(result.select(["doc_id", "source"])) == Counter(rows)
    assert_balanced_and_contiguous(collect_tuples(result.select(["shard", "slot"])), 8)


def test_slots_are_order_independent_for_null_or_duplicate_doc_ids(spark):
    rows = [(doc_id, "hot", f"text {i}") for doc_id in (None, 7) for i in range(40)]

    def collect_assignments(input_rows):
        docs = documents(
            spark, input_rows, f"{DOC_SOURCE_SCHEMA}, text string"
        ).selectExpr("*", "map('a', 1) AS tags")
        return collect_multiset(
            sharding.assign_shards(docs, 4), "doc_id", "text", "shard", "slot"
        )

    assert collect_assignments(rows) == collect_assignments(rows[::-1])


def test_rows_with_null_ids_are_evenly_distributed(spark):
    docs = spark.range(1000).selectExpr("bigint(NULL) AS doc_id", "string(id) AS text")
    bucket_counts = Counter(
        int(10 * fraction)
        for (fraction,) in collect_tuples(docs.select(document_seeded_fraction(0)))
    )
    assert len(bucket_counts) == 10 and max(bucket_counts.values()) < 150


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(documents(spark, ROWS, DOC_SOURCE_SCHEMA), 2),
        str(tmp_path / "shards"),
    )
    for shard in (0, 1):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(500))
