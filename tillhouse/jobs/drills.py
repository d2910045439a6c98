"""Simulations of operational scenarios: reruns, restarts, data loss and concurrent reads."""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise
from threading import Event

from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.jobs.replay import APRIL, JUNE, MARCH, Replay
from tillhouse.operators.delivery import compute_offset_coverage
from tillhouse.operators.gold import sort_by_revenue_desc
from tillhouse.plans.corrections import impute_categories
from tillhouse.plans.inventory import (
    compute_dataframe_totals,
    compute_table_totals,
    get_write_modes,
)
from tillhouse.plans.marts import read_marts, revise_marts
from tillhouse.plans.refresh import (
    refresh_all,
    refresh_first_stage,
    refresh_second_stage,
)
from tillhouse.schemas import (
    BRONZE_STREAM,
    KAFKA_METADATA_COLUMNS,
    GOLD_CHANNEL,
    GOLD_DAILY,
    MARTS,
)
from tillhouse.session import run_concurrently
from tillhouse.storage.folders import extract_folder_ids
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.ingest import message_ingestion


def refresh_rerun(
    spark: SparkSession, data_dir: str, first_run_at: datetime = APRIL
) -> DataFrame:
    """Refresh three times (initial messages, remaining messages, no new data) and return each run's daily mart."""
    replay = Replay(spark, data_dir, keep_history=True)
    feeds = replay.feeds(end=first_run_at)
    mart_snapshots = []
    for run_no in (1, 2, 3):
        if run_no == 2:
            replay.deliver(start=first_run_at)
        refresh_all(replay.warehouse, feeds)
        mart_snapshots.append(
            replay.table(GOLD_DAILY).selectExpr(f"{run_no} AS run_no", "*")
        )
    return reduce(DataFrame.union, mart_snapshots)


def incremental_refresh(
    spark: SparkSession, data_dir: str, first_run_at: datetime = JUNE
) -> DataFrame:
    """Refresh twice, parsing only new messages on the second run. The table totals match a single full refresh."""
    replay = Replay(spark, data_dir)
    refresh_all(replay.warehouse, replay.feeds(end=first_run_at), incremental=True)
    refresh_all(replay.warehouse, replay.feeds(start=first_run_at), incremental=True)
    return compute_table_totals(replay.warehouse).drop("present")


def full_refresh(
    spark: SparkSession, data_dir: str, retained_from: datetime = MARCH
) -> DataFrame:
    """Refresh, expire old messages, then rebuild from scratch. Return the channel mart for the retained data."""
    replay = Replay(spark, data_dir)
    old_messages = replay.deliver(end=retained_from)
    feeds = replay.feeds(start=retained_from)
    refresh_all(replay.warehouse, feeds)
    replay.topic.expire(spark, old_messages)
    refresh_all(replay.warehouse, feeds, clean=True)
    return sort_by_revenue_desc(replay.table(GOLD_CHANNEL))


def refresh_after_failure(
    spark: SparkSession, data_dir: str, first_run_at: datetime = APRIL
) -> DataFrame:
    """Interrupt a second refresh between stages, then rerun it. Return the table totals before and after recovery."""
    replay = Replay(spark, data_dir, keep_history=True)
    warehouse = replay.warehouse

    def compute_phase_totals(phase: str) -> DataFrame:
        return compute_table_totals(warehouse).selectExpr(
            f"'{phase}' AS phase", "table_name", "row_count", "revenue"
        )

    refresh_all(warehouse, replay.feeds(end=first_run_at), incremental=True)
    feeds = replay.feeds(start=first_run_at)
    refresh_first_stage(warehouse, feeds, incremental=True)
    stopped_totals_df = compute_phase_totals("stopped")
    refresh_all(warehouse, feeds, incremental=True)
    return stopped_totals_df.union(compute_phase_totals("recovered"))


def stream_resume(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = (MARCH, MARCH, JUNE)
) -> DataFrame:
    """Ingest at each of `times` and once more at the end. Return each stored message with the run that ingested it."""
    replay = Replay(spark, data_dir)
    warehouse = replay.warehouse
    last_load_ids = []
    for start, end in pairwise([None, *times, None]):
        if start is None or start != end:
            replay.deliver(start, end)
        message_ingestion(warehouse, replay.topic).drain()
        last_load_ids.append(warehouse.folder(BRONZE_STREAM).last_load())
    run_no_expr = " + ".join(
        ["1", *(f"int(load_id > {last_load_id})" for last_load_id in last_load_ids)]
    )
    messages_df = (
        warehouse.read(BRONZE_STREAM)
        .withColumns(extract_folder_ids())
        .withColumnsRenamed(KAFKA_METADATA_COLUMNS)
    )
    return messages_df.selectExpr(
        *KAFKA_METADATA_COLUMNS.values(), f"{run_no_expr} AS run_no"
    )


def stream_lost_input(
    spark: SparkSession, data_dir: str, start: datetime = MARCH, end: datetime = APRIL
) -> DataFrame:
    """Expire a range of messages while ingestion is stopped, then resume and count the offsets missing from bronze."""
    replay = Replay(spark, data_dir)
    replay.deliver(end=start)
    ingestion = message_ingestion(replay.warehouse, replay.topic)
    ingestion.drain()
    replay.topic.expire(spark, replay.deliver(start, end))
    replay.deliver(start=end)
    ingestion.drain()
    return compute_offset_coverage(replay.table(BRONZE_STREAM))


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the first stage, then report which of the seven tables exist and their row counts."""
    replay = Replay(spark, data_dir)
    refresh_first_stage(replay.warehouse, replay.feeds())
    return compute_table_totals(replay.warehouse).select(
        "table_name", "present", "row_count"
    )


def table_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh twice and read each table's write modes back from the catalog."""
    replay = Replay(spark, data_dir)
    feeds = replay.feeds()
    refresh_all(replay.warehouse, feeds)
    refresh_all(replay.warehouse, feeds)
    return get_write_modes(replay.warehouse)


def reads_during_refresh(
    spark: SparkSession, data_dir: str, first_run_at: datetime = APRIL
) -> DataFrame:
    """Check snapshot isolation by polling both marts from a second session during a refresh and then a merge.

    Return the mart totals for each distinct snapshot observed, with the concurrent operation in `during`. `version`
    is `before` or `after` if both marts match the state committed before or after that operation, and `torn`
    otherwise. Rows where `during` is `both` come from a long-running reader that opens the marts before the refresh
    and finishes after the merge.
    """
    replay = Replay(spark, data_dir)
    warehouse = replay.warehouse
    refresh_all(warehouse, replay.feeds(end=first_run_at))
    refresh_first_stage(warehouse, replay.feeds(start=first_run_at))
    reader_warehouse = Warehouse(
        spark.newSession(), warehouse.root, warehouse.namespace.name
    )
    long_read_df = compute_dataframe_totals(
        reader_warehouse.spark, read_marts(reader_warehouse)
    )
    committed_totals = [_collect_totals(compute_table_totals(warehouse, MARTS))]

    def run_merge() -> None:
        impute_categories(warehouse)
        revise_marts(warehouse)

    def classify_reads(operation: str, write_fn: Callable[[], None]) -> Iterator[tuple]:
        snapshots = _poll_totals_during(reader_warehouse, write_fn)
        committed_totals.append(_collect_totals(compute_table_totals(warehouse, MARTS)))
        versions = {committed_totals[-1]: "after", committed_totals[-2]: "before"}
        return (
            (operation, *row, versions.get(snapshot, "torn"))
            for snapshot in snapshots
            for row in snapshot
        )

    rows = [
        *classify_reads("refresh", lambda: refresh_second_stage(warehouse)),
        *classify_reads("merge", run_merge),
    ]
    long_read_totals = _collect_totals(long_read_df)
    rows += [
        ("both", *row, "before" if long_read_totals == committed_totals[0] else "torn")
        for row in long_read_totals
    ]
    schema = "during string, table_name string, row_count bigint, revenue double, version string"
    return spark.createDataFrame(rows, schema)


def _poll_totals_during(
    reader_warehouse: Warehouse, write_fn: Callable[[], None]
) -> set[frozenset[Row]]:
    """Poll both marts before, during and after `write_fn`, and return the distinct totals observed."""
    write_done, snapshots = Event(), set()

    def record_snapshot() -> None:
        snapshots.add(
            _collect_totals(
                compute_dataframe_totals(
                    reader_warehouse.spark, read_marts(reader_warehouse)
                )
            )
        )

    def run_write() -> None:
        try:
            write_fn()
        finally:
            write_done.set()

    def poll_until_done() -> None:
        while not write_done.is_set():
            record_snapshot()

    record_snapshot()
    run_concurrently(reader_warehouse.spark, run_write, poll_until_done)
    record_snapshot()
    return snapshots


def _collect_totals(totals_df: DataFrame) -> frozenset[Row]:
    return frozenset(totals_df.select("table_name", "row_count", "revenue").collect())
