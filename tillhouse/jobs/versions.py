"""Table history jobs: replay the recorded refreshes as individual commits, then query the resulting versions."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from tillhouse.functions import money
from tillhouse.functions.times import lower_bound_index
from tillhouse.jobs.replay import APRIL, JUNE, MAY, Replay
from tillhouse.operators.changes import (
    compare_versions,
    corrections_from_amendments,
    unify_with_corrections,
)
from tillhouse.operators.silver import clean_messages
from tillhouse.plans import corrections
from tillhouse.plans.inventory import audit_history
from tillhouse.plans.marts import revise_marts
from tillhouse.plans.refresh import Feeds, refresh_all, write_unified
from tillhouse.plans.upserts import reunify_affected_sales
from tillhouse.schemas import (
    BRONZE_STREAM,
    GOLD_CHANNEL,
    LAYER_TABLES,
    SILVER_COLUMNS,
    SILVER_STREAM,
    SILVER_UNIFIED,
)
from tillhouse.storage.history import TableHistory
from tillhouse.storage.scratch import materialize

_ARRIVAL_TIME_COLUMN = "_kafka_timestamp"


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the commits of the bronze stream table, each with its parent snapshot and added row count."""
    replay = Replay(spark, data_dir, keep_history=True)
    messages = replay.messages()
    return (
        _append_snapshots(replay, BRONZE_STREAM, messages, messages.columns)
        .commits()
        .drop("operation")
    )


def version_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored version of the silver stream table."""
    replay = Replay(spark, data_dir, keep_history=True)
    return _append_snapshots(
        replay, SILVER_STREAM, _get_sales_with_arrival_time(replay), SILVER_COLUMNS
    ).row_counts()


def read_version(
    spark: SparkSession, data_dir: str, as_of: datetime = MAY
) -> DataFrame:
    """Time travel to the silver stream table at `as_of`, after later refreshes have overwritten it."""
    replay = Replay(spark, data_dir, keep_history=True)
    history = _replace_silver_at_each_snapshot(replay)
    snapshot_id = history.snapshot_at(as_of)
    snapshot_df = _make_version_reader(replay, SILVER_STREAM)(snapshot_id)
    return snapshot_df.select(
        _snapshot_id_column(snapshot_id, "snapshot_id"), "*"
    ).drop("_ingestion_time")


def version_expiry(
    spark: SparkSession, data_dir: str, limit: datetime = MAY
) -> DataFrame:
    """Expire the silver versions superseded as of `limit`, then report row count and revenue for those retained."""
    history = _replace_silver_at_each_snapshot(
        Replay(spark, data_dir, keep_history=True)
    )
    all_commits = history.commits().select("version_no", "snapshot_id", "committed_at")
    history.expire(limit)
    aggregations = count("*").alias("row_count"), money.total("line_total").alias(
        "revenue"
    )
    metrics = history.read_all().groupBy("snapshot_id").agg(*aggregations)
    retained = (
        history.commits()
        .select("snapshot_id")
        .join(metrics, "snapshot_id", "left")
        .fillna(0)
    )
    report = all_commits.join(retained, "snapshot_id", "left").withColumn(
        "expired", isnull("row_count")
    )
    return report.select(*all_commits.columns, "expired", "row_count", "revenue")


def version_changes(
    spark: SparkSession,
    data_dir: str,
    from_id: int | None = None,
    to_id: int | None = None,
) -> DataFrame:
    """List the sales inserted, replaced and deleted between two stored versions of the unified table.

    `from_id` defaults to the snapshot that was current at the start of April, and `to_id` to the latest snapshot.
    """
    replay = Replay(spark, data_dir, keep_history=True)
    snapshots = replay.recording.snapshots()
    silver = materialize(
        _get_sales_with_arrival_time(replay).unionByName(
            replay.booked(), allowMissingColumns=True
        )
    )
    amendments = materialize(corrections_from_amendments(replay.recording.amendments()))
    replay.warehouse.create(SILVER_UNIFIED, silver.drop(_ARRIVAL_TIME_COLUMN).schema)
    for snapshot in snapshots[:1]:
        new_sales = silver.filter(
            isnull(_ARRIVAL_TIME_COLUMN)
            | (col(_ARRIVAL_TIME_COLUMN) <= snapshot.committed_at)
        ).drop(_ARRIVAL_TIME_COLUMN)
        effective_amendments = amendments.filter(
            col("changed_at") <= snapshot.committed_at
        )
        write_unified(
            replay.warehouse,
            unify_with_corrections(new_sales, effective_amendments),
            snapshot,
        )
    for parent, snapshot in pairwise(snapshots):
        new_sales = silver.filter(
            (col(_ARRIVAL_TIME_COLUMN) > parent.committed_at)
            & (col(_ARRIVAL_TIME_COLUMN) <= snapshot.committed_at)
        )
        effective_amendments = amendments.filter(
            col("changed_at") <= snapshot.committed_at
        )
        is_new = col("changed_at") > parent.committed_at
        with replay.warehouse.one_snapshot([SILVER_UNIFIED], snapshot):
            reunify_affected_sales(
                replay.warehouse,
                new_sales.drop(_ARRIVAL_TIME_COLUMN),
                effective_amendments.filter(is_new),
                effective_amendments.filter(~is_new),
            )

    if from_id is None:
        from_id = TableHistory(replay.warehouse, SILVER_UNIFIED).snapshot_at(APRIL)
    if to_id is None and snapshots:
        to_id = snapshots[-1].snapshot_id
    diff = compare_versions(
        *map(_make_version_reader(replay, SILVER_UNIFIED), (from_id, to_id))
    )
    id_columns = _snapshot_id_column(from_id, "from_snapshot_id"), _snapshot_id_column(
        to_id, "to_snapshot_id"
    )
    return diff.filter("outcome <> 'kept'").select(*id_columns, "*")


def version_rollback(
    spark: SparkSession, data_dir: str, first_run_at: datetime = JUNE
) -> DataFrame:
    """Simulate an accidental amendment merge, roll it back, and refresh. Return the channel mart after each phase."""
    replay = Replay(spark, data_dir, keep_history=True)
    warehouse, phase_results = replay.warehouse, []

    def record_phase(phase: str) -> None:
        phase_results.append(
            warehouse.read(GOLD_CHANNEL).selectExpr(f"'{phase}' AS phase", "*")
        )

    refresh_all(warehouse, replay.feeds(end=first_run_at))
    corrections.merge_drops(warehouse, replay.with_drops())
    last_good_snapshot_id = (
        TableHistory(warehouse, SILVER_UNIFIED).commits().tail(1)[0].snapshot_id
    )
    corrections.merge_amendments(warehouse, replay.recording.amendments())
    revise_marts(warehouse)
    record_phase("mistaken")
    corrections.roll_back(warehouse, last_good_snapshot_id)
    record_phase("restored")
    refresh_all(warehouse, replay.feeds(start=first_run_at))
    record_phase("refreshed")
    return reduce(DataFrame.union, phase_results)


def sql_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh at each recorded commit, then audit every version of all seven tables using only SQL."""
    replay = Replay(spark, data_dir, keep_history=True)
    pending_messages = replay.recording.messages()
    for snapshot in replay.recording.snapshots():
        replay.topic.deliver(
            pending_messages.filter(col("timestamp") <= snapshot.committed_at)
        )
        pending_messages = replay.recording.messages().filter(
            col("timestamp") > snapshot.committed_at
        )
        with replay.warehouse.one_snapshot(LAYER_TABLES, snapshot):
            refresh_all(
                replay.warehouse, Feeds(replay.export, replay.topic), incremental=True
            )
    return audit_history(replay.warehouse)


def _get_sales_with_arrival_time(replay: Replay) -> DataFrame:
    return clean_messages(replay.messages(), keep=[_ARRIVAL_TIME_COLUMN])


def _append_snapshots(
    replay: Replay, table: str, df: DataFrame, columns: Sequence[str]
) -> TableHistory:
    """Append one version per recorded commit, containing the rows that arrived since the previous commit."""
    snapshots = replay.recording.snapshots()
    commit_no = lower_bound_index(
        [snapshot.committed_at for snapshot in snapshots], col(_ARRIVAL_TIME_COLUMN)
    )
    committed = df.select(*columns, commit_no.alias("commit_no")).filter(
        f"commit_no < {len(snapshots)}"
    )
    replay.warehouse.append_backlog(table, committed, "commit_no", snapshots)
    return TableHistory(replay.warehouse, table)


def _replace_silver_at_each_snapshot(replay: Replay) -> TableHistory:
    sales = materialize(_get_sales_with_arrival_time(replay))
    replay.warehouse.create(SILVER_STREAM, sales.drop(_ARRIVAL_TIME_COLUMN).schema)
    for snapshot in replay.recording.snapshots():
        snapshot_sales = sales.filter(
            col(_ARRIVAL_TIME_COLUMN) <= snapshot.committed_at
        ).drop(_ARRIVAL_TIME_COLUMN)
        replay.warehouse.replace(SILVER_STREAM, snapshot_sales, snapshot=snapshot)
    return TableHistory(replay.warehouse, SILVER_STREAM)


def _make_version_reader(
    replay: Replay, table: str
) -> Callable[[int | None], DataFrame]:
    """Return a function that reads `table` by snapshot id. None reads the empty table before the first commit."""
    history = TableHistory(replay.warehouse, table)
    empty_df = replay.warehouse.read(table).limit(0)
    return lambda snapshot_id: (
        empty_df if snapshot_id is None else history.read(snapshot_id)
    )


def _snapshot_id_column(snapshot_id: int | None, name: str) -> Column:
    return lit(snapshot_id).cast("bigint").alias(name)
