"""Command-line interface for managing a warehouse or running a job on a recorded dataset."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

import tillhouse.jobs
from tillhouse.analytics import baskets, customers, products, revenue
from tillhouse.errors import InputError, WarehouseError
from tillhouse.operators import delivery, explore, gold, profiling
from tillhouse.operators.changes import compare_versions
from tillhouse.operators.messages import encode_sales
from tillhouse.operators.silver import read_payloads
from tillhouse.plans import compaction, corrections, refresh
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.inventory import audit_history, compute_table_totals
from tillhouse.plans.marts import revise_marts
from tillhouse.plans.repairs import replay_quarantine
from tillhouse.schemas import (
    BRONZE_STREAM,
    GOLD_CHANNEL,
    GOLD_DAILY,
    LAYER_TABLES,
    QUARANTINE,
    SILVER_BATCH,
    SILVER_UNIFIED,
)
from tillhouse.session import build_session
from tillhouse.settings import get_field_names
from tillhouse.sources.csv_files import TILL_SCHEMA, CsvFiles
from tillhouse.sources.drops import DropFolder
from tillhouse.sources.file_streams import read_amendment_stream
from tillhouse.sources.topics import FolderTopic, KafkaTopic, Topic
from tillhouse.storage.history import VIEW_KINDS, TableHistory
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import (
    amendments,
    conflicts,
    dedup,
    ingest,
    sessions,
    unified,
    windows,
)
from tillhouse.streaming.job import StreamJob

Arguments = argparse.Namespace

_TOPIC_STREAMS = {
    "bronze": ingest.message_ingestion,
    "silver": ingest.silver_ingestion,
    "dedup": dedup.lasting_dedup,
    "bounded-dedup": dedup.bounded_dedup,
    "windows": windows.window_tracking,
    "sessions": sessions.session_tracking,
    "unified": unified.sale_merging,
}
# Maps each report name to its function and source table.
_REPORTS = {
    "channel-revenue": (gold.revenue_per_channel, GOLD_CHANNEL),
    "trend": (revenue.with_trends, GOLD_DAILY),
    "latest": (explore.most_recent, SILVER_UNIFIED),
    "by-id": (explore.listed_by_id, SILVER_UNIFIED),
    "cube": (revenue.subtotals, SILVER_UNIFIED),
    "cohorts": (customers.cohort_activity, SILVER_UNIFIED),
    "channel-moves": (customers.channel_moves, SILVER_UNIFIED),
    "best-sellers": (products.best_sellers, SILVER_UNIFIED),
    "abc": (products.abc_classes, SILVER_UNIFIED),
    "price-outliers": (products.unusual_prices, SILVER_UNIFIED),
    "pairs": (baskets.bought_together, SILVER_UNIFIED),
    "payloads": (read_payloads, BRONZE_STREAM),
    "payload-drift": (profiling.payload_members, BRONZE_STREAM),
    "offset-gaps": (delivery.missing_offset_ranges, BRONZE_STREAM),
    "lateness": (delivery.lateness_by_day, BRONZE_STREAM),
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0

    spark = build_session(
        arguments.master, dict(setting.split("=", 1) for setting in arguments.conf)
    )
    try:
        if arguments.command == "job":
            result = discover_jobs()[arguments.name](spark, arguments.data_dir)
        else:
            warehouse = Warehouse(
                spark, arguments.root, arguments.namespace, arguments.keep_history
            )
            result = arguments.run(warehouse, arguments)
    except WarehouseError as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1

    if isinstance(result, DataFrame) and arguments.output:
        result.write.parquet(arguments.output)
    elif isinstance(result, DataFrame):
        result.show(arguments.rows, truncate=False)
    elif result:
        print(result)
    return 0


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in `tillhouse.jobs` whose first parameters are `(spark, data_dir)`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(tillhouse.jobs.__path__, "tillhouse.jobs."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return jobs


def _cmd_refresh(warehouse: Warehouse, arguments: Arguments) -> DataFrame | str:
    """Refresh the bronze, silver and gold tables from the CSV export and the topic."""
    options = {"strict": arguments.strict, "incremental": arguments.incremental}
    if arguments.clean and arguments.stage:
        raise InputError("a clean start runs both stages")
    if arguments.dry_run:
        if arguments.stage == "second":
            refresh.check_second_stage(warehouse)
        else:
            refresh.check_first_stage(warehouse, _build_feeds(warehouse, arguments))
        return "The inputs are in order; nothing was written."
    if arguments.stage == "first":
        refresh.refresh_first_stage(
            warehouse, _build_feeds(warehouse, arguments), **options
        )
    elif arguments.stage == "second":
        refresh.refresh_second_stage(warehouse, incremental=arguments.incremental)
    else:
        refresh.refresh_all(
            warehouse,
            _build_feeds(warehouse, arguments),
            clean=arguments.clean,
            **options,
        )
    return compute_table_totals(warehouse).orderBy("table_name")


def _cmd_discard(warehouse: Warehouse, _: Arguments) -> None:
    """Drop the seven layer tables and the topic's checkpoint without rebuilding them."""
    refresh.drop_layers(warehouse)


def _cmd_tables(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """Report row counts and revenue for the seven layer tables and any other stored tables."""
    return compute_table_totals(
        warehouse, sorted({*LAYER_TABLES, *warehouse.stored_names()})
    ).orderBy("table_name")


def _cmd_show(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Show a table's current version or an earlier snapshot."""
    if arguments.snapshot is None and arguments.as_of is None:
        return warehouse.read(arguments.table)
    history = TableHistory(warehouse, arguments.table)
    snapshot_id = (
        history.snapshot_at(arguments.as_of) if arguments.as_of else arguments.snapshot
    )
    if snapshot_id is None:
        raise InputError(
            f"{arguments.table} has no version as old as {arguments.as_of}"
        )
    return history.read(snapshot_id)


def _cmd_history(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """List a table's logged commits with the row count of each version."""
    history = TableHistory(warehouse, arguments.table)
    return (
        history.commits()
        .join(history.row_counts(), ["version_no", "snapshot_id"], "left")
        .orderBy("version_no")
    )


def _cmd_audit(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """Report row counts and revenue for every logged version of the seven layer tables."""
    return audit_history(warehouse).orderBy("table_name", "version_no")


def _cmd_diff(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """List the sales inserted, replaced and deleted between two snapshots of the unified table."""
    history = TableHistory(warehouse, SILVER_UNIFIED)
    return compare_versions(
        history.read(arguments.older), history.read(arguments.newer)
    ).filter("outcome <> 'kept'")


def _cmd_rollback(warehouse: Warehouse, arguments: Arguments) -> None:
    """Roll the unified table back to a snapshot, permanently undoing later merges."""
    corrections.roll_back(warehouse, arguments.snapshot)


def _cmd_expire(warehouse: Warehouse, arguments: Arguments) -> None:
    """Expire the snapshots of a table that were already superseded at a given time."""
    TableHistory(warehouse, arguments.table).expire(arguments.limit)


def _cmd_report(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Run a standard report on the stored tables."""
    report, table = _REPORTS[arguments.name]
    return report(warehouse.read(table))


def _cmd_sql(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Run a SQL query, referring to tables as NAMESPACE.TABLE.

    NAMESPACE_TABLE_snapshots lists a table's history, and NAMESPACE_TABLE_versions has its rows by snapshot_id.
    """
    for name in warehouse.stored_names():
        if any(f"{name}_{kind}" in arguments.query.lower() for kind in VIEW_KINDS):
            TableHistory(warehouse, name).register_views()
    return warehouse.spark.sql(arguments.query)


def _cmd_merge(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Merge row-level changes into the unified table, then update the marts."""
    if arguments.drops:
        outcomes = corrections.merge_drops(warehouse, DropFolder(arguments.drops))
    elif arguments.amendments:
        outcomes = corrections.merge_amendments(
            warehouse, warehouse.spark.read.parquet(arguments.amendments)
        )
    else:
        outcomes = corrections.impute_categories(warehouse)
    revise_marts(warehouse)
    return outcomes.groupBy("outcome").count()


def _cmd_backfill(warehouse: Warehouse, arguments: Arguments) -> None:
    """Backfill a date range of the daily mart from the silver tables."""
    sales = refresh.build_unified_sales(warehouse)
    corrections.backfill_daily_mart(
        warehouse, sales, arguments.first_day, arguments.last_day
    )


def _cmd_reparse(warehouse: Warehouse, _: Arguments) -> None:
    """Reparse the stored payloads to add coupon and shipping columns to the stream's silver table."""
    refresh.rebuild_silver_stream(warehouse, widen=True)


def _cmd_quarantine(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """Quarantine the bronze records rejected from silver, and count them by source and reason."""
    refresh.rebuild_quarantine(warehouse)
    return warehouse.read(QUARANTINE).groupBy("_source", "reason").count()


def _cmd_repair(warehouse: Warehouse, _: Arguments) -> None:
    """Replay sales quarantined only for a misformatted price into silver, the unified table and the marts."""
    replay_quarantine(warehouse)


def _cmd_load_till(warehouse: Warehouse, arguments: Arguments) -> None:
    """Append the legacy till's CSV file to its table."""
    corrections.load_till_file(warehouse, CsvFiles(arguments.path, TILL_SCHEMA))


def _cmd_erase(warehouse: Warehouse, arguments: Arguments) -> str:
    """Erase the customers in a Parquet table of requests, and list the stale folders that still need deleting."""
    return "\n".join(
        erase_customers(warehouse, warehouse.spark.read.parquet(arguments.requests))
    )


def _cmd_compact(warehouse: Warehouse, arguments: Arguments) -> None:
    """Compact the message log, or another table, into a few large files."""
    if arguments.table == BRONZE_STREAM:
        compaction.compact_messages(warehouse, arguments.file_mb * 1024 * 1024)
    else:
        warehouse.compact(arguments.table)


def _cmd_leftovers(warehouse: Warehouse, _: Arguments) -> str:
    """List the orphaned data folders that no current table references."""
    return "\n".join(warehouse.leftovers())


def _publish(warehouse: Warehouse, arguments: Arguments) -> None:
    """Publish the exported sales to a topic as JSON messages."""
    _build_topic(arguments).send(encode_sales(warehouse.read(SILVER_BATCH)))


def _cmd_stream(warehouse: Warehouse, arguments: Arguments) -> None:
    """Run a streaming job until its input is drained, or keep it running."""
    jobs = _build_stream_jobs(warehouse, arguments)
    for job in jobs:
        if arguments.every:
            job.follow(arguments.every)
        else:
            job.drain()
    if arguments.every:
        warehouse.spark.streams.awaitAnyTermination()


def _build_stream_jobs(warehouse: Warehouse, arguments: Arguments) -> list[StreamJob]:
    if arguments.name == "drops":
        return [
            ingest.create_drop_ingestion_job(
                warehouse, DropFolder(_get_required_option(arguments, "drops"))
            )
        ]
    topic = _build_topic(arguments)
    if arguments.name in _TOPIC_STREAMS:
        return [_TOPIC_STREAMS[arguments.name](warehouse, topic)]
    if arguments.name == "conflicts":
        conflicts.write_bookings(warehouse, warehouse.read(SILVER_BATCH))
        return [conflicts.create_conflict_alert_job(warehouse, topic)]
    amendment_stream = read_amendment_stream(
        warehouse.spark, _get_required_option(arguments, "amendments")
    )
    if arguments.name == "amendments":
        return [
            amendments.create_amendment_matching_job(warehouse, topic, amendment_stream)
        ]
    return [
        unified.sale_merging(warehouse, topic),
        unified.create_amendment_merge_job(warehouse, amendment_stream),
    ]


def _build_feeds(warehouse: Warehouse, arguments: Arguments) -> refresh.Feeds:
    header = get_field_names(warehouse.spark)
    export = CsvFiles(
        _get_required_option(arguments, "export"),
        multiline=arguments.multiline,
        header=header,
    )
    return refresh.Feeds(export, _build_topic(arguments))


def _build_topic(arguments: Arguments) -> Topic:
    topic = _get_required_option(arguments, "topic")
    return (
        KafkaTopic(arguments.brokers, topic)
        if arguments.brokers
        else FolderTopic(topic)
    )


def _get_required_option(arguments: Arguments, option: str) -> str:
    if not getattr(arguments, option):
        raise InputError(f"this needs --{option}")
    return getattr(arguments, option)


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    session_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    session_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    session_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )

    warehouse_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    warehouse_parser.add_argument("root", help="the warehouse's folder")
    warehouse_parser.add_argument(
        "--namespace", default="sales", help="the catalog namespace of its tables"
    )
    warehouse_parser.add_argument(
        "--keep-history",
        action="store_true",
        help="log this run's commits and keep them readable",
    )

    topic_parser = argparse.ArgumentParser(add_help=False)
    topic_parser.add_argument(
        "--topic",
        help="a folder of Parquet envelopes or, with --brokers, the topic's name",
    )
    topic_parser.add_argument("--brokers", help="Kafka bootstrap servers")

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[warehouse_parser, *parents],
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    subparser = add_command("refresh", _cmd_refresh, topic_parser)
    subparser.add_argument("--export", help="the CSV export: a file, folder or glob")
    subparser.add_argument(
        "--multiline",
        action="store_true",
        help="the export's cells may hold line breaks",
    )
    subparser.add_argument(
        "--stage",
        choices=["first", "second"],
        help="only bronze and silver, or unified and gold",
    )
    subparser.add_argument(
        "--clean",
        action="store_true",
        help="discard the tables and the topic's progress first",
    )
    subparser.add_argument(
        "--strict",
        action="store_true",
        help="stop before silver if a value cannot be typed",
    )
    subparser.add_argument(
        "--incremental",
        action="store_true",
        help="take in only new messages and a changed export",
    )
    subparser.add_argument(
        "--dry-run", action="store_true", help="only check the inputs"
    )

    subparser = add_command("stream", _cmd_stream, topic_parser)
    subparser.add_argument(
        "name",
        choices=[*_TOPIC_STREAMS, "all-layers", "conflicts", "amendments", "drops"],
    )
    subparser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch as often as '1 minute'",
    )
    subparser.add_argument("--drops", help="the branches' drop folder")
    subparser.add_argument(
        "--amendments", help="a folder in which Parquet files of amendments arrive"
    )

    source_group = add_command("merge", _cmd_merge).add_mutually_exclusive_group(
        required=True
    )
    source_group.add_argument(
        "--drops", help="upsert the branches' CSV files in this folder"
    )
    source_group.add_argument(
        "--amendments", help="apply this Parquet table of corrections and cancellations"
    )
    source_group.add_argument(
        "--usual-categories", action="store_true", help="fill in missing categories"
    )

    subparser = add_command("show", _cmd_show)
    subparser.add_argument("table")
    version_group = subparser.add_mutually_exclusive_group()
    version_group.add_argument(
        "--snapshot", type=int, help="a snapshot id from the table's history"
    )
    version_group.add_argument(
        "--as-of", type=_parse_utc_timestamp, help="an ISO time, by default in UTC"
    )

    subparser = add_command("backfill", _cmd_backfill)
    subparser.add_argument("first_day", type=date.fromisoformat)
    subparser.add_argument("last_day", type=date.fromisoformat)

    subparser = add_command("compact", _cmd_compact)
    subparser.add_argument("--table", default=BRONZE_STREAM)
    subparser.add_argument(
        "--file-mb", type=int, default=128, help="the message log's target file size"
    )

    subparser = add_command("diff", _cmd_diff)
    subparser.add_argument("older", type=int)
    subparser.add_argument("newer", type=int)

    subparser = add_command("expire", _cmd_expire)
    subparser.add_argument("table")
    subparser.add_argument(
        "limit", type=_parse_utc_timestamp, help="an ISO time, by default in UTC"
    )

    add_command("tables", _cmd_tables)
    add_command("audit", _cmd_audit)
    add_command("rollback", _cmd_rollback).add_argument("snapshot", type=int)
    add_command("repair", _cmd_repair)
    add_command("history", _cmd_history).add_argument("table")
    add_command("sql", _cmd_sql).add_argument("query")
    add_command("reparse", _cmd_reparse)
    add_command("quarantine", _cmd_quarantine)
    add_command("load-till", _cmd_load_till).add_argument("path")
    add_command("publish", _publish, topic_parser)
    add_command("report", _cmd_report).add_argument("name", choices=list(_REPORTS))
    add_command("erase", _cmd_erase).add_argument("requests")
    add_command("discard", _cmd_discard)
    add_command("leftovers", _cmd_leftovers)

    subparsers.add_parser("jobs", help="List the jobs that run over a recording.")
    subparser = subparsers.add_parser(
        "job", help="Run one of them.", parents=[session_parser]
    )
    subparser.add_argument("name", choices=sorted(discover_jobs()), metavar="NAME")
    subparser.add_argument("data_dir", help="the recording's folder")
    return parser
