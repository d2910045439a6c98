"""Refresh pipeline in two separately runnable stages: feeds to bronze and silver, then silver to unified and gold.

The bronze stream table ingests each message exactly once, and every other table is recomputed from committed tables.
A refresh is therefore idempotent and can be restarted after a failure at any point without cleanup.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.errors import InputError, StrictValidationError
from tillhouse.operators.bronze import cells_to_bronze, messages_to_bronze
from tillhouse.operators.changes import unify_with_corrections
from tillhouse.operators.silver import EVOLVED_COLUMNS, clean_cells, clean_messages
from tillhouse.operators.unify import union_feeds, unify_sales
from tillhouse.operators.validation import (
    find_rejected_records,
    find_unparseable_values,
)
from tillhouse.plans.correction_log import (
    read_active_corrections,
    get_next_unified_load_id,
)
from tillhouse.plans.marts import rebuild_marts, revise_marts
from tillhouse.plans.upserts import upsert_sales
from tillhouse.schemas import (
    BRONZE_BATCH,
    BRONZE_STREAM,
    CORRECTIONS,
    ERASED_CUSTOMERS,
    LAYER_TABLES,
    MARTS,
    QUARANTINE,
    REPAIRED_SALES,
    ROLLBACKS,
    SILVER_BATCH,
    SILVER_COLUMNS,
    SILVER_STREAM,
    SILVER_UNIFIED,
    STRICT_FINDINGS,
)
from tillhouse.session import balanced_scans, run_concurrently
from tillhouse.sources.csv_files import CsvFiles
from tillhouse.sources.topics import Topic
from tillhouse.storage.warehouse import Snapshot, Warehouse
from tillhouse.streaming.ingest import message_ingestion
from tillhouse.suppression import exclude_erased_customers


@dataclass(frozen=True)
class Feeds:
    export: CsvFiles
    topic: Topic


def refresh_all(
    warehouse: Warehouse,
    feeds: Feeds,
    *,
    clean: bool = False,
    strict: bool = False,
    incremental: bool = False,
) -> None:
    """Run both stages. With `clean`, drop the tables first and replay the topic from its earliest offset."""
    if clean:
        check_feeds(warehouse, feeds)
        drop_layers(warehouse)
    refresh_first_stage(warehouse, feeds, strict=strict, incremental=incremental)
    refresh_second_stage(warehouse, incremental=incremental)


def refresh_first_stage(
    warehouse: Warehouse,
    feeds: Feeds,
    *,
    strict: bool = False,
    incremental: bool = False,
) -> None:
    """Ingest both feeds into bronze and rebuild their silver tables.

    With `strict`, fail before updating silver if any value cannot be parsed. With `incremental`, parse only new
    messages and reload the export only if its files have changed. Apart from ingestion timestamps, the result matches
    a full refresh as long as the cleaning rules have not changed.
    """
    check_first_stage(warehouse, feeds)
    update_batch = update_silver_batch if incremental else rebuild_silver_batch
    update_stream = extend_silver_stream if incremental else rebuild_silver_stream
    with balanced_scans(warehouse.spark):
        ingest_feeds(warehouse, feeds, incremental)
        if strict:
            fail_on_unparseable_values(warehouse)
        run_concurrently(
            warehouse.spark,
            lambda: update_batch(warehouse),
            lambda: update_stream(warehouse),
        )


def refresh_second_stage(warehouse: Warehouse, *, incremental: bool = False) -> None:
    """Rebuild the unified table from the committed silver tables, then rebuild both marts from it.

    With `incremental`, merge new streaming sales into all three tables instead when that is equivalent to a rebuild.
    """
    check_second_stage(warehouse)
    with balanced_scans(warehouse.spark):
        if not incremental:
            rebuild_unified(warehouse)
        elif update_unified_incrementally(warehouse) and all(
            map(warehouse.exists, MARTS)
        ):
            revise_marts(warehouse)
            return
        rebuild_marts(warehouse)


def drop_layers(warehouse: Warehouse) -> None:
    """Drop the layer tables, corrections, rollbacks, repairs and streaming progress. The erasure list is kept."""
    for table_name in (*reversed(LAYER_TABLES), CORRECTIONS, ROLLBACKS, REPAIRED_SALES):
        warehouse.drop(table_name)


def check_feeds(warehouse: Warehouse, feeds: Feeds) -> None:
    spark = warehouse.spark
    run_concurrently(
        spark, lambda: feeds.export.check(spark), lambda: feeds.topic.check(spark)
    )


def check_first_stage(warehouse: Warehouse, feeds: Feeds) -> None:
    """Fail without writing if a feed is missing, has unexpected columns or cannot be appended to the bronze stream."""
    check_feeds(warehouse, feeds)
    if warehouse.exists(BRONZE_STREAM):
        warehouse.check_appendable(
            BRONZE_STREAM,
            messages_to_bronze(feeds.topic.stream(warehouse.spark)).schema,
        )


def check_second_stage(warehouse: Warehouse) -> None:
    """Fail without writing if a silver table or required column is missing, or the tables' column types differ."""
    batch_df, stream_df = _read_silver_tables(warehouse)
    if missing_columns := set(SILVER_COLUMNS) - set(
        union_feeds(batch_df, stream_df).columns
    ):
        raise InputError(
            f"the silver tables lack the columns {sorted(missing_columns)}"
        )
    if mismatched_types := set(batch_df.dtypes) ^ set(stream_df.dtypes):
        raise InputError(
            f"the silver tables disagree on the types {sorted(mismatched_types)}"
        )


def ingest_feeds(warehouse: Warehouse, feeds: Feeds, incremental: bool = False) -> None:
    """Overwrite the bronze batch table and append new messages to the bronze stream table."""
    ingest_export = load_changed_export if incremental else load_export
    run_concurrently(
        warehouse.spark,
        lambda: ingest_export(warehouse, feeds.export),
        lambda: message_ingestion(warehouse, feeds.topic).drain(),
    )


def load_export(warehouse: Warehouse, export: CsvFiles) -> None:
    warehouse.replace(
        BRONZE_BATCH,
        exclude_erased_customers(
            warehouse, cells_to_bronze(export.read(warehouse.spark))
        ),
    )


def load_changed_export(warehouse: Warehouse, export: CsvFiles) -> None:
    """Load the export only if its files or the erasure list have changed since the last load."""
    lineage = {
        "files": export.fingerprint(warehouse.spark),
        **_get_table_states(warehouse, ERASED_CUSTOMERS),
    }
    _rebuild_if_stale(
        warehouse, BRONZE_BATCH, lineage, lambda: load_export(warehouse, export)
    )


def fail_on_unparseable_values(warehouse: Warehouse) -> None:
    """Write the bronze values that cleaning would convert to null to the findings table, and fail if any exist."""
    warehouse.replace(
        STRICT_FINDINGS,
        find_unparseable_values(
            warehouse.read(BRONZE_BATCH), warehouse.read(BRONZE_STREAM)
        ),
    )
    if not warehouse.read(STRICT_FINDINGS).isEmpty():
        raise StrictValidationError(
            f"some values cannot be typed; the table {STRICT_FINDINGS} lists them"
        )


def rebuild_quarantine(warehouse: Warehouse) -> None:
    """Rebuild the quarantine table from the rejected bronze records and their rejection reasons."""
    bronze_dfs = warehouse.read(BRONZE_BATCH), warehouse.read(BRONZE_STREAM)
    warehouse.replace(
        QUARANTINE,
        find_rejected_records(
            *bronze_dfs, repair_prices=_is_price_repair_enabled(warehouse)
        ),
    )


def rebuild_silver_batch(warehouse: Warehouse) -> None:
    warehouse.replace(
        SILVER_BATCH,
        clean_cells(
            warehouse.read(BRONZE_BATCH),
            repair_prices=_is_price_repair_enabled(warehouse),
        ),
    )


def update_silver_batch(warehouse: Warehouse) -> None:
    """Rebuild the silver batch table only if bronze or the price repair setting has changed."""
    lineage = {
        "repairs_prices": _is_price_repair_enabled(warehouse),
        **_get_table_states(warehouse, BRONZE_BATCH),
    }
    _rebuild_if_stale(
        warehouse, SILVER_BATCH, lineage, lambda: rebuild_silver_batch(warehouse)
    )


@contextmanager
def keeping_export_loaded(warehouse: Warehouse) -> Iterator[None]:
    """Update lineage after a customer erasure so the next incremental refresh does not reload an unchanged export.

    Deleting the customers' rows from an up-to-date batch table gives the same result as reloading it.
    """
    upstream = {BRONZE_BATCH: ERASED_CUSTOMERS, SILVER_BATCH: BRONZE_BATCH}
    lineages = {name: warehouse.folder(name).origin() or {} for name in upstream}
    fresh_tables = [
        name
        for name, source in upstream.items()
        if lineages[name].get(source) == warehouse.folder(source).state()
    ]
    yield
    for name in fresh_tables:
        warehouse.folder(name).note_origin(
            lineages[name] | _get_table_states(warehouse, upstream[name])
        )


def rebuild_silver_stream(warehouse: Warehouse, widen: bool = False) -> None:
    """Parse the entire bronze stream table. `widen` permanently adds the fields that producers introduced later."""
    warehouse.require(BRONZE_STREAM)
    # Pin the last load ID first, since ingestion may be running concurrently.
    last_load_id = warehouse.folder(BRONZE_STREAM).last_load()
    messages = warehouse.read_loads(BRONZE_STREAM, last=last_load_id)
    warehouse.replace(
        SILVER_STREAM,
        _clean_stream_messages(warehouse, messages, widen),
        load_id=last_load_id,
    )


def extend_silver_stream(warehouse: Warehouse) -> None:
    """Parse and append only the bronze stream loads that are not yet in silver."""
    bronze_load_ids = warehouse.folder(BRONZE_STREAM).loads()
    last_parsed_id = warehouse.folder(SILVER_STREAM).last_load()
    # Rebuild if silver does not exist yet, or if a rewrite merged the last parsed load with unprocessed messages.
    if last_parsed_id not in {0, *bronze_load_ids} or not warehouse.exists(
        SILVER_STREAM
    ):
        rebuild_silver_stream(warehouse)
    elif last_parsed_id < max(bronze_load_ids, default=0):
        new_messages = warehouse.read_loads(
            BRONZE_STREAM, last_parsed_id + 1, max(bronze_load_ids)
        )
        warehouse.append(
            SILVER_STREAM,
            _clean_stream_messages(warehouse, new_messages),
            max(bronze_load_ids),
        )


def build_unified_sales(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the current silver tables by sale ID and apply any active corrections."""
    silver_dfs = _read_silver_tables(warehouse)
    corrections = read_active_corrections(warehouse)
    return (
        unify_sales(*silver_dfs)
        if corrections is None
        else unify_with_corrections(union_feeds(*silver_dfs), corrections)
    )


def rebuild_unified(warehouse: Warehouse) -> None:
    write_unified(warehouse, build_unified_sales(warehouse))


def update_unified_incrementally(warehouse: Warehouse) -> bool:
    """Merge new loads from the silver stream table into the unified table.

    Falls back to a full rebuild and returns False if the table or its inputs have otherwise changed since the last call.
    """
    unified_folder, (version, last_load_id) = (
        warehouse.folder(SILVER_UNIFIED),
        warehouse.folder(SILVER_STREAM).state(),
    )
    inputs = {
        SILVER_STREAM: version,
        **_get_table_states(warehouse, SILVER_BATCH, CORRECTIONS, ROLLBACKS),
    }
    stored_lineage = unified_folder.origin()
    lineage = {"inputs": inputs, "last_load": last_load_id}
    if stored_lineage == lineage:
        return True
    is_incremental = stored_lineage is not None and stored_lineage["inputs"] == inputs
    if is_incremental:
        new_sales = warehouse.read_loads(
            SILVER_STREAM, stored_lineage["last_load"] + 1, last_load_id, version
        )
        upsert_sales(warehouse, new_sales, bulk=True)
    else:
        rebuild_unified(warehouse)
    unified_folder.note_origin(lineage)
    return is_incremental


def write_unified(
    warehouse: Warehouse, sales: DataFrame, snapshot: Snapshot | None = None
) -> None:
    """Overwrite the unified table. Bucketing by sale ID keeps deduplication's partitioning, so merges skip a shuffle."""
    load_id = get_next_unified_load_id(warehouse)
    warehouse.replace(
        SILVER_UNIFIED,
        sales,
        keys=["sale_id"],
        bucket_by="sale_id",
        load_id=load_id,
        snapshot=snapshot,
    )


def has_evolved_schema(warehouse: Warehouse) -> bool:
    """Return whether the silver stream table includes the fields that producers introduced later."""
    folder = warehouse.folder(SILVER_STREAM)
    return bool(folder.current()) and set(EVOLVED_COLUMNS) <= set(
        StructType.fromDDL(folder.layout().columns).names
    )


def _get_table_states(warehouse: Warehouse, *table_names: str) -> dict[str, list]:
    return {name: warehouse.folder(name).state() for name in table_names}


def _rebuild_if_stale(
    warehouse: Warehouse, table_name: str, lineage: dict, rebuild: Callable[[], None]
) -> None:
    if warehouse.folder(table_name).origin() != lineage:
        rebuild()
        warehouse.folder(table_name).note_origin(lineage)


def _is_price_repair_enabled(warehouse: Warehouse) -> bool:
    return warehouse.exists(REPAIRED_SALES)


def _clean_stream_messages(
    warehouse: Warehouse, messages: DataFrame, widen: bool = False
) -> DataFrame:
    use_evolved_schema = widen or has_evolved_schema(warehouse)
    return clean_messages(
        messages,
        added_members=use_evolved_schema,
        repair_prices=_is_price_repair_enabled(warehouse),
    )


def _read_silver_tables(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return warehouse.read(SILVER_BATCH), warehouse.read(SILVER_STREAM).drop(
        *EVOLVED_COLUMNS
    )
