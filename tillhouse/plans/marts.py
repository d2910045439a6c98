"""Keep the gold marts in sync with the unified table.

Each commit to the unified table has a unique load ID. A mart's last load ID identifies the commit it aggregates.
"""

from pyspark.sql import DataFrame

from tillhouse.errors import InputError
from tillhouse.operators import gold
from tillhouse.operators.summaries import SUMS_COLUMN
from tillhouse.schemas import GOLD_CHANNEL, GOLD_DAILY, MARTS, SILVER_UNIFIED
from tillhouse.session import map_concurrently
from tillhouse.storage.warehouse import Warehouse

# Sentinel load ID for a mart that does not match any single unified table commit, e.g. after a backfill.
PATCHED_LOAD_ID = 0
_MART_SUMMARIES = {GOLD_DAILY: gold.DAILY_SUMMARY, GOLD_CHANNEL: gold.CHANNEL_SUMMARY}


def rebuild_marts(warehouse: Warehouse) -> None:
    map_concurrently(warehouse.spark, MARTS, lambda name: rebuild_mart(warehouse, name))


def rebuild_mart(warehouse: Warehouse, name: str) -> None:
    summary = _MART_SUMMARIES[name]
    unified_load_id = warehouse.folder(SILVER_UNIFIED).last_load()
    aggregates = summary.of(gold.with_sale_date(warehouse.read(SILVER_UNIFIED)))
    warehouse.replace(
        name,
        aggregates,
        keys=summary.keys,
        hidden=[SUMS_COLUMN],
        load_id=unified_load_id,
    )


def revise_marts(warehouse: Warehouse) -> None:
    """Incrementally update the existing marts, writing only the groups affected by new unified table merges."""
    unified_load_ids = warehouse.folder(SILVER_UNIFIED).loads()

    def update_mart(name: str) -> None:
        summary = _MART_SUMMARIES[name]
        mart_load_id = warehouse.folder(name).last_load()
        if mart_load_id == PATCHED_LOAD_ID or mart_load_id not in unified_load_ids:
            rebuild_mart(warehouse, name)
        elif mart_load_id < max(unified_load_ids):
            deltas = summary.of(
                gold.with_sale_date(
                    warehouse.read_changes(SILVER_UNIFIED, mart_load_id + 1)
                )
            )
            warehouse.merge(
                name,
                summary.changes(warehouse.read(name, with_hidden=True), deltas),
                max(unified_load_ids),
            )

    map_concurrently(warehouse.spark, filter(warehouse.exists, MARTS), update_mart)


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read both marts as of the same unified table commit, even if a refresh or merge has only updated one so far."""
    versions = {}
    for name in MARTS:
        warehouse.require(name)
        folder = warehouse.folder(name)
        if folder.last_load() == PATCHED_LOAD_ID:
            return {name: warehouse.read(name) for name in MARTS}
        versions[name] = {
            load_id: version
            for version in folder.versions_since_drop()
            for load_id in folder.loads(version)
        }
    common_load_ids = set.intersection(*map(set, versions.values()))
    if not common_load_ids:
        raise InputError(
            "the stored marts come from different unified tables; run the second stage"
        )
    return {
        name: warehouse.read_loads(
            name,
            last=max(common_load_ids),
            version=versions[name][max(common_load_ids)],
        )
        for name in MARTS
    }
