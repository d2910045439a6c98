"""Data quality jobs: source profiling, rejected records and reconciliation across layers."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import StrictValidationError
from tillhouse.jobs.replay import Layers, Replay
from tillhouse.operators import delivery, profiling, reconciliation
from tillhouse.operators.unify import deduplicate_sales
from tillhouse.plans.refresh import rebuild_quarantine, refresh_first_stage
from tillhouse.schemas import KAFKA_METADATA_COLUMNS, QUARANTINE, STRICT_FINDINGS
from tillhouse.storage.scratch import materialize


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw records excluded from silver and return them with their rejection reasons."""
    warehouse = Replay(spark, data_dir).with_bronze()
    rebuild_quarantine(warehouse)
    return warehouse.read(QUARANTINE).select(
        "_source", *KAFKA_METADATA_COLUMNS.values(), "sale_id", "reason"
    )


def strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh in strict mode and return the invalid values that block the silver load."""
    replay = Replay(spark, data_dir)
    with suppress(StrictValidationError):
        refresh_first_stage(replay.warehouse, replay.feeds(), strict=True)
    return replay.table(STRICT_FINDINGS)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's row counts and revenue from bronze to the unified table."""
    layers = Layers(spark, data_dir)
    silver_df = materialize(layers.silver())
    return reconciliation.reconcile_layers(
        layers.cells(), layers.messages(), silver_df, deduplicate_sales(silver_df)
    )


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate sale ids, whether their rows are identical, and the revenue dropped by deduplication."""
    return reconciliation.find_duplicate_ids(Layers(spark, data_dir).silver())


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the batch and streaming feeds field by field for each sale id."""
    layers = Layers(spark, data_dir)
    return reconciliation.compare_feeds(layers.booked(), layers.streamed())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw text fields of both feeds."""
    layers = Layers(spark, data_dir)
    return profiling.profile_fields(layers.cells(), layers.messages())


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the observed JSON fields and types against the fixed payload schema."""
    return profiling.payload_members(Layers(spark, data_dir).messages())


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate category and channel labels that look the same but form separate groups in the marts."""
    return profiling.find_similar_labels(Layers(spark, data_dir).unified())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges in each partition, which ingestion skips without failing."""
    return delivery.missing_offset_ranges(Layers(spark, data_dir).messages())


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between sale time and arrival on the topic, to determine when daily totals are reliable."""
    return delivery.lateness_by_day(Layers(spark, data_dir).messages())
