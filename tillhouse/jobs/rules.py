"""Audit jobs that show what each cleaning rule accepts, modifies or fails to parse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.replay import Layers
from tillhouse.operators import cleaning_audit


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records from both feeds that have a sale id and a positive price, before text normalisation."""
    layers = Layers(spark, data_dir)
    return cleaning_audit.select_valid_raw_fields(layers.cells(), layers.messages())


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values changed by trimming and upper-casing, to report to upstream producers."""
    return cleaning_audit.audit_text_normalisation(filter_valid(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's sale timestamp formats, with the number of parseable values per format."""
    return cleaning_audit.profile_time_formats(filter_valid(spark, data_dir))


def cast_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export's price and quantity formats, with counts of parsed and truncated values."""
    return cleaning_audit.profile_number_formats(Layers(spark, data_dir).cells())


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales priced in fractions of a cent, with the rounding difference in each line total."""
    return cleaning_audit.audit_line_rounding(Layers(spark, data_dir).unified())
