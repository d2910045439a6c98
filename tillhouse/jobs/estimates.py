"""Approximate aggregation and sampling jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import estimates
from tillhouse.jobs.replay import Layers
from tillhouse.schemas import SALE_COLUMNS


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day, week and four weeks, which cannot be summed from the daily mart."""
    return estimates.active_customers(Layers(spark, data_dir).unified())


def approx_line_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line totals, since bulk orders skew the mean."""
    return estimates.estimate_line_total_quantiles(Layers(spark, data_dir).unified())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among sale ids, customers and products, such as placeholder values."""
    return estimates.find_heavy_hitters(Layers(spark, data_dir).silver())


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of channels."""
    return estimates.estimate_channel_overlap(Layers(spark, data_dir).unified())


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of sales, stratified by channel and category, for manual review."""
    return estimates.stratified_sample(
        Layers(spark, data_dir).stored_sales(*SALE_COLUMNS, "_source"), seed
    )
