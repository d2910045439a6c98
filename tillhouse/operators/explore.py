"""Helpers for ad hoc table exploration."""

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.operators.ordering import with_row_number


def preview(df: DataFrame, count: int = 10) -> DataFrame:
    """Return up to `count` arbitrary rows."""
    return df.limit(count)


def most_recent(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest `count` sales with their rank and the total sale count, computed in a single pass."""
    # Collect timestamps as epoch microseconds: Python would convert them to local time, which is ambiguous around DST.
    epoch_columns = {
        name: unix_micros(name) for name, dtype in sales.dtypes if dtype == "timestamp"
    }
    observation = Observation()
    observed_df = sales.withColumns(epoch_columns).observe(
        observation, F.count("*").alias("total_sales")
    )
    # Collecting puts the count in the job's final stage, where Spark does not double-count retried tasks.
    latest_rows = (
        observed_df.orderBy(desc_nulls_last("sold_at"), "sale_id")
        .limit(count)
        .collect()
    )
    records = [
        {"place": rank, **sale.asDict(), **observation.get}
        for rank, sale in enumerate(latest_rows, 1)
    ]
    schema = sales.selectExpr("0 AS place", "*", "0L AS total_sales").schema
    return sales.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def listed_by_id(sales: DataFrame) -> DataFrame:
    """Return all unified sales sorted lexicographically by id, with the row number in `place`."""
    return with_row_number(sales, ["sale_id"], "place")
