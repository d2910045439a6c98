"""Helpers for building test inputs and comparing results. All sales, customers and payloads in the tests are synthetic."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.bronze import cells_to_bronze, messages_to_bronze
from tillhouse.plans.refresh import Feeds
from tillhouse.schemas import AMENDMENT_SCHEMA, ENVELOPE_SCHEMA, SALE_CELLS_SCHEMA
from tillhouse.sources.csv_files import CsvFiles
from tillhouse.storage.scratch import new_scratch_path

NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)
SILVER_SCHEMA = (
    "sale_id string, sold_at timestamp, customer_id string, product string, category string, unit_price double, "
    "quantity int, line_total double, channel string, _ingestion_time timestamp, _source string"
)


def at(**offset):
    return NOON + timedelta(**offset)


def format_timestamp(timestamp):
    return timestamp.strftime("%Y-%m-%d %H:%M:%S.%f")


def make_sale_record(sale_id="TX-1", **changes):
    """Build a valid sale record as a producer would send it, with `changes` overriding the defaults."""
    defaults = {
        "sold_at": "2025-03-10 12:00:00",
        "customer_id": "BUY-1",
        "product": "Mug",
        "category": "Kitchen",
    }
    return {
        "sale_id": sale_id,
        **defaults,
        "price": 10.0,
        "quantity": 2,
        "channel": "Web",
    } | changes


def cell(sale_id="TX-1", **changes):
    """Build the default sale record as a raw CSV row of strings."""
    return make_sale_record(sale_id, price="10.00", quantity="2") | changes


def sale(sale_id="TX-1", **changes):
    """Build the default sale record as a silver-layer row."""
    cleaned_fields = {
        "sold_at": NOON,
        "category": "KITCHEN",
        "unit_price": 10.0,
        "line_total": 20.0,
        "channel": "WEB",
    }
    return (
        make_sale_record(sale_id)
        | cleaned_fields
        | {"_ingestion_time": NOON, "_source": "BATCH_CSV"}
        | changes
    )


def make_amendment(change_id, changed_at, change_type="UPSERT", **changes):
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "change_type": change_type,
    } | cell(**changes)


def make_message(offset, payload, sent_at=NOON, partition=0):
    """Build a message envelope. The payload may be a dict (serialised as JSON), a string, bytes or None."""
    serialised = json.dumps(payload) if isinstance(payload, dict) else payload
    value = serialised.encode() if isinstance(serialised, str) else serialised
    return {
        "value": value,
        "topic": "sales",
        "partition": partition,
        "offset": offset,
        "timestamp": sent_at,
    }


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def cells(spark, rows):
    return make_df(spark, rows, SALE_CELLS_SCHEMA)


def make_envelopes_df(spark, rows):
    return make_df(spark, rows, ENVELOPE_SCHEMA).coalesce(2)


def sales(spark, rows):
    return make_df(spark, rows, SILVER_SCHEMA)


def amendments(spark, rows):
    return make_df(spark, rows, AMENDMENT_SCHEMA)


def make_bronze_batch(spark, rows):
    return cells_to_bronze(cells(spark, rows))


def make_bronze_stream(spark, payloads):
    return messages_to_bronze(
        make_envelopes_df(
            spark,
            [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        )
    )


def make_feeds(spark, topic, export_rows, messages=()):
    csv_export = CsvFiles(new_scratch_path(spark, "export"))
    csv_export.write(cells(spark, export_rows).coalesce(1))
    if messages:
        topic.deliver(make_envelopes_df(spark, messages))
    return Feeds(csv_export, topic)


def collect_tuples(result, *columns):
    """Collect a DataFrame or Arrow table as a list of tuples, with timestamps in UTC."""
    table = (
        result
        if isinstance(result, pa.Table)
        else result.select(*columns or "*").toArrow()
    )
    utc_columns = (
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in utc_columns), strict=True))


def collect_multiset(result, *columns):
    return Counter(collect_tuples(result, *columns))


def values(result, column):
    return [value for (value,) in collect_tuples(result, column)]


def evaluate_column_function(spark, function, inputs, schema="x string"):
    """Apply a column function to each input and return the results as a list."""
    df = make_df(
        spark,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
        schema,
    )
    return values(df, function(*(df[name] for name in df.columns)))


def connect_to_test_data(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_equals_sql(result, connection, sql):
    """Assert that an Arrow table matches the query's columns and rows, ignoring row order and float rounding error."""

    def sort_key(row):
        return repr(
            [
                float(f"{value:.8g}") + 0 if isinstance(value, float) else value
                for value in row
            ]
        )

    expected = connection.sql(sql).to_arrow_table()
    assert result.column_names == expected.column_names
    actual_rows = sorted(collect_tuples(result), key=sort_key)
    expected_rows = sorted(collect_tuples(expected), key=sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(x, rel=1e-13) if isinstance(x, float) else x
                for x in expected_row
            )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
