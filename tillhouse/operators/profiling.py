"""Data profiling for the raw feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline_outer,
    min_by,
    posexplode,
    when,
)

from tillhouse.functions.csv_lines import BLANK_LINE_PATTERN, split_fields
from tillhouse.functions.json_values import with_member_types
from tillhouse.functions.numbers import parse_number, parse_long
from tillhouse.functions.text import empty_as_null, visual_form
from tillhouse.functions.times import parse_time
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.silver import read_payloads
from tillhouse.schemas import BATCH_SOURCE, SALE_FIELDS, STREAM_SOURCE, TEXT_FIELDS
from tillhouse.settings import get_field_names


def profile_fields(bronze_cells: DataFrame, bronze_messages: DataFrame) -> DataFrame:
    """Return null, blank, padded and distinct counts and the maximum length of each raw text field in both feeds."""
    cells = bronze_cells.withColumns(
        {field: empty_as_null(field) for field in SALE_FIELDS}
    )
    feeds = (
        (BATCH_SOURCE, cells, SALE_FIELDS),
        (STREAM_SOURCE, read_payloads(bronze_messages), TEXT_FIELDS),
    )
    cell_values, message_values = (
        df.unpivot("_source", list(fields), "field", "value") for _, df, fields in feeds
    )
    value_counts = (
        cell_values.union(message_values).groupBy("_source", "field", "value").count()
    )

    # Zero-count placeholder rows keep the fields of an empty feed in the report.
    placeholders = ", ".join(
        f"('{source}', '{field}', string(NULL), 0L)"
        for source, _, fields in feeds
        for field in fields
    )
    agg_exprs = (
        "sum(count) AS row_count",
        "sum(if(value IS NULL, count, 0)) AS null_count",
        "sum(if(trim(value) = '', count, 0)) AS blank_count",
        "sum(if(trim(value) NOT IN ('', value), count, 0)) AS padded_count",
        "count(value) AS distinct_count",
        "max(length(value)) AS max_length",
    )
    all_counts = value_counts.union(
        value_counts.sparkSession.sql(f"VALUES {placeholders}")
    )
    return all_counts.groupBy("_source", "field").agg(*map(expr, agg_exprs))


def payload_members(bronze_messages: DataFrame) -> DataFrame:
    """List each top-level payload field name and JSON type, with its message count and first and last seen times."""
    return (
        with_member_types(bronze_messages, "members", "raw_payload")
        .select("_kafka_timestamp", inline_outer("members"))
        .filter("member_name IS NOT NULL")
        .groupBy("member_name", "json_type")
        .agg(
            count("*").alias("message_count"),
            F.min("_kafka_timestamp").alias("first_seen"),
            F.max("_kafka_timestamp").alias("last_seen"),
        )
        .withColumn(
            "in_schema",
            col("member_name").isin(*get_field_names(bronze_messages.sparkSession)),
        )
    )


def find_similar_labels(sales: DataFrame) -> DataFrame:
    """Find visually similar category and channel labels, and pair each with its most frequent spelling."""
    similarity_window = Window.partitionBy("field", "looks")
    return (
        sales.unpivot([], ["category", "channel"], "field", "label")
        .filter("label IS NOT NULL")
        .groupBy("field", "label")
        .agg(count("*").alias("sale_count"))
        .withColumn("looks", visual_form("label"))
        .withColumn(
            "usual", expr("min(struct(-sale_count, label))").over(similarity_window)
        )
        .withColumn("spellings", count("*").over(similarity_window))
        .filter("spellings > 1")
        .selectExpr("field", "label", "usual.label AS usual_label", "sale_count")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column per file, given (file_name, line_no, line_text).

    Spark's schema inference returns one schema per directory, so it cannot show which file widened a type.
    """
    lines = lines.filter(~col("line_text").rlike(BLANK_LINE_PATTERN))
    headers = lines.groupBy("file_name").agg(
        min_by("line_text", "line_no").alias("header")
    )
    cells = (
        join_lookup(lines, headers, ["file_name"])
        .select(
            "file_name",
            expr("line_text = header AS in_header"),
            posexplode(split_fields("line_text")),
        )
        .selectExpr(
            "file_name",
            "pos + 1 AS column_no",
            "in_header",
            "col",
            "if(in_header, NULL, col) AS value",
        )
    )
    value = col("value")
    parsed_by_type = {
        "int": parse_long(value).try_cast("int"),
        "bigint": parse_long(value),
        "double": parse_number(value),
        "timestamp": parse_time(value),
    }
    inferred_type = when(count(value) == 0, "string")
    for type_name, parsed_value in parsed_by_type.items():
        inferred_type = inferred_type.when(
            count(parsed_value) == count(value), type_name
        )
    return (
        cells.groupBy("file_name", "column_no")
        .agg(
            expr("max(if(in_header, col, NULL)) AS column_name"),
            inferred_type.otherwise("string").alias("inferred_type"),
            expr("count(value) AS value_count"),
            expr("bool_or(in_header) AS in_header"),
        )
        .filter("in_header")
        .drop("in_header")
    )
