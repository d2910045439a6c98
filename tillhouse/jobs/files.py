"""Jobs that read and write the source formats: CSV files and JSON messages."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.replay import Layers, Replay
from tillhouse.operators.bronze import messages_to_bronze
from tillhouse.operators.messages import encode_sales
from tillhouse.operators.profiling import infer_column_types
from tillhouse.operators.silver import read_payloads
from tillhouse.plans.corrections import load_till_file
from tillhouse.schemas import KAFKA_METADATA_COLUMNS, SALE_FIELDS, TILL_SALES
from tillhouse.sources.csv_files import TILL_SCHEMA, CsvFiles
from tillhouse.sources.drops import DropFolder
from tillhouse.sources.recording import Recording
from tillhouse.sources.topics import FolderTopic
from tillhouse.storage.scratch import new_scratch_path


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export with schema inference and report each column's inferred type and non-null count.

    Numeric or timestamp columns that are inferred as strings show why bronze does not use schema inference.
    """
    inferred_df = Replay(spark, data_dir).export.read_inferred(spark)
    stack_args = ", ".join(
        f"'{name}', '{dtype}', count({name})" for name, dtype in inferred_df.dtypes
    )
    return inferred_df.selectExpr(
        f"stack({len(inferred_df.columns)}, {stack_args}) AS (column_name, inferred_type, value_count)"
    )


def till_append(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Load the legacy till CSV file into a new table `loads` times. Each load appends rows with a positive price."""
    replay = Replay(spark, data_dir)
    till_file = CsvFiles(new_scratch_path(spark, "till"), TILL_SCHEMA, multiline=True)
    till_file.write(replay.recording.till_entries())
    for _ in range(loads):
        load_till_file(replay.warehouse, till_file)
    return replay.table(TILL_SALES)


def scan_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the branch CSV files into the eight sale columns, adding the source file name and a ragged-row flag."""
    drop_folder = DropFolder(new_scratch_path(spark, "drops"))
    drop_folder.deliver(Recording(spark, data_dir).drop_lines())
    return drop_folder.read(spark)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each branch file's column types from all of its rows to detect schema drift."""
    return infer_column_types(Recording(spark, data_dir).drop_lines())


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight raw sale fields of each message, before any cleaning."""
    parsed_df = read_payloads(Layers(spark, data_dir).messages())
    return parsed_df.withColumnsRenamed(KAFKA_METADATA_COLUMNS).select(
        *KAFKA_METADATA_COLUMNS.values(), *SALE_FIELDS
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a topic with the exported sales and read the messages back."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    topic.send(encode_sales(Layers(spark, data_dir).booked()))
    return read_payloads(messages_to_bronze(topic.read(spark))).selectExpr(
        "raw_payload AS payload", *SALE_FIELDS
    )
