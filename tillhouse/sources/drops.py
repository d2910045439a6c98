"""Source for the landing folder where branches drop CSV files, which may contain malformed records."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
)

from tillhouse.functions.csv_lines import BLANK_LINE_PATTERN, split_fields
from tillhouse.functions.evaluation import evaluate_once
from tillhouse.schemas import SALE_FIELDS
from tillhouse.settings import get_shuffle_partitions
from tillhouse.sources.file_streams import BYTES_PER_BATCH, create_file_stream_reader

# Use Spark's CSV reader only to skip the header and return raw lines, by setting a separator and quote character that
# never occur in the data. If Spark split the lines itself, one line with too many fields would fail the whole read.
_RAW_LINE_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "sep": f"\x1f{uuid4().hex}",
    "quote": "\uffff",
    "escape": "\uffff",
}
_PARTS_FOLDER_PATTERN = r"/file_name=(@[^/]*)/part_no=[^/]*/[^/]*\z"


@dataclass(frozen=True)
class DropFolder:
    """A landing folder of CSV drops.

    A drop is a single CSV file or, if large, a set of part files under `file_name=@<name>/part_no=<n>/`, each with a
    header. Fields map to the eight sale columns by position. Lines with any other field count are flagged as `ragged`.
    """

    folder: str

    def read(self, spark: SparkSession) -> DataFrame:
        return _parse_records(
            spark.read.csv(
                self.folder,
                "line string",
                recursiveFileLookup=True,
                **_RAW_LINE_OPTIONS,
            )
        )

    def stream(
        self, spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> DataFrame:
        return _parse_records(
            create_file_stream_reader(spark, "line string", bytes_per_batch).csv(
                self.folder, **_RAW_LINE_OPTIONS
            )
        )

    def deliver(self, lines_df: DataFrame, lines_per_part: int = 100_000) -> None:
        """Write (file_name, line_no, line_text) rows as drops, splitting large files into parts to avoid task skew."""
        lines_df = lines_df.filter(
            ~col("line_text").rlike(BLANK_LINE_PATTERN)
        ).selectExpr(
            # Add a prefix because an empty file name is not a valid partition value.
            "concat('@', file_name) AS file_name",
            "line_no",
            f"line_no div {lines_per_part} AS part_no",
            # Quote lines of only tabs or control characters so Spark does not skip them as blank. They parse the same.
            r"""regexp_replace(line_text, '\\A[\\x00-\\x20]+\\z', '"$0"') AS line_text""",
        )
        part_headers_df = (
            lines_df.groupBy("file_name", "part_no")
            .agg(expr("min(struct(line_no, line_text)) AS first_line"))
            .selectExpr("*", "min(first_line) OVER (PARTITION BY file_name) AS header")
            .filter("header.line_no < first_line.line_no")
            .select("file_name", "part_no", "header.*")
        )
        (
            lines_df.unionByName(part_headers_df)
            .repartition(
                get_shuffle_partitions(lines_df.sparkSession), "file_name", "part_no"
            )
            .sortWithinPartitions("file_name", "part_no", "line_no")
            .drop("line_no")
            .write.mode("append")
            .partitionBy("file_name", "part_no")
            .text(self.folder, lineSep="\r\n")
        )


def _parse_records(lines_df: DataFrame) -> DataFrame:
    def percent_decode(encoded: Column) -> Column:
        return url_decode(replace(encoded, lit("+"), lit("%2B")))

    # Spark reports paths as URIs and also escapes partition values, so partition folder names are decoded twice.
    path = col("_metadata.file_path")
    parts_folder = nullif(regexp_extract(path, _PARTS_FOLDER_PATTERN, 1), lit(""))
    file_name = percent_decode(
        coalesce(
            substr(percent_decode(parts_folder), lit(2)), substring_index(path, "/", -1)
        )
    )
    fields = evaluate_once(split_fields(regexp_replace("line", r"\r\z", "")))
    return lines_df.select(
        file_name.alias("file_name"), fields.alias("fields")
    ).selectExpr(
        "file_name",
        *(
            f"get(fields, {index}) AS {field}"
            for index, field in enumerate(SALE_FIELDS)
        ),
        f"size(fields) <> {len(SALE_FIELDS)} AS ragged",
    )
