"""Source for CSV files with a header row, such as the back-office export and the legacy till file."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructField, StructType

from tillhouse.errors import InputError
from tillhouse.schemas import SALE_CELLS_SCHEMA

TILL_SCHEMA = "product string, price int"

# RFC 4180: quotes inside a quoted field are escaped by doubling, and there is no other escape character.
_CSV_OPTIONS = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}


@dataclass(frozen=True)
class CsvFiles:
    """A file, directory or glob of RFC 4180 CSV files whose header matches `schema`.

    Set `multiline` if quoted fields may contain line breaks. Spark then reads each file in a single task, so leave it
    off for feeds delivered as a few very large files. Set `header` if the source column names differ from `schema`.
    """

    path: str
    schema: str = SALE_CELLS_SCHEMA
    multiline: bool = False
    header: tuple[str, ...] | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records, preserving whitespace and treating empty fields as null. Fails on a header mismatch."""
        target_schema = StructType.fromDDL(self.schema)
        source_schema = StructType(
            [
                StructField(name, field.dataType)
                for name, field in zip(self._names(), target_schema, strict=True)
            ]
        )
        return (
            self._reader(spark)
            .csv(self.path, schema=source_schema, enforceSchema=False)
            .toDF(*target_schema.names)
        )

    def read_inferred(self, spark: SparkSession) -> DataFrame:
        """Read with schema inference, which costs an extra pass. For exploration: one bad value can change a type."""
        return self._reader(spark).csv(self.path, inferSchema=True)

    def check(self, spark: SparkSession) -> None:
        """Validate that files exist and that the first one has the expected header."""
        try:
            header = self._reader(spark).csv(self.path).columns
        except AnalysisException as error:
            raise InputError(f"there are no CSV files at {self.path}") from error
        if header != self._names():
            raise InputError(
                f"{self.path} has the columns {header}, expected {self._names()}"
            )

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a fingerprint of the read options and each file's path, size and modification time."""
        files_df = spark.read.load(self.path, format="binaryFile")
        file_count, digest = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        return f"{self!r}, {file_count} files, {digest}"

    def write(self, df: DataFrame) -> None:
        """Write `df` to a new directory in a format that round-trips through `read`."""
        writer = df.toDF(*self._names()).write.options(**_CSV_OPTIONS)
        writer.csv(
            self.path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )

    def _names(self) -> list[str]:
        return list(self.header or StructType.fromDDL(self.schema).names)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.options(**_CSV_OPTIONS, multiLine=self.multiline)
