"""Read the shop's recorded feeds, stored in a single folder with one Parquet table per feed."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, unix_micros

from tillhouse.schemas import AMENDMENT_SCHEMA, SALE_CELLS_SCHEMA
from tillhouse.sources.csv_files import TILL_SCHEMA
from tillhouse.storage.warehouse import Snapshot

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MESSAGES_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, msg_time timestamp, "
    "msg_time_type int"
)
_ENVELOPE_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)


@dataclass(frozen=True)
class Recording:
    spark: SparkSession
    folder: str

    def export_rows(self) -> DataFrame:
        """Return the raw rows of the back-office CSV export."""
        return self._table("export_rows", SALE_CELLS_SCHEMA)

    def messages(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the message envelopes with timestamps from `start` (inclusive) to `end` (exclusive)."""
        messages_df = self._table("topic_messages", _MESSAGES_SCHEMA).toDF(
            *_ENVELOPE_COLUMNS
        )
        return _filter_time_range(messages_df, "timestamp", start, end)

    def message_time_cuts(self, num_intervals: int) -> list[datetime]:
        """Return the timestamps that split the topic into `num_intervals` intervals of roughly equal message count."""
        quantiles = [index / num_intervals for index in range(1, num_intervals)]
        boundaries_expr = percentile_approx(unix_micros("msg_time"), quantiles, 100)
        boundaries = (
            self._table("topic_messages", _MESSAGES_SCHEMA)
            .select(boundaries_expr)
            .first()[0]
        )
        return [
            _micros_to_datetime(micros) for micros in boundaries or [0] * len(quantiles)
        ]

    def drop_lines(self) -> DataFrame:
        """Return the unparsed lines of the branches' CSV files."""
        return self._table(
            "drop_lines", "file_name string, line_no bigint, line_text string"
        )

    def till_entries(self) -> DataFrame:
        return self._table("till_entries", TILL_SCHEMA)

    def amendments(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return sale corrections (`UPSERT`) and cancellations (`DELETE`). Delivery is at-least-once."""
        return _filter_time_range(
            self._table("sale_amendments", AMENDMENT_SCHEMA), "changed_at", start, end
        )

    def erasure_requests(self) -> DataFrame:
        return self._table(
            "erasure_requests",
            "request_id bigint, customer_id string, requested_at timestamp",
        )

    def snapshots(self) -> list[Snapshot]:
        """Return snapshots in commit order. Safe to collect: there is one per refresh, regardless of feed size."""
        log_df = self._table(
            "snapshot_log", "snapshot_id bigint, committed_at timestamp"
        )
        commits = sorted(
            log_df.select(unix_micros("committed_at"), "snapshot_id").collect()
        )
        return [
            Snapshot(snapshot_id, _micros_to_datetime(micros))
            for micros, snapshot_id in commits
        ]

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


def _filter_time_range(
    df: DataFrame, timestamp_col: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start:
        df = df.filter(col(timestamp_col) >= start)
    return df.filter(col(timestamp_col) < end) if end else df


def _micros_to_datetime(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)
