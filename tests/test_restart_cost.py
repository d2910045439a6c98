"""Tests that a restart resumes from the commits of an interrupted refresh. The malformed payloads are synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_equals_sql,
    at,
    cell,
    make_message,
    connect_to_test_data,
    make_sale_record,
)
from tillhouse.jobs.drills import refresh_after_failure
from tillhouse.jobs.drills_sql import TOTALS_AROUND_A_FAILURE
from tillhouse.schemas import ENVELOPE_SCHEMA, LAYER_TABLES, SALE_CELLS_SCHEMA
from tillhouse.storage.warehouse import Warehouse

RECORDED_COLUMN_NAMES = [
    "msg_key",
    "msg_value",
    "topic",
    "msg_partition",
    "msg_offset",
    "msg_time",
    "msg_time_type",
]
LATE_PAYLOADS = [
    make_sale_record("a"),
    make_sale_record("b", sold_at="2025-03-01"),
    make_sale_record("c"),
    make_sale_record("c"),
    make_sale_record(None),
    "{",
    None,
]


@pytest.mark.parametrize(
    "late", [LATE_PAYLOADS, []], ids=["odd messages", "no messages"]
)
def test_restart_after_failure_does_not_rewrite_tables(
    spark, tmp_path, monkeypatch, late
):
    export_rows = [
        cell("a"),
        cell("a"),
        cell(None),
        cell("d", category=None, sold_at=None, quantity=None),
    ]
    messages = [make_message(0, make_sale_record("b", category="Toys"))]
    messages += [
        make_message(offset, payload, at(days=60))
        for offset, payload in enumerate(late, 1)
    ]
    messages_table = make_arrow_table(messages, ENVELOPE_SCHEMA).rename_columns(
        RECORDED_COLUMN_NAMES
    )
    pq.write_table(
        make_arrow_table(export_rows, SALE_CELLS_SCHEMA),
        tmp_path / "export_rows.parquet",
    )
    pq.write_table(messages_table, tmp_path / "topic_messages.parquet")
    warehouse = Warehouse.temporary(spark, keep_history=True)
    monkeypatch.setattr(Warehouse, "temporary", lambda *_: warehouse)

    totals_df = refresh_after_failure(spark, str(tmp_path))
    assert_equals_sql(
        totals_df.toArrow(), connect_to_test_data(tmp_path), TOTALS_AROUND_A_FAILURE
    )
    assert [len(warehouse.folder(name).versions()) for name in LAYER_TABLES] == [1] * 7
