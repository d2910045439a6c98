"""Tests for the streaming jobs with late data, restarts and failures. The malformed payloads are synthetic."""

import dataclasses
import random
import re
from collections import Counter
from datetime import timedelta
from pkgutil import resolve_name

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_amendment,
    amendments,
    format_timestamp,
    at,
    collect_multiset,
    make_envelopes_df,
    make_df,
    make_message,
    physical_plan,
    make_sale_record,
    sale,
    sales,
    collect_tuples,
    values,
)
from tillhouse.errors import InputError
from tillhouse.operators.bronze import messages_to_bronze
from tillhouse.operators.gold import build_channel_performance, build_daily_summary
from tillhouse.operators.silver import clean_messages
from tillhouse.operators.unify import unify_sales
from tillhouse.plans.marts import rebuild_marts
from tillhouse.plans.refresh import write_unified
from tillhouse.schemas import (
    BRONZE_STREAM,
    GOLD_CHANNEL,
    GOLD_DAILY,
    SALE_COLUMNS,
    SILVER_UNIFIED,
)
from tillhouse.sources.file_streams import read_amendment_stream
from tillhouse.streaming import dedup, sessions, unified, windows
from tillhouse.streaming.amendments import (
    PROMPT_AMENDMENTS,
    create_amendment_matching_job,
    prompt_amendments,
    build_event_timeline,
)
from tillhouse.streaming.ingest import message_ingestion


def send(spark, topic, first_offset, *payloads):
    return topic.deliver(
        make_envelopes_df(
            spark,
            [
                make_message(n, payload)
                for n, payload in enumerate(payloads, first_offset)
            ],
        )
    )


def make_sale_record_at(sale_id, **time_offset):
    return make_sale_record(sale_id, sold_at=format_timestamp(at(**time_offset)))


def crash_in_first_batch(job, after_commit=True):
    """Run the job and fail its first micro-batch before Spark records the batch in the checkpoint's commit log."""

    def failing_commit(batch_df, load_id):
        if after_commit:
            job.commit(batch_df, load_id)
        raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        dataclasses.replace(job, commit=failing_commit).drain()


def test_retried_batch_is_not_appended_twice(spark, warehouse, topic):
    send(spark, topic, 0, make_sale_record(), "{", None)
    crash_in_first_batch(message_ingestion(warehouse, topic))
    send(spark, topic, 3, make_sale_record())
    message_ingestion(warehouse, topic).drain()
    assert sorted(values(warehouse.read(BRONZE_STREAM), "_kafka_offset")) == [
        0,
        1,
        2,
        3,
    ]


def test_ingestion_resumes_after_uncommitted_batch_expires(spark, warehouse, topic):
    expired_segment = send(spark, topic, 0, make_sale_record())
    crash_in_first_batch(message_ingestion(warehouse, topic), after_commit=False)
    topic.expire(spark, expired_segment)
    send(spark, topic, 1, make_sale_record())
    message_ingestion(warehouse, topic).drain()
    assert values(warehouse.read(BRONZE_STREAM), "_kafka_offset") == [1]


def test_table_without_checkpoint_raises_instead_of_skipping_messages(
    spark, warehouse, topic
):
    warehouse.append(
        BRONZE_STREAM,
        messages_to_bronze(
            make_envelopes_df(spark, [make_message(0, make_sale_record())])
        ),
    )
    with pytest.raises(InputError, match="no stream progress"):
        message_ingestion(warehouse, topic)


def test_dedup_state_survives_crash(spark, warehouse, topic):
    send(
        spark,
        topic,
        0,
        make_sale_record("a"),
        make_sale_record(" a"),
        make_sale_record(""),
    )
    crash_in_first_batch(dedup.lasting_dedup(warehouse, topic))
    send(
        spark,
        topic,
        3,
        make_sale_record("a", product="later"),
        make_sale_record("  "),
        make_sale_record("A"),
    )
    dedup.lasting_dedup(warehouse, topic).drain()
    deduplicated_rows = collect_tuples(
        warehouse.read(dedup.FIRST_DELIVERIES), "sale_id", "product"
    )
    assert sorted(deduplicated_rows) == [("", "Mug"), ("A", "Mug"), ("a", "Mug")]


def test_bounded_dedup_evicts_old_state_and_quarantines_late_rows(
    spark, warehouse, topic
):
    def make_sale_message(offset, sale_id, sold_day, sent_day):
        return make_message(
            offset, make_sale_record_at(sale_id, days=sold_day), at(days=sent_day)
        )

    batches = [
        [make_sale_message(n, f"old {n}", 0, 0) for n in range(50)]
        + [make_sale_message(99, "clock not set", -30_000, -30_000)],
        [
            make_sale_message(50, "old 0", 0, 1),
            make_sale_message(51, "far future", 9000, 1),
            make_sale_message(52, "new", 30, 30),
        ],
        [
            make_sale_message(53, "old 1", 0, 30),
            make_sale_message(54, "straggler", 5, 5),
            make_sale_message(55, "new", 30, 31),
        ],
        [make_sale_message(56, "old 2", 0, 0), make_sale_message(57, "last", 31, 31)],
    ]
    query = dedup.bounded_dedup(warehouse, topic, timedelta(days=2)).follow("0 seconds")
    try:
        for batch in batches:
            topic.deliver(make_envelopes_df(spark, batch).coalesce(1))
            query.processAllAvailable()
        state_row_counts = [
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        ]
    finally:
        query.stop()

    expected = dict.fromkeys([*range(50), 51, 52, 57], "passed") | dict.fromkeys(
        [53, 54, 56, 99], "set_aside"
    )
    assert collect_multiset(
        warehouse.read(dedup.SCREENED_SALES), "msg_offset", "disposition"
    ) == Counter(expected.items())
    assert max(state_row_counts) <= 3


def test_late_duplicate_does_not_suppress_on_time_message(spark, warehouse, topic):
    def make_sale_message(offset, sale_id, day):
        return make_message(
            offset, make_sale_record_at(sale_id, days=day), at(days=day)
        )

    job = dedup.bounded_dedup(warehouse, topic, timedelta(days=2))
    topic.deliver(make_envelopes_df(spark, [make_sale_message(0, "clock", 30)]))
    job.drain()
    same_file_messages = [
        make_sale_message(1, "x", 5),
        make_sale_message(2, "x", 30),
        make_sale_message(3, "y", 30),
        make_sale_message(4, "y", 5),
        make_sale_message(5, "z", 5),
    ]
    topic.deliver(make_envelopes_df(spark, same_file_messages).coalesce(1))
    topic.deliver(make_envelopes_df(spark, [make_sale_message(6, "z", 30)]))
    job.drain()
    expected = dict.fromkeys([0, 2, 3, 6], "passed") | dict.fromkeys(
        [1, 4, 5], "set_aside"
    )
    assert collect_multiset(
        warehouse.read(dedup.SCREENED_SALES), "msg_offset", "disposition"
    ) == Counter(expected.items())


def test_unified_table_and_marts_match_full_refresh_after_each_batch(
    spark, warehouse, topic
):
    batch_sales_df = sales(spark, [sale("booked"), sale("booked", product="Z")])
    large_amounts = {"price": 99999.99, "quantity": 2_000_000_000}
    batches = [
        [
            make_sale_record_at("booked", days=-5),
            make_sale_record_at("moves", days=3) | large_amounts,
            make_sale_record("fades", category="Bath"),
            "{",
        ],
        [
            make_sale_record_at("cent", days=3) | {"price": 0.01, "quantity": 1},
            make_sale_record_at("fades", hours=-1) | {"quantity": None},
        ],
        [
            make_sale_record_at("moves", days=2),
            make_sale_record_at("moves", days=4),
            make_sale_record("undated", sold_at=None, category=None, quantity=None),
        ],
    ]
    write_unified(warehouse, unify_sales(batch_sales_df))
    rebuild_marts(warehouse)
    for batch_no, payloads in enumerate(batches):
        send(spark, topic, 10 * batch_no, *payloads)
        job = unified.sale_merging(warehouse, topic)
        if batch_no == 1:
            crash_in_first_batch(job)
        job.drain()
        expected_df = unify_sales(
            batch_sales_df, clean_messages(messages_to_bronze(topic.read(spark)))
        )
        assert collect_multiset(
            warehouse.read(SILVER_UNIFIED), *SALE_COLUMNS
        ) == collect_multiset(expected_df, *SALE_COLUMNS)
        assert collect_multiset(warehouse.read(GOLD_DAILY)) == collect_multiset(
            build_daily_summary(expected_df)
        )
    assert collect_multiset(warehouse.read(GOLD_CHANNEL)) == collect_multiset(
        build_channel_performance(expected_df)
    )
    assert warehouse.leftovers() == []


def test_windows_deduplicate_sales_and_include_late_data(spark, warehouse, topic):
    send(
        spark,
        topic,
        0,
        make_sale_record(channel=None),
        make_sale_record_at("far future", days=9000),
        make_sale_record(sold_at=None),
    )
    crash_in_first_batch(windows.window_tracking(warehouse, topic))
    send(
        spark,
        topic,
        3,
        make_sale_record(channel=None),
        make_sale_record_at("TX-1", microseconds=-1)
        | {"channel": None, "quantity": None},
    )
    windows.window_tracking(warehouse, topic).drain()
    totals_df = warehouse.read(windows.CHANNEL_WINDOWS).filter("channel IS NULL")
    assert sorted(
        collect_tuples(totals_df, "window_start", "sale_count", "revenue")
    ) == [
        (at(minutes=-60), 1, 0),
        (at(minutes=-45), 2, 20),
        (at(minutes=-30), 2, 20),
        (at(minutes=-15), 2, 20),
        (at(minutes=0), 1, 20),
    ]


def test_late_sale_merges_two_sessions(spark, warehouse, topic):
    send(
        spark,
        topic,
        0,
        make_sale_record_at("a"),
        make_sale_record_at("b", minutes=60),
        make_sale_record_at("c", minutes=90, microseconds=1),
    )
    crash_in_first_batch(sessions.session_tracking(warehouse, topic))
    assert warehouse.read(sessions.CUSTOMER_SESSIONS).count() == 3
    send(
        spark,
        topic,
        3,
        make_sale_record_at("a"),
        make_sale_record_at("bridge", minutes=30),
        make_sale_record(customer_id=" "),
        make_sale_record(sold_at=None),
    )
    sessions.session_tracking(warehouse, topic).drain()
    assert sorted(collect_tuples(warehouse.read(sessions.CUSTOMER_SESSIONS))) == [
        ("BUY-1", at(), at(minutes=60), 3, 60),
        (
            "BUY-1",
            at(minutes=90, microseconds=1),
            at(minutes=90, microseconds=1),
            1,
            20,
        ),
    ]
    assert warehouse.read_changes(sessions.CUSTOMER_SESSIONS, 2).count() == 3


def test_running_counts_match_brute_force_join_of_messages_and_amendments(spark):
    rng = random.Random(9)

    def make_random_event():
        event_time = at(hours=rng.randrange(0, 400, 4), microseconds=rng.randint(0, 1))
        return rng.choice(["hot", "hot", "a", "b", ""]), event_time

    message_events = [make_random_event() for _ in range(200)]
    amendment_events = [make_random_event() for _ in range(200)]
    amendments_df = amendments(
        spark,
        [
            make_amendment(n, event_time, sale_id=f"{key} ")
            for n, (key, event_time) in enumerate(amendment_events)
        ]
        * 2,
    )
    expected = []
    for change_id, (key, event_time) in enumerate(amendment_events):
        if key and (
            matches := [
                t
                for k, t in message_events
                if k == key and event_time - timedelta(days=1) <= t <= event_time
            ]
        ):
            expected.append(
                (change_id, key, "UPSERT", event_time, len(matches), max(matches))
            )
    events_df = build_event_timeline(
        make_df(spark, message_events, "sale_id string, msg_time timestamp").selectExpr(
            "*", "'' customer_id"
        ),
        amendments_df,
    )
    assert (
        sorted(collect_tuples(prompt_amendments(events_df, 86_400_000_000))) == expected
    )


def test_amendments_match_regardless_of_stream_arrival_order(
    spark, warehouse, topic, tmp_path
):
    amendments_dir = str(tmp_path / "amendments")
    batches = [
        (
            [make_sale_record("sale first")],
            [make_amendment(1, at(hours=24), "DELETE", sale_id="change first")],
        ),
        (
            [make_sale_record("change first")],
            [make_amendment(2, at(hours=24), sale_id="sale first")],
        ),
        (
            [make_sale_record("sale first")],
            [
                make_amendment(2, at(hours=24), sale_id="sale first"),
                make_amendment(3, at(), price="0"),
            ],
        ),
    ]
    for offset, (payloads, changes) in enumerate(batches):
        send(spark, topic, offset, *payloads)
        amendments(spark, changes).coalesce(1).write.parquet(
            amendments_dir, mode="append"
        )
        job = create_amendment_matching_job(
            warehouse, topic, read_amendment_stream(spark, amendments_dir)
        )
        if offset == 1:
            crash_in_first_batch(job)
        else:
            job.drain()
    assert sorted(
        collect_tuples(warehouse.read(PROMPT_AMENDMENTS), "change_id", "message_count")
    ) == [(1, 1), (2, 2)]


@pytest.mark.parametrize(
    "step", ["sessions.session_changes", "amendments.prompt_amendments"]
)
def test_batch_reads_only_affected_days_via_predicate_pushdown(
    spark, warehouse, topic, tmp_path, monkeypatch, configure, step
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    amendments_dir = str(tmp_path / "amendments")
    patch_target = f"tillhouse.streaming.{step}"
    amendments(
        spark, [make_amendment(day, at(days=day)) for day in range(40)]
    ).write.parquet(amendments_dir)
    if step.startswith("sessions"):
        job = sessions.session_tracking(warehouse, topic)
    else:
        job = create_amendment_matching_job(
            warehouse, topic, read_amendment_stream(spark, amendments_dir)
        )
    topic.deliver(
        make_envelopes_df(
            spark,
            [
                make_message(day, make_sale_record_at("TX-1", days=day), at(days=day))
                for day in range(40)
            ],
        )
    )
    job.drain()

    recorded_scans = []
    original_step = resolve_name(patch_target)

    def spy(stored_df, *args):
        recorded_scans.append(
            (set(values(stored_df, "_day")), physical_plan(stored_df))
        )
        return original_step(stored_df, *args)

    monkeypatch.setattr(patch_target, spy)
    topic.deliver(
        make_envelopes_df(
            spark,
            [
                make_message(
                    100 + day,
                    make_sale_record_at("TX-1", days=day, hours=1),
                    at(days=day),
                )
                for day in (5, 30)
            ],
        )
    )
    job.drain()
    ((scanned_days, plan),) = recorded_scans
    first_day = int(at().timestamp() // 86_400)
    assert (
        {5, 30}
        <= {day - first_day for day in scanned_days}
        <= {3, 4, 5, 6, 7, 28, 29, 30, 31, 32}
    )
    assert re.search(r"PushedFilters: .*In\(_day", plan)
