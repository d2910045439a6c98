"""Tests for the data quality reports on small inputs. The malformed payloads are synthetic."""

from collections import Counter

from tests.support import (
    format_timestamp,
    at,
    collect_multiset,
    make_bronze_batch,
    make_bronze_stream,
    cell,
    make_envelopes_df,
    make_df,
    make_message,
    make_sale_record,
    sale,
    sales,
    collect_tuples,
)
from tillhouse.operators import delivery, profiling, reconciliation, validation
from tillhouse.operators.bronze import messages_to_bronze

STREAM_SOURCE_FIELDS = {"_source": "STREAMING_KAFKA"}


def test_rejected_records_keep_raw_data_and_first_failure_reason(spark):
    rows = [cell(), cell(None, price="x"), cell(" a", price="NaN"), cell(price="0")]
    payloads = [
        make_sale_record(),
        "[]",
        "{}",
        make_sale_record(price="1"),
        '{"sale_id":"a","price":-1e999}',
        make_sale_record(price=-1),
    ]
    rejected_df = validation.find_rejected_records(
        make_bronze_batch(spark, rows), make_bronze_stream(spark, payloads)
    )
    batch_rejections = dict(
        collect_tuples(rejected_df.filter("topic IS NULL"), "reason", "raw_cells")
    )
    assert batch_rejections == {
        "missing_id": rows[1],
        "missing_price": rows[2],
        "price_not_positive": rows[3],
    }
    reasons = [
        "unreadable",
        "missing_id",
        "missing_price",
        "missing_price",
        "price_not_positive",
    ]
    assert sorted(
        collect_tuples(
            rejected_df.filter("raw_payload IS NOT NULL"), "msg_offset", "reason"
        )
    ) == [*enumerate(reasons, 1)]


def test_unparseable_values_exclude_missing_values_and_unchecked_records(spark):
    rows = [
        cell(sold_at=" ", price="x", quantity="3e9"),
        cell(price="x", quantity=""),
        cell(None, price="unchecked"),
    ]
    payloads = [
        make_sale_record(sold_at=""),
        make_sale_record(sold_at=None),
        make_sale_record(sold_at="unchecked", price=0),
    ]
    assert set(
        collect_tuples(
            validation.find_unparseable_values(
                make_bronze_batch(spark, rows), make_bronze_stream(spark, payloads)
            )
        )
    ) == {
        ("BATCH_CSV", "sold_at", " ", 1),
        ("BATCH_CSV", "price", "x", 2),
        ("BATCH_CSV", "quantity", "3e9", 1),
        ("STREAMING_KAFKA", "sold_at", "", 1),
    }


def test_empty_feed_is_included_in_reconciliation_and_profile(spark):
    batch_df = make_bronze_batch(
        spark, [cell(product=name) for name in ("", None, "  ", " 🌿🌿", "a\t", "a\t")]
    )
    silver_df = sales(spark, [sale(), sale()])
    empty_stream_df = make_bronze_stream(spark, [])
    assert sorted(
        collect_tuples(
            reconciliation.reconcile_layers(
                batch_df, empty_stream_df, silver_df, silver_df.limit(1)
            )
        )
    ) == [
        ("BATCH_CSV", 6, 4, 2, 1, 1, 40, 20),
        ("STREAMING_KAFKA", 0, 0, 0, 0, 0, 0, 0),
    ]
    profile = collect_tuples(profiling.profile_fields(batch_df, empty_stream_df))
    assert len(profile) == 14
    assert ("BATCH_CSV", "product", 6, 2, 1, 1, 3, 3) in profile
    assert ("STREAMING_KAFKA", "product", 0, 0, 0, 0, 0, None) in profile


def test_duplicate_id_report_distinguishes_duplicates_from_id_collisions(spark):
    duplicates = [
        sale("copy", product=None),
        sale("copy", product=None, **STREAM_SOURCE_FIELDS),
    ]
    collisions = [
        sale("", product=None, line_total=1.0),
        sale("", line_total=2.0),
        sale("", product="A", **STREAM_SOURCE_FIELDS),
    ]
    null_totals = [sale("none", quantity=None, line_total=None)] * 2
    report_df = reconciliation.find_duplicate_ids(
        sales(spark, [*duplicates, *collisions, *null_totals, sale("single")])
    )
    assert sorted(collect_tuples(report_df)) == [
        ("", 2, 1, 3, 21),
        ("copy", 1, 1, 1, 20),
        ("none", 2, 0, 1, 0),
    ]


def test_feed_comparison_is_null_safe(spark, either_join):
    batch_df = sales(
        spark,
        [sale("same", product=None), sale("differs", channel=None), sale("booked")],
    )
    stream_df = sales(
        spark,
        [
            sale("same", product=None),
            *[sale("differs", sold_at=None)] * 2,
            sale("streamed"),
        ],
    )
    assert sorted(
        collect_tuples(reconciliation.compare_feeds(batch_df, stream_df))
    ) == [
        ("booked", "batch_only", None, 20, None),
        ("differs", "different", "sold_at,channel", 20, 20),
        ("same", "equal", "", 20, 20),
        ("streamed", "stream_only", None, None, 20),
    ]
    assert (
        collect_tuples(
            reconciliation.find_booking_conflicts(stream_df, batch_df), "sale_id"
        )
        == [("differs",)] * 2
    )


def test_payload_field_types_are_inferred_from_json_literals(spark):
    payloads = [
        r'{"a": "1", "a": 1, "\u0062\"": "\\", "": 2.0, "huge": 123456789012345678901234567890123456789012}',
        '{"price": "{}", "e": 1e2, "far": 1e999, "t": false, "n": null, "l": ["x"], "o": {"inner": 1}, "a": -0}',
        '[{"in_array": 1}]',
        '{"cut": 1',
    ]
    fields = collect_tuples(
        profiling.payload_members(make_bronze_stream(spark, payloads))
    )
    assert sorted(
        (name, json_type, count) for name, json_type, count, *_ in fields
    ) == [
        ("", "decimal", 1),
        ("a", "integer", 2),
        ('b"', "string", 1),
        ("e", "decimal", 1),
        ("far", "decimal", 1),
        ("huge", "integer", 1),
        ("l", "array", 1),
        ("n", "null", 1),
        ("o", "object", 1),
        ("price", "string", 1),
        ("t", "boolean", 1),
    ]
    assert [name for name, *_, in_schema in fields if in_schema] == ["price"]


def test_similar_labels_map_to_most_frequent_spelling(spark):
    labels = ["ＷＥＢ", "ＷＥＢ", "WEB\t", "WEB\t", "WEB", "SHOP", None]
    report_df = profiling.find_similar_labels(
        sales(spark, [sale(channel=label, category="WEB") for label in labels])
    )
    label_counts = {"WEB": 1, "WEB\t": 2, "ＷＥＢ": 2}
    assert sorted(collect_tuples(report_df)) == [
        ("channel", label, "WEB\t", count) for label, count in label_counts.items()
    ]


def test_single_value_widens_inferred_column_type(spark):
    header = "small,large,real,time,text,,unused"
    lines = [
        "",
        header,
        ' 1 ,1,1,2025-03-10,1,"1,5"',
        header,
        "-2,3000000000,1e40,2025-03-10T12:00:00Z,NaN,,,surplus",
    ]
    rows = [("a.csv", line_no, line) for line_no, line in enumerate(lines)] + [
        ("b.csv", 5, "only")
    ]
    inferred_df = profiling.infer_column_types(
        make_df(spark, rows, "file_name string, line_no bigint, line_text string")
    )
    assert sorted(collect_tuples(inferred_df)) == [
        ("a.csv", 1, "small", "int", 2),
        ("a.csv", 2, "large", "bigint", 2),
        ("a.csv", 3, "real", "double", 2),
        ("a.csv", 4, "time", "timestamp", 2),
        ("a.csv", 5, "text", "string", 2),
        ("a.csv", 6, None, "string", 1),
        ("a.csv", 7, "unused", "string", 0),
        ("b.csv", 1, "only", "string", 0),
    ]


def test_offset_gaps_are_found_within_and_across_blocks(spark):
    offsets = [3, 4, 6, 7, 8, 9, 30, 2**40]
    rows = [
        make_message(offset, None, at(seconds=-index))
        for index, offset in enumerate(offsets)
    ]
    bronze_df = messages_to_bronze(
        make_envelopes_df(spark, [*rows, make_message(5, None, partition=1)])
    )
    assert sorted(
        collect_tuples(delivery.missing_offset_ranges(bronze_df, block_bits=2))
    ) == [
        ("sales", 0, 5, 5, 1, at(seconds=-1), at(seconds=-2)),
        ("sales", 0, 10, 29, 20, at(seconds=-5), at(seconds=-6)),
        ("sales", 0, 31, 2**40 - 1, 2**40 - 31, at(seconds=-6), at(seconds=-7)),
    ]
    coverage = collect_tuples(
        delivery.compute_offset_coverage(bronze_df), "msg_partition", "missing_offsets"
    )
    assert dict(coverage) == {0: 2**40 - 10, 1: 0}


def test_lateness_band_upper_bounds_are_exclusive(spark):
    delays = [-0.000001, 0, 59.999999, 60, 3600, 86_400, 604_800]
    payloads = [
        make_sale_record(sold_at=format_timestamp(at(seconds=-delay)))
        for delay in delays
    ] + [make_sale_record(sold_at=None), "{"]
    expected_counts = {
        "early": 1,
        "minute": 2,
        "hour": 1,
        "day": 1,
        "week": 1,
        "older": 1,
        "unknown": 1,
    }
    report_df = delivery.lateness_by_day(make_bronze_stream(spark, payloads))
    assert collect_multiset(report_df, "band", "message_count") == Counter(
        expected_counts.items()
    )
