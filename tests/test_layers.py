"""Test the bronze, silver, unified and gold layers on small inputs. The malformed payloads are synthetic."""

import json
import random
from collections import Counter
from datetime import date

import pytest

from tests.support import (
    NOON,
    at,
    collect_multiset,
    make_bronze_batch,
    make_bronze_stream,
    cell,
    make_sale_record,
    sale,
    sales,
    collect_tuples,
    values,
)
from tillhouse.errors import InputError
from tillhouse.operators import explore, gold
from tillhouse.operators.messages import encode_sales
from tillhouse.operators.silver import (
    EVOLVED_COLUMNS,
    clean_cells,
    clean_messages,
    read_payloads,
)
from tillhouse.operators.unify import (
    deduplicate_sales_unordered,
    union_feeds,
    unify_sales,
)
from tillhouse.schemas import SALE_COLUMNS, SALE_DETAILS, SALE_FIELDS, SILVER_COLUMNS
from tillhouse.settings import FIELD_NAMES_KEY


def test_bronze_stores_every_payload_as_string(spark):
    bronze_df = make_bronze_stream(
        spark, [None, b"", b"caf\xc3\xa9", b"a\x82b\xe2\x82"]
    )
    assert values(bronze_df, "raw_payload") == [None, "", "café", "a\ufffdb\ufffd"]
    assert set(collect_tuples(bronze_df, "_source", "_kafka_timestamp")) == {
        ("STREAMING_KAFKA", NOON)
    }


def test_payload_must_be_single_well_formed_json_object(spark):
    malformed = [
        None,
        "",
        "null",
        "7",
        '"text"',
        "plain",
        '[{"sale_id":"a"}]',
        '{"sale_id":"a","price":1',
        "{'a':1}",
    ]
    malformed += [
        '{"sale_id":"a"} more',
        '{"sale_id":"a"}{}',
        '{"sale_id":"a"},{}',
        '{"sale_id":"a"}}',
    ]
    malformed += [
        '{"sale_id":"a",}',
        '{"sale_id":"a","price":NaN}',
        '{"sale_id":"a","price":01}',
        '{"sale_id":"a\tb"}',
    ]
    parsed_df = read_payloads(make_bronze_stream(spark, [*malformed, " {}\n"]))
    assert values(parsed_df, "readable") == [False] * len(malformed) + [True]
    assert set(collect_tuples(parsed_df, *SALE_FIELDS)) == {(None,) * 8}


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = {
        r'{"quantity": 2, "sale\u005fid": " a\n", "price": 15e-1}': (" a\n", 1.5, 2),
        '{"sale_id": 17, "price": "1.5", "quantity": "2"}': ("17", None, None),
        '{"sale_id": {"k": [1, true]}, "price": 3, "quantity": 2.0}': (
            '{"k":[1,true]}',
            3,
            None,
        ),
        '{"sale_id": "", "price": true, "quantity": 1e0}': ("", None, None),
        '{"sale_id": "a", "price": 1, "quantity": {"n": 1, "n": 2}}': ("a", 1, None),
        '{"SALE_ID": "a", "price": [1], "quantity": 2147483648}': (None, None, None),
        '{"sale_id": "a", "sale_id": "b", "price": 1, "price": "x", "quantity": null, "quantity": 3}': (
            "b",
            None,
            3,
        ),
    }
    parsed_df = read_payloads(make_bronze_stream(spark, cases))
    assert collect_tuples(parsed_df, "sale_id", "price", "quantity") == list(
        cases.values()
    )


def test_silver_requires_sale_id_and_positive_price(spark):
    invalid_prices = [None, "", "0", "-1", "x", "NaN", "Infinity"]
    rows = [
        cell(None),
        cell(""),
        cell("  "),
        cell(" a\t"),
        cell("a"),
        cell("a"),
        *(cell(price=p) for p in invalid_prices),
    ]
    assert values(clean_cells(make_bronze_batch(spark, rows)), "sale_id") == [
        "",
        "a\t",
        "a",
        "a",
    ]

    payloads = [
        make_sale_record(None),
        make_sale_record(""),
        make_sale_record(price="10"),
        make_sale_record(price=0),
        '{"sale_id":"a","price":1e999}',
        "{",
    ]
    assert values(clean_messages(make_bronze_stream(spark, payloads)), "sale_id") == [
        ""
    ]


def test_batch_and_stream_cleaning_match_except_for_empty_strings_and_fractional_quantities(
    spark,
):
    dirty_fields = {
        "sold_at": "soon",
        "customer_id": "",
        "product": " Mug ",
        "category": " kitchen ",
        "channel": None,
    }
    batch_df = clean_cells(
        make_bronze_batch(spark, [cell(**dirty_fields, price="1.005", quantity="-1.9")])
    )
    stream_df = clean_messages(
        make_bronze_stream(
            spark, [make_sale_record(**dirty_fields, price=1.005, quantity=1.9)]
        )
    )
    assert batch_df.dtypes == stream_df.dtypes and batch_df.columns == list(
        SILVER_COLUMNS
    )
    assert collect_tuples(batch_df, *SALE_COLUMNS) == [
        ("TX-1", None, None, "Mug", "KITCHEN", 1.005, -1, -1.01, None)
    ]
    assert collect_tuples(stream_df, *SALE_COLUMNS) == [
        ("TX-1", None, "", "Mug", "KITCHEN", 1.005, None, None, None)
    ]


def test_evolved_schema_fields_are_parsed_when_enabled(spark):
    payloads = [
        make_sale_record(coupon=" TEN ", shipping={"method": "post", "fee": 4}),
        make_sale_record(coupon=5, shipping={"fee": "4", "method": None}),
        {"shipping": ["post"]} | make_sale_record(),
        {"shipping": ""} | make_sale_record(),
    ]
    evolved_df = clean_messages(make_bronze_stream(spark, payloads), added_members=True)
    expected = [
        (" TEN ", "post", 4, 20),
        ("5", None, None, 20),
        (None, None, None, 20),
        (None, None, None, 20),
    ]
    assert collect_tuples(evolved_df, *EVOLVED_COLUMNS, "line_total") == expected


@pytest.mark.parametrize(
    "names",
    [SALE_FIELDS, ("no", "when", "who", "what", "kind", "unit cost", "n", "via")],
)
def test_encoded_sales_round_trip(spark, configure, names):
    configure(FIELD_NAMES_KEY, ",".join(names))
    sales_df = sales(
        spark,
        [
            sale(product='12" \\ 限定\n🌿'),
            sale("", sold_at=None, quantity=None, line_total=None),
        ],
    )
    payloads = values(encode_sales(sales_df), "value")
    assert tuple(json.loads(payloads[0])) == names and b"\n" not in payloads[0]
    assert collect_multiset(
        clean_messages(make_bronze_stream(spark, payloads)), *SALE_COLUMNS
    ) == collect_multiset(sales_df, *SALE_COLUMNS)


@pytest.fixture(scope="module")
def rivals():
    rng = random.Random(2)
    choices = {
        "_source": ["BATCH_CSV", "STREAMING_KAFKA"],
        "sold_at": [None, NOON, at(days=1)],
        "customer_id": [None, "", "b"],
        "product": [None, "Z", "a", "\uffee", "🌿"],
        "quantity": [None, -1, 1],
    }
    sale_ids = ["", "a", "A", *map(str, range(60))]
    return [
        sale(rng.choice(sale_ids), **{k: rng.choice(v) for k, v in choices.items()})
        for _ in range(600)
    ]


def test_deduplication_keeps_first_row_by_source_then_detail_columns(spark, rivals):
    def sort_key(row):
        return [
            row["_source"],
            *((row[name] is None, row[name]) for name in SALE_DETAILS),
        ]

    first_row_by_id = {
        row["sale_id"]: row for row in sorted(rivals, key=sort_key, reverse=True)
    }
    expected = Counter(
        tuple(row[name] for name in SILVER_COLUMNS) for row in first_row_by_id.values()
    )
    reordered_df = (
        sales(spark, rivals[::-1]).select(*reversed(SILVER_COLUMNS)).repartition(5)
    )
    assert (
        collect_multiset(unify_sales(sales(spark, rivals[:200]), reordered_df))
        == expected
    )


def test_unordered_deduplication_keeps_one_input_row_per_id(spark, rivals):
    deduplicated_rows = collect_tuples(
        deduplicate_sales_unordered(sales(spark, rivals))
    )
    assert set(deduplicated_rows) <= set(collect_tuples(sales(spark, rivals)))
    assert sorted(row[0] for row in deduplicated_rows) == sorted(
        {row["sale_id"] for row in rivals}
    )


def test_union_feeds_rejects_mismatched_columns(spark):
    with pytest.raises(InputError, match="channel"):
        union_feeds(sales(spark, []), sales(spark, []).drop("channel"))


def test_marts_ignore_null_measures_and_keep_null_groups(spark):
    rows = [
        sale("a", unit_price=1.0, quantity=1, line_total=1.0),
        sale("b", unit_price=1.01, quantity=1, line_total=1.01),
        sale("c", unit_price=7.0, quantity=None, line_total=None),
        sale(
            "d",
            category=None,
            sold_at=None,
            channel=None,
            quantity=None,
            line_total=None,
        ),
        sale("e", category="", sold_at=at(hours=12), quantity=-1, line_total=-10.0),
    ]
    assert collect_tuples(
        gold.sort_by_date_desc(gold.build_daily_summary(sales(spark, rows)))
    ) == [
        (date(2025, 3, 11), "", 1, -1, -10.0, -10.0),
        (date(2025, 3, 10), "KITCHEN", 3, 2, 2.01, 1.01),
        (None, None, 1, None, None, None),
    ]
    channel_df = gold.sort_by_revenue_desc(
        gold.build_channel_performance(sales(spark, rows))
    )
    assert collect_tuples(channel_df) == [
        ("WEB", "KITCHEN", 3, 2.01, 3),
        ("WEB", "", 1, -10, 10),
        (None, None, 1, None, 10),
    ]
    assert set(collect_tuples(gold.revenue_per_channel(channel_df))) == {
        ("WEB", -7.99),
        (None, None),
    }


def test_marts_can_count_distinct_ids_before_deduplication(spark):
    duplicated_df = sales(spark, [sale(), sale(), sale("other")])
    assert values(
        gold.build_daily_summary(duplicated_df, ids_repeat=True), "order_count"
    ) == [2]
    assert values(
        gold.build_channel_performance(duplicated_df, ids_repeat=True), "order_count"
    ) == [2]


def test_listings_apply_sort_order_and_limit(spark):
    sales_df = sales(
        spark,
        [
            sale("TX-200"),
            sale("TX-1000"),
            sale("tx-1", sold_at=None),
            sale("", sold_at=at(days=9999)),
        ],
    )
    latest_df = explore.most_recent(sales_df, 3)
    assert collect_tuples(latest_df, "place", "sale_id", "total_sales") == [
        (1, "", 4),
        (2, "TX-1000", 4),
        (3, "TX-200", 4),
    ]
    sorted_df = explore.listed_by_id(sales_df)
    assert collect_tuples(sorted_df, "place", "sale_id") == [
        (1, ""),
        (2, "TX-1000"),
        (3, "TX-200"),
        (4, "tx-1"),
    ]
    assert collect_multiset(explore.preview(sales_df, 2)).total() == 2


def test_most_recent_counts_total_sales_across_all_partitions(spark):
    sales_df = sales(
        spark, [sale(f"TX-{n}", sold_at=at(minutes=n)) for n in range(200)]
    ).repartition(5)
    assert collect_tuples(
        explore.most_recent(sales_df, 2), "sale_id", "total_sales"
    ) == [("TX-199", 200), ("TX-198", 200)]
    assert (
        explore.most_recent(sales_df, 0).collect()
        == explore.most_recent(sales_df.filter("sale_id = ''")).collect()
        == []
    )
