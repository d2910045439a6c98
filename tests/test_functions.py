import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest
from pyspark.sql.functions import count

from tests.support import NOON, at, evaluate_column_function, make_df, collect_tuples
from tillhouse.functions import money
from tillhouse.functions.csv_lines import split_fields
from tillhouse.functions.numbers import parse_number, parse_quantity
from tillhouse.functions.text import clean_label, visual_form
from tillhouse.functions.times import format_time, parse_time, utc_date, utc_month


def check(spark, function, cases, schema="x string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(spark, function, cases, schema),
                strict=True,
            )
        )
        == cases
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        "1.5": 1.5,
        " +2 ": 2,
        "-.5": -0.5,
        "5.": 5,
        "1034e-2": 10.34,
        "1E3": 1000,
    }
    invalid_inputs = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "12,50",
        "$1",
        "1\t",
        "1\n",
        "1 2",
        "٣",
        ".",
        None,
    ]
    check(spark, parse_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_quantity_truncates_toward_zero_within_int32_range(spark):
    valid_cases = {
        "2.9": 2,
        "-1.5": -1,
        "0": 0,
        "1e2": 100,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    check(
        spark,
        parse_quantity,
        valid_cases | dict.fromkeys(["2147483648", "-2147483649", "two"]),
    )


def test_parse_time_defaults_to_utc_and_rejects_invalid_timestamps(spark):
    valid_cases = {
        " 2025-03-10 12:00:00 ": NOON,
        "2025-03-10T12:00:00Z": NOON,
        "2025-03-10T09:00:00-03:00": NOON,
        "2025-03-10 12:00:00.1234567891": at(microseconds=123456),
        "2025-03-10": at(hours=-12),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    }
    invalid_inputs = [
        "2025-02-30",
        "2025",
        "2025-3-1",
        "10/03/2025 12:00",
        "2025-03-10 12:00",
        "2025-03-10 24:00:00",
    ]
    invalid_inputs += [
        "2025-03-10Z",
        "2025-03-10\t",
        "2025-03-10\n",
        "0000-01-01",
        "12:00:00",
        "now",
        "",
        None,
    ]
    check(spark, parse_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_date_functions_use_utc(spark):
    month_start = datetime(2025, 4, 1, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
    check(
        spark,
        utc_date,
        {month_start: date(2025, 4, 1), before_epoch: date(1969, 12, 31), None: None},
        "x timestamp",
    )
    check(
        spark,
        utc_month,
        {month_start: date(2025, 4, 1), before_epoch: date(1969, 12, 1)},
        "x timestamp",
    )
    check(
        spark,
        format_time,
        {month_start: "2025-04-01 00:00:00", before_epoch: "1969-12-31 23:59:59"},
        "x timestamp",
    )


def test_clean_label_trims_only_spaces_and_visual_form_normalizes_unicode(spark):
    check(
        spark,
        clean_label,
        {
            " größe ": "GRÖSSE",
            "web\t": "WEB\t",
            "de\u0301cor\xa0": "DE\u0301COR\xa0",
            None: None,
        },
    )
    check(
        spark,
        visual_form,
        {"DE\u0301COR\xa0": "DÉCOR", "\tＷＥＢ\r\n": "WEB", "A B": "A B"},
    )


def test_line_totals_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    line_items = [
        (rng.randint(1, 10**7) / 10 ** rng.randint(0, 4), rng.randint(-50, 50))
        for _ in range(3000)
    ]
    line_items += [
        (1.005, 1),
        (1.005, -1),
        (0.145, 3),
        (1.0049999999999997, 1),
        (99.99, 2**31 - 1),
        (1e-30, 5),
    ]
    line_items += [
        (1_000_000_000.005, 3),
        (123_456_789_012.345, -7),
        (99999.99, 2_000_000_001),
    ]
    cent = Decimal("0.01")
    expected = {
        (p, q): float((Decimal(repr(p)) * q).quantize(cent, ROUND_HALF_UP))
        for p, q in line_items
    }
    check(
        spark,
        money.line_total,
        expected | {(1.5, None): None, (1e300, 2): 2e300},
        "price double, quantity int",
    )


def test_totals_and_means_are_exact(spark):
    groups = {
        "tenths": [0.1] * 1000,
        "tie": [1.0, 1.01],
        "negative tie": [-1.0, -1.01, None],
        "none": [None],
    }
    groups |= {
        "huge": [1e30, 3e30],
        "large tie": [1e13, 0.01],
        "just below a tie": [0.01] * 20_000 + [0.0] * 20_001,
    }
    cancellation_groups = {
        f"order {n}": list(amounts)
        for n, amounts in enumerate(permutations([199999980e6, 0.01, -199999980e6]))
    }
    groups |= cancellation_groups | {"beyond decimals": [1e40, 0.03, -1e40]}
    amounts_df = make_df(
        spark,
        [(name, x) for name, amounts in groups.items() for x in amounts],
        "name string, x double",
    )
    mean_exprs = (
        money.mean(money.add(money.tally("x", scale)), count("x"))
        for scale in (2, money.PRICE_SCALE)
    )
    aggregated_df = amounts_df.groupBy("name").agg(
        money.total("x"), money.sum_or_zero("x"), *mean_exprs
    )
    assert {
        name: tuple(metrics) for name, *metrics in collect_tuples(aggregated_df)
    } == {
        "tenths": (100.0, 100.0, 0.1, 0.1),
        "tie": (2.01, 2.01, 1.01, 1.01),
        "negative tie": (-2.01, -2.01, -1.01, -1.01),
        "none": (None, 0.0, None, None),
        "large tie": (
            10000000000000.01,
            10000000000000.01,
            5000000000000.01,
            5000000000000.01,
        ),
        "just below a tie": (200.0, 200.0, 0.0, 0.0),
        "beyond decimals": (0.03, 0.03, 0.01, 0.01),
        **dict.fromkeys(cancellation_groups, (0.01, 0.01, 0.0, 0.0)),
        "huge": pytest.approx((4e30, 4e30, 2e30, 2e30)),
    }


def test_csv_lines_split_into_any_number_of_fields(spark):
    cases = {
        "a": ["a"],
        ', a ,"",': [None, " a ", None, None],
        r'"12\", red","back\\","c:\d",e\f': ['12", red', "back\\", r"c:\d", r"e\f"],
    }
    check(spark, split_fields, cases)
