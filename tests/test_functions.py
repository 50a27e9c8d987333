from datetime import date
from decimal import Decimal

import pytest

from tillhouse.functions.dates import from_date_key, to_date_key, calendar_month_diff
from tillhouse.functions.numbers import fraction_sort_key, ratio, rounded_ratio
from tillhouse.functions.text import hash_columns, parse
from tillhouse.schema import MONEY, SCORE
from tillhouse.sources.literals import calendar, literal_table

# Synthetic staged values, including malformed ones, mapped to their expected parsed values.
PARSE_CASES = {
    "int": {
        " +007 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        "1\n": None,
        "٣": None,
        "": None,
    },
    MONEY: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 50: Decimal("1.00"),
        "9999999999.994": Decimal("9999999999.99"),
        **dict.fromkeys(
            ["9999999999.995", "1e3", "1.", ".5", "\t1", "1,5", "NaN", None]
        ),
    },
    SCORE: {"999.994": Decimal("999.99"), "999.995": None},
    "date": {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
        **dict.fromkeys(
            ["2023-02-29", "0000-01-01", "2024-1-5", "2024", "2024-01-05 10:00"]
        ),
    },
    "boolean": {"1": True, " 1": False, "true": False, "": False, None: False},
    "string": {"": None, " ": " ", "a ": "a "},
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    def evaluate_expression(expression, ddl, rows):
        return [
            row[0]
            for row in literal_table(spark, rows, ddl).selectExpr(expression).collect()
        ]

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield evaluate_expression
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("data_type", PARSE_CASES)
def test_parse_accepts_only_strict_formats(evaluate, data_type):
    rows = [(text,) for text in PARSE_CASES[data_type]]
    assert evaluate(parse("text", data_type), "text string", rows) == list(
        PARSE_CASES[data_type].values()
    )


def test_date_key_round_trips_only_for_valid_calendar_dates(evaluate):
    keys = [
        20200101,
        20240229,
        20301231,
        20230229,
        20241301,
        20240100,
        20191231,
        20310101,
        0,
        -(2**31),
        None,
    ]
    assert (
        evaluate(to_date_key(from_date_key("key")), "key int", [(key,) for key in keys])
        == keys[:3] + [None] * 8
    )


def test_calendar_month_diff_ignores_day_of_month(evaluate):
    date_pairs = [
        (start, date(2025, 1, 1))
        for start in (date(2024, 12, 31), date(2025, 1, 31), date(2025, 3, 1))
    ]
    assert evaluate(calendar_month_diff("a", "b"), "a date, b date", date_pairs) == [
        1,
        0,
        -2,
    ]


def test_ratios_round_half_up_once_and_return_null_for_zero_denominator(evaluate):
    rows = [
        (Decimal("0.05"), 2),
        (Decimal("-0.05"), 2),
        (Decimal("49999999999.99"), 10**13),
        (Decimal(1), 0),
    ]
    ddl = "a decimal(22,2), n bigint"
    assert evaluate(rounded_ratio("a", "n", MONEY), ddl, rows) == [
        Decimal("0.03"),
        Decimal("-0.03"),
        0,
        None,
    ]
    assert evaluate(ratio("a", "n"), ddl, rows[::3]) == [0.025, None]


def test_fraction_sort_key_preserves_order_beyond_double_precision(evaluate):
    big = 10**23
    rows = [
        tuple(map(Decimal, row))
        for row in [(big - 2, big - 1), (big - 1, big), (1, 3), (big, 3 * big), (1, 0)]
    ]
    keys = evaluate(
        fraction_sort_key("a", "b"), "a decimal(25,0), b decimal(25,0)", rows
    )
    assert keys[2] == keys[3] < keys[0] < keys[1]
    assert keys[4] is None


def test_hash_columns_respects_field_boundaries_and_treats_null_as_empty(evaluate):
    rows = [("a", None), ("a", ""), ("", "a"), ("a:0", ""), ("a", "0:")]
    digests = [
        bytes(value)
        for value in evaluate(hash_columns("xy"), "x string, y string", rows)
    ]
    assert digests[0] == digests[1] and len(set(digests)) == 4


def test_calendar_covers_any_range_with_iso_weeks(spark):
    assert [
        tuple(day)
        for day in calendar(spark, date(2021, 1, 3), date(2021, 1, 4)).collect()
    ] == [
        (20210103, date(2021, 1, 3), 2021, 1, 1, "January", 53, 3, "Sunday", True),
        (20210104, date(2021, 1, 4), 2021, 1, 1, "January", 1, 4, "Monday", False),
    ]
