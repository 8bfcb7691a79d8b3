from datetime import date

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import TimestampNTZType

from tallyhouse import periods
from tallyhouse.functions import bitmaps, slots, text
from tallyhouse.functions.sql import literal
from tallyhouse.functions.tiers import TierThresholds
from tests.samples import january


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_fn, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return apply_to_values


def test_tier_thresholds_are_exclusive_and_order_independent(evaluate):
    tiers = TierThresholds({"good": 15, "star": 20, "average": 10}, otherwise="bad")
    cases = {20.1: "star", 20.0: "good", 15.0: "average", 10.0: "bad", None: "bad"}
    assert evaluate(tiers.classify, "float", cases) == list(cases.values())


def test_clock_minutes_parses_only_valid_formats(evaluate):
    valid_cases = {"34:30": 34.5, "12": 12.0, "29.0:24": 29.4, "0:90": 1.5}
    invalid_inputs = [None, "", "x", "5:", ":5", "1:2:3", " 7", "7\n", "1e1", "-3", "٣"]
    assert evaluate(text.clock_minutes, "string", valid_cases) == list(
        valid_cases.values()
    )
    assert set(evaluate(text.clock_minutes, "string", invalid_inputs)) == {None}


def test_has_marker_is_case_sensitive_and_false_for_null(evaluate):
    matches = evaluate(
        lambda value: text.has_marker(value, "DNP"), "string", [" DNP -", "dnp", None]
    )
    assert matches == [True, False, False]


def test_digits_to_int_parses_only_plain_digits(evaluate):
    cases = {
        " 1998 ": 1998,
        "007": 7,
        "-5": None,
        "1234567890": None,
        "\t1": None,
        "1.0": None,
    }
    assert evaluate(text.digits_to_int, "string", cases) == list(cases.values())


def test_timestamps_format_with_microseconds_even_in_dst_gap(evaluate):
    def format_timestamp(value):
        return text.cast_to_string(value.cast("timestamp_ntz"), TimestampNTZType())

    assert evaluate(
        format_timestamp, "string", ["2023-03-12 02:30:00.25", "2023-01-01", None]
    ) == [
        "2023-03-12 02:30:00.250000",
        "2023-01-01 00:00:00.000000",
        None,
    ]


def test_literal_escapes_quotes_and_backslashes(spark):
    value = "it's a \\ test"
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_dates_to_bitmap_ignores_duplicates_order_and_dates_outside_window(evaluate):
    date_lists = [
        [january(1), january(31), january(30), january(31)],
        [date(2022, 12, 31), date(2022, 11, 28), date(2023, 2, 1)],
        [],
    ]
    actual = evaluate(
        lambda dates: bitmaps.dates_to_bitmap(dates, lit(january(31))),
        "array<date>",
        date_lists,
    )
    assert actual == [0xC0000002, 0, 0]


def test_age_one_day_drops_oldest_day(evaluate):
    assert evaluate(bitmaps.age_one_day, "bigint", [0x80000006, 2]) == [0x40000002, 0]


def test_recent_days_mask_rejects_window_wider_than_bitmap():
    with pytest.raises(ValueError):
        bitmaps.recent_days_mask(33)


def test_set_day_value_pads_array_and_preserves_other_days(evaluate):
    def set_third_day_to_nine(array):
        return slots.set_day_value(array, 3, lit(9), lit(4))

    assert evaluate(set_third_day_to_nine, "array<int>", [None, [1], [1, 2, 3, 4]]) == [
        [0, 0, 9, 0],
        [1, 0, 9, 0],
        [1, 2, 9, 4],
    ]


def test_periods_support_years_and_dates():
    assert periods.span(periods.parse("2021"), 2022) == [2021, 2022]
    assert periods.span(periods.parse("2022-12-31"), january(1)) == [
        date(2022, 12, 31),
        january(1),
    ]
    assert periods.span(2022, 2020) == []
