"""Monthly arrays, where element `i` (1-based) holds the value for day `i`.

A month has at most 31 days, so aggregations use one SQL expression per day. Unlike `collect_list`,
these expressions support code generation and need only a fixed-size aggregation buffer.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    concat,
    expr,
    last_day,
    least,
    lit,
    zeroifnull,
)

DAYS_OF_MONTH = range(1, 32)


def build_month_array(sql_for_day: Callable[[int], str], length: Column) -> Column:
    """Build an array of `length` elements, using `sql_for_day` to generate each day's SQL."""
    return F.slice(
        expr(f"array({', '.join(map(sql_for_day, DAYS_OF_MONTH))})"), 1, length
    )


def count_days_through(month_start: Column, end_date: Column) -> Column:
    """Count the days in the month through `end_date`, or the full month if it is null."""
    return F.day(least(last_day(month_start), end_date))


def resize_array(array: Column, length: Column) -> Column:
    """Truncate or zero-pad `array` to `length`. A null array is treated as empty."""
    zeros = array_repeat(lit(0), length)
    return F.slice(concat(coalesce(array, F.array()), zeros), 1, length)


def set_day_value(array: Column, day: int, value: Column, length: Column) -> Column:
    """Zero-pad `array` (empty if null) to `length` and set `day` to `value` (0 if null)."""
    resized = resize_array(array, length)
    before = F.slice(resized, 1, day - 1)
    after = F.slice(resized, day + 1, length - day)
    return concat(before, F.array(zeroifnull(value)), after)
