"""Activity bitmaps: the last 31 days in the low 32 bits of a bigint, latest day in the top bit.

Activity `n` days before the as-of date sets bit `31 - n`. Using a bigint avoids negative values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    datediff,
    lit,
    lpad,
    shiftright,
    when,
)

BITMAP_WIDTH = 32
DAYS_PER_WEEK = 7
MAX_DAYS_PER_MONTH = 31


def recent_days_mask(days: int) -> int:
    """Return a bitmask with the highest `days` bits of the bitmap set."""
    if not 1 <= days <= BITMAP_WIDTH:
        raise ValueError(f"a bitmap spans 1 to {BITMAP_WIDTH} days, not {days}")
    return ((1 << days) - 1) << (BITMAP_WIDTH - days)


def day_bit(day: Column, as_of: Column, days: int = MAX_DAYS_PER_MONTH) -> Column:
    """Return the bit for `day` relative to `as_of`, or 0 if it is outside the last `days` days."""
    days_ago = datediff(as_of, day)
    bit = call_function("shiftright", lit(recent_days_mask(1)), days_ago).bitwiseAND(
        recent_days_mask(days)
    )
    return when(days_ago.between(0, BITMAP_WIDTH - 1), bit).otherwise(0)


def dates_to_bitmap(
    dates: Column, as_of: Column, days: int = MAX_DAYS_PER_MONTH
) -> Column:
    """Encode an array of dates as a bitmap. The array may be unsorted or contain duplicates."""
    empty_bitmap = lit(0).cast("bigint")
    return aggregate(
        dates, empty_bitmap, lambda acc, day: acc.bitwiseOR(day_bit(day, as_of, days))
    )


def age_one_day(bits: Column) -> Column:
    """Advance the bitmap by one inactive day, dropping the oldest day."""
    return shiftright(bits, 1).bitwiseAND(recent_days_mask(MAX_DAYS_PER_MONTH))


def drop_recent_days(bits: Column, days: Column) -> Column:
    """Drop the most recent `days` days, moving the as-of date back by the same amount."""
    return call_function("shiftleft", bits, days).bitwiseAND(
        recent_days_mask(BITMAP_WIDTH)
    )


def is_active_within(bits: Column, days: int) -> Column:
    """Return whether there was any activity in the last `days` days."""
    return bits.bitwiseAND(recent_days_mask(days)) != 0


def to_binary_string(bits: Column) -> Column:
    """Format the bitmap as 32 binary digits, most recent day first."""
    return lpad(F.bin(bits), BITMAP_WIDTH, "0")
