"""String parsing and formatting. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    rpad,
    split,
    split_part,
    struct,
    substring_index,
    to_json,
    trim,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

_NUMBER_PATTERN = r"[0-9]+(\.[0-9]+)?"
_DURATION_PATTERN = rf"\A{_NUMBER_PATTERN}(:{_NUMBER_PATTERN})?\z"
_SMALL_INTEGER_PATTERN = r"\A[0-9]{1,9}\z"


def has_marker(text: Column, marker: str) -> Column:
    """Return whether `text` contains `marker` (case-sensitive), or false if `text` is null."""
    return coalesce(text.contains(marker), lit(False))


def clock_minutes(clock: Column) -> Column:
    """Parse an `M:S` or `M` duration into minutes. Each part is an unsigned integer or decimal."""
    parts = split(clock, ":")
    minutes = get(parts, 0).try_cast("double")
    seconds = coalesce(get(parts, 1).try_cast("double"), lit(0.0))
    return when(clock.rlike(_DURATION_PATTERN), minutes + seconds / 60)


def digits_to_int(text: Column) -> Column:
    """Parse one to nine ASCII digits as an integer, ignoring leading and trailing spaces."""
    digits = trim(text)
    return when(digits.rlike(_SMALL_INTEGER_PATTERN), digits.try_cast("int"))


def cast_to_string(value: Column, data_type: DataType) -> Column:
    """Cast `value` to a string, always formatting timestamps with six fractional digits.

    Pads the cast result because `date_format` would shift TIMESTAMP_NTZ values that fall in a
    daylight saving gap in the session time zone.
    """
    text = value.cast("string")
    if not isinstance(data_type, TimestampNTZType | TimestampType):
        return text
    fraction = split_part(text, lit("."), lit(2))
    return concat(substring_index(text, ".", 1), lit("."), rpad(fraction, 6, "0"))


def columns_to_json(*columns: str) -> Column:
    """Serialize columns to a JSON object, preserving nulls and microsecond precision."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return to_json(struct(*columns), options)
