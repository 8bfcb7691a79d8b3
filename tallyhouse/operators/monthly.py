"""Reduced fact tables: one row per key and month, with arrays that hold one slot per day."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    date_add,
    expr,
    greatest,
    lit,
    posexplode,
    size,
    trunc,
    when,
    zip_with,
)

from tallyhouse.functions.slots import (
    build_month_array,
    resize_array,
    count_days_through,
    set_day_value,
)
from tallyhouse.functions.sql import quoted
from tallyhouse.operators.constraints import enforce_constraints
from tallyhouse.operators.joins import new, old, join_old_and_new, split_by_bloom_filter

# The last day included in the arrays. None means each array covers its full month.
LastDay = date | Column | None


@dataclass(frozen=True)
class Measure:
    """An `array` column of daily sums of `amount`, or daily row counts if `amount` is not set.

    With `presence`, a slot holds 1 for any positive total.
    """

    array: str
    slot_type: str = "bigint"
    amount: str | None = None
    presence: bool = False

    def total(self, day: int) -> str:
        """Return the SQL aggregate expression for the rows whose `_day` equals `day`."""
        if self.amount:
            agg_sql = f"sum(if(_day = {day}, coalesce({quoted(self.amount)}, 0), 0))"
        else:
            agg_sql = f"count(if(_day = {day}, 1, NULL))"
        return f"{agg_sql} > 0" if self.presence else agg_sql

    def typed(self, totals: Column) -> Column:
        """Cast an array of totals to this measure's type and alias it to the measure's name."""
        return totals.cast(f"array<{self.slot_type}>").alias(self.array)


@dataclass(frozen=True)
class MonthlyArrays:
    """Builds monthly arrays from rows with the `keys`, a `date` and the measures' amount columns.

    The input may have any grain down to single events: it is pre-aggregated before the shuffle
    into one fixed-size row per key and month. Inactive days hold 0, and values are indexed by
    date, so a repeated or skipped load cannot shift later slots.
    """

    keys: tuple[str, ...]
    measures: tuple[Measure, ...]

    def build(
        self, rows: DataFrame, end_date: LastDay = None, extra: Sequence[Column] = ()
    ) -> DataFrame:
        """Build the arrays and any `extra` aggregates for each key and month that has rows."""
        if end_date is not None:
            rows = rows.filter(col("date") <= lit(end_date))
        length = count_days_through(col("month_start"), lit(end_date))
        arrays = (
            measure.typed(build_month_array(measure.total, length))
            for measure in self.measures
        )
        return self._by_month(rows).agg(*arrays, *extra)

    def step(
        self,
        existing_df: DataFrame,
        rows: DataFrame,
        day: date,
        end_date: date,
        colocate: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Merge the `rows` of `day` into that month's existing arrays and return the whole month.

        The day's slot is set for every key, and new keys are zero-filled elsewhere. `end_date` is
        the latest loaded day, which is after `day` when an earlier day is reloaded. `colocate` can
        co-partition the daily totals with `existing_df` to avoid shuffling the existing rows.
        """
        totals_df = self._by_month(rows.filter(col("date") == day)).agg(
            *(
                expr(measure.total(day.day))
                .cast(measure.slot_type)
                .alias(measure.array)
                for measure in self.measures
            )
        )
        month_start = lit(day.replace(day=1))
        length = count_days_through(month_start, lit(end_date))
        arrays = (
            measure.typed(
                set_day_value(old(measure.array), day.day, new(measure.array), length)
            )
            for measure in self.measures
        )
        joined_df = join_old_and_new(existing_df, colocate(totals_df), self.keys)
        return joined_df.select(*self.keys, month_start.alias("month_start"), *arrays)

    def merge_counts(
        self, existing_df: DataFrame, updates_df: DataFrame, end_date: LastDay
    ) -> DataFrame:
        """Merge in `updates_df`, which has recomputed totals for some days and 0 for the rest.

        Counts never decrease, so the larger total is the newer one and the merge is idempotent.
        Keys from both sides are kept, and all arrays are resized to `end_date`. Additional columns
        of `updates_df` are passed through.
        """
        return self._combined(
            existing_df, updates_df, end_date, lambda x, y: greatest(x, y)
        )

    def add_counts(self, existing_df: DataFrame, increments: DataFrame) -> DataFrame:
        """Sum both sides element-wise into full-month arrays, keeping keys from either side."""
        return self._combined(existing_df, increments, None, lambda x, y: x + y)

    def split_by_activity(
        self, existing_df: DataFrame, rows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split `existing_df` into arrays whose key and month may occur in `rows`, and the rest."""
        activity_df = rows.withColumn("month_start", trunc("date", "month"))
        return split_by_bloom_filter(
            existing_df, activity_df, [*self.keys, "month_start"]
        )

    def extend(self, existing_df: DataFrame, end_date: LastDay) -> DataFrame:
        """Resize the existing arrays to `end_date`, padding with zeros."""
        length = count_days_through(col("month_start"), lit(end_date))

        def pad_array(measure: Measure) -> Column:
            array = col(measure.array)
            resized = measure.typed(resize_array(array, length))
            return when(size(array) == length, array).otherwise(resized)

        return existing_df.withColumns(
            {measure.array: pad_array(measure) for measure in self.measures}
        )

    def cut_back(self, existing_df: DataFrame, day: date) -> DataFrame:
        """Truncate the arrays after `day` and drop rows with no remaining activity."""
        length = count_days_through(col("month_start"), lit(day))
        arrays = {
            measure.array: F.slice(measure.array, 1, length)
            for measure in self.measures
        }
        truncated_df = existing_df.filter(col("month_start") <= day).withColumns(arrays)
        return truncated_df.filter(array_max(self.measures[0].array) > 0)

    def _combined(
        self,
        existing_df: DataFrame,
        incoming_df: DataFrame,
        end_date: LastDay,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        length = count_days_through(col("month_start"), lit(end_date))

        def merge_array(array_col: str) -> Column:
            old_array = resize_array(old(array_col), length)
            return coalesce(zip_with(old_array, new(array_col), combine), old_array)

        keys = [*self.keys, "month_start"]
        arrays = {
            measure.array: measure.typed(merge_array(measure.array))
            for measure in self.measures
        }
        extra_cols = (
            new(name).alias(name)
            for name in incoming_df.columns
            if name not in (*keys, *arrays)
        )
        return join_old_and_new(existing_df, incoming_df, keys).select(
            *keys, *arrays.values(), *extra_cols
        )

    def _by_month(self, rows: DataFrame) -> GroupedData:
        dated_df = rows.withColumns(
            {"month_start": trunc("date", "month"), "_day": F.day("date")}
        )
        return dated_df.groupBy(*self.keys, "month_start")


def sum_slots(df: DataFrame, keys: Sequence[str], array_col: str) -> DataFrame:
    """Sum arrays element-wise per key and month. Arrays in a group must have the same length."""
    group_cols = [*keys, "month_start"]
    min_length = F.min(size(array_col))
    max_length = F.max(size(array_col))
    totals_df = df.groupBy(*group_cols).agg(
        build_month_array(
            lambda day: f"sum(get({quoted(array_col)}, {day - 1}))", max_length
        ).alias(array_col),
        (min_length != max_length).alias("_ragged"),
    )
    return enforce_constraints(
        totals_df, {"arrays of different lengths": "_ragged"}, group_cols
    ).drop("_ragged")


def explode_to_daily(df: DataFrame, keys: Sequence[str], array_col: str) -> DataFrame:
    """Explode monthly arrays into one row per day, with `month_start`, `date` and `value`."""
    exploded_df = df.select(
        *keys, "month_start", posexplode(array_col).alias("_offset", "value")
    )
    day = date_add("month_start", col("_offset"))
    return exploded_df.select(*keys, "month_start", day.alias("date"), "value")
