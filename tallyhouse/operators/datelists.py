"""Date lists: one row per key and snapshot date with all the key's active dates, newest first."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    map_from_entries,
    max_by,
    reverse,
    sequence,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions import bitmaps
from tallyhouse.operators.joins import new, old, join_old_and_new
from tallyhouse.operators.spans import valid_until


@dataclass(frozen=True)
class DateList:
    """Builds date-list snapshots from daily input with one row per key and active `date`.

    List length is therefore bounded by the number of days, regardless of event volume. Each column
    in `counts` becomes an array aligned with `dates`. Each column in `attributes` takes its latest
    non-null value. `step`, `snapshot` and `snapshots` produce the same rows for a given day.
    """

    keys: tuple[str, ...]
    dates: str
    counts: tuple[str, ...] = ()
    attributes: tuple[str, ...] = ()

    period: ClassVar[str] = "date"

    def step(self, previous: DataFrame, daily: DataFrame, day: date) -> DataFrame:
        """Compute the snapshot for `day` from the previous one, carrying inactive keys forward."""

        def prepend_value(value_col: str, array_col: str) -> Column:
            head = when(isnotnull("new"), array(new(value_col)))
            return coalesce(concat(head, old(array_col)), head, old(array_col)).alias(
                array_col
            )

        return join_old_and_new(
            previous, daily.filter(col("date") == day), self.keys
        ).select(
            *self.keys,
            *(coalesce(new(name), old(name)).alias(name) for name in self.attributes),
            *(prepend_value(name, name) for name in self.counts),
            prepend_value("date", self.dates),
            lit(day).alias("date"),
        )

    def collect(self, daily: DataFrame) -> DataFrame:
        """Collect all daily rows into lists, one row per key, without a snapshot date."""
        attributes = [
            max_by(name, when(col(name).isNotNull(), col("date"))).alias(name)
            for name in self.attributes
        ]
        # Partial aggregation would not reduce shuffle size, so repartition first and collect once.
        return (
            daily.repartition(*self.keys)
            .groupBy(*self.keys)
            .agg(
                *attributes,
                *self._lists(lambda day: sort_array(collect_list(day), False)),
            )
        )

    def snapshot(self, daily: DataFrame, day: date) -> DataFrame:
        """Compute the snapshot for `day` from all daily rows up to and including it."""
        return self.collect(daily.filter(col("date") <= day)).withColumn(
            "date", lit(day)
        )

    def snapshots(self, daily: DataFrame, start: date | None, end: date) -> DataFrame:
        """Compute all snapshots from `start` (the earliest date if None) through `end`."""
        window = (
            Window.partitionBy(*self.keys)
            .orderBy("date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        states = daily.filter(col("date") <= end).select(
            *self.keys,
            *(
                last(name, ignorenulls=True).over(window).alias(name)
                for name in self.attributes
            ),
            *self._lists(lambda day: reverse(collect_list(day).over(window))),
            greatest("date", lit(start)).alias("_from"),
            valid_until(self.keys, "date", end).alias("_until"),
        )
        return (
            states.filter(col("_from") <= col("_until"))
            .withColumn("date", explode(sequence("_from", "_until")))
            .drop("_from", "_until")
        )

    def merge(
        self,
        existing: DataFrame,
        daily: DataFrame,
        day: date,
        copartition: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Build the snapshot for `day` by merging daily rows up to that date into `existing`.

        `existing` is a snapshot for `day` or earlier. Counts from `daily` take precedence on
        matching dates, so the merge is idempotent. `copartition` can partition the new lists to
        match `existing`, which avoids shuffling the existing lists.
        """
        joined = join_old_and_new(
            existing, copartition(self.snapshot(daily, day)), self.keys
        )
        merged = joined.withColumn("_days", self._merged_days()).select(
            *self._merged_columns()
        )
        return merged.withColumn("date", lit(day))

    def corrections(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the rows inserted or updated by merging `incoming` date lists into `existing`.

        Incoming dates can be arbitrarily old, and their counts take precedence on matching dates.
        The result includes `added_dates` and an `is_new` flag for new keys. Merging the same lists
        again produces no changes.
        """
        merged = self._merged_days()
        added_dates = array_except(new(self.dates), coalesce(old(self.dates), array()))
        return (
            join_old_and_new(existing, incoming, self.keys)
            .filter(isnotnull("new") & ~merged.eqNullSafe(self._days(old)))
            .withColumn("_days", merged)
            .select(
                *self._merged_columns(),
                sort_array(added_dates, asc=False).alias("added_dates"),
                isnull("old").alias("is_new"),
            )
        )

    def activity_flags(
        self, snapshot: DataFrame, lags: Sequence[int] = (0,)
    ) -> DataFrame:
        """Compute the bitmap and daily, weekly and monthly activity flags per key and lag.

        Lag 0 includes the snapshot day. Lag 1 starts the day before, for use while the snapshot
        day is still incomplete. Lists are converted to bitmaps row by row, without a shuffle.
        """
        bits = bitmaps.drop_recent_days(col("_bits"), col("lag_days"))
        return (
            snapshot.withColumn(
                "_bits", bitmaps.dates_to_bitmap(col(self.dates), col("date"))
            )
            .withColumn("lag_days", explode(lit(list(lags))))
            .select(
                *self.keys,
                *self.attributes,
                "lag_days",
                bits.alias("datelist_int"),
                bitmaps.to_binary_string(bits).alias("datelist"),
                (bits != 0).alias("dim_monthly_active"),
                bitmaps.is_active_within(bits, bitmaps.DAYS_PER_WEEK).alias(
                    "dim_weekly_active"
                ),
                bitmaps.is_active_within(bits, 1).alias("dim_daily_active"),
            )
        )

    def as_map(self, date_lists: DataFrame, map_key: str) -> DataFrame:
        """Aggregate date lists into a map from `map_key` to dates, grouped by the other keys."""
        group_keys = [key for key in self.keys if key != map_key]
        entries = sort_array(collect_list(struct(map_key, self.dates)))
        return date_lists.groupBy(*group_keys).agg(
            map_from_entries(entries).alias(self.dates)
        )

    def _days(self, side: Callable[[str], Column]) -> Column:
        return arrays_zip(
            *(side(name).alias(name) for name in (self.dates, *self.counts))
        )

    def _merged_days(self) -> Column:
        existing = self._days(old)
        incoming = self._days(new)
        dates_col = self.dates
        retained = F.filter(
            existing, lambda day: ~array_contains(new(dates_col), day[dates_col])
        )
        return coalesce(
            sort_array(concat(incoming, retained), asc=False), incoming, existing
        )

    def _merged_columns(self) -> list[Column | str]:
        return [
            *self.keys,
            *(coalesce(new(name), old(name)).alias(name) for name in self.attributes),
            *(col("_days")[name].alias(name) for name in (*self.counts, self.dates)),
        ]

    def _lists(self, collect_desc: Callable[[Column], Column]) -> list[Column]:
        if not self.counts:
            return [collect_desc(col("date")).alias(self.dates)]
        days = collect_desc(struct("date", *self.counts))
        return [
            *(days[name].alias(name) for name in self.counts),
            days["date"].alias(self.dates),
        ]
