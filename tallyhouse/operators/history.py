"""SCD Type 2 history: one version per entity and run of consecutive periods with the same state."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.functions.sql import format_column_list, quoted
from tallyhouse.operators.constraints import enforce_constraints
from tallyhouse.operators.joins import lookup_join, new, old, join_old_and_new
from tallyhouse.periods import Period, shift_period


@dataclass(frozen=True)
class ScdType2:
    """Builds, incrementally updates and queries the history of the `tracked` columns.

    Input states have one row per entity and `period`, which may be an integer or a date.
    A version is valid from `start` to `end` inclusive; an open version ends at the latest period.
    Comparisons are null-safe, and a missing period closes a version.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    period: str
    start: str
    end: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names of the history table."""
        return (*self.keys, *self.tracked, self.start, self.end)

    def streaks(self, states: DataFrame) -> DataFrame:
        """Return each state with its previous values, a 0/1 change flag and the flag's running sum.

        An entity's first state does not count as a change, so streaks are numbered from 0.
        """
        window = self._per_entity(self.period)
        previous_values = {name: lag(name).over(window) for name in self.tracked}
        previous_period = lag(self.period).over(window)
        unchanged = _all_of(
            previous_period + 1 == col(self.period),
            *(value.eqNullSafe(col(name)) for name, value in previous_values.items()),
        )
        flagged_df = states.select(
            *self.keys,
            self.period,
            *(
                column
                for name, value in previous_values.items()
                for column in (col(name), value.alias(f"previous_{name}"))
            ),
            when(previous_period.isNull() | unchanged, 0)
            .otherwise(1)
            .alias("change_indicator"),
        )
        return flagged_df.withColumn(
            "streak_indicator", F.sum("change_indicator").over(window)
        )

    def snapshot(self, states: DataFrame, as_of: Period) -> DataFrame:
        """Build the full history from all states up to and including `as_of`."""
        period = col(self.period)
        return self.from_spans(
            states.filter(period <= as_of).withColumns(
                {self.start: period, self.end: period}
            )
        )

    def from_spans(self, spans: DataFrame) -> DataFrame:
        """Merge an entity's adjacent spans with the same state into versions, using a single sort.

        Only spans that open or close a version are needed: each opening span takes its end from
        the next closing span, which may be the same row.
        """
        window = self._per_entity(self.start)
        state = struct(*self.tracked)
        start = col(self.start)
        end = col(self.end)
        merges_previous = _all_of(
            lag(state).over(window).eqNullSafe(state),
            lag(end).over(window) + 1 == start,
        )
        merges_next = _all_of(
            lead(state).over(window).eqNullSafe(state),
            lead(start).over(window) - 1 == end,
        )
        flagged_df = spans.withColumns(
            {"_opens": ~merges_previous, "_closes": ~merges_next}
        )
        version_end = when(col("_closes"), end).otherwise(lead(end).over(window))
        return (
            flagged_df.filter(col("_opens") | col("_closes"))
            .withColumn(self.end, version_end)
            .filter("_opens")
            .select(*self.columns)
        )

    def step(
        self,
        versions: DataFrame,
        states: DataFrame,
        period: Period,
        overwrite: Sequence[str] = (),
    ) -> DataFrame:
        """Merge the states of `period` into earlier versions and return the history as of `period`.

        An unchanged entity's open version is extended, a changed or new entity gets a new version,
        and an entity with no incoming state keeps its existing versions. Changes to `overwrite`
        columns update the open version in place instead of creating one. Existing data for
        `period` in `versions` is replaced, so the step is idempotent.

        The versions are read and shuffled once, and validation of the result reuses that shuffle.
        """
        previous_period = shift_period(period, -1)
        existing_df = versions.filter(col(self.start) <= previous_period).select(
            *self.columns
        )
        incoming_df = states.filter(col(self.period) == period).select(
            *self.keys, *self.tracked
        )
        has_old = isnotnull("old")
        has_new = isnotnull("new")
        unchanged = _all_of(
            has_old,
            has_new,
            old(self.end) >= previous_period,
            *(
                old(name).eqNullSafe(new(name))
                for name in self.tracked
                if name not in overwrite
            ),
        )
        closed_end = least(old(self.end), lit(previous_period)).alias(self.end)
        closed_row = struct(*map(old, self.tracked), old(self.start), closed_end)
        current_row = struct(
            *map(new, self.tracked),
            when(unchanged, old(self.start)).otherwise(lit(period)).alias(self.start),
            lit(period).alias(self.end),
        )
        output_rows = array(
            when(has_old & ~unchanged, closed_row), when(has_new, current_row)
        )
        return (
            join_old_and_new(existing_df, incoming_df, self.keys, latest_by=self.start)
            .select(*self.keys, inline(output_rows))
            .filter(col(self.start).isNotNull())
        )

    def difference(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Return the versions found on only one side, with `change` set to `removed` or `added`."""
        combined_df = before.select(*self.columns, lit(-1).alias("_side")).unionByName(
            after.select(*self.columns, lit(1).alias("_side"))
        )
        net_count = F.sum("_side")
        change = when(net_count < 0, "removed").when(net_count > 0, "added")
        return (
            combined_df.groupBy(*self.columns)
            .agg(change.alias("change"))
            .dropna(subset="change")
        )

    def state_at(
        self, df: DataFrame, versions: DataFrame, period_col: str
    ) -> DataFrame:
        """Add the tracked values by a point-in-time join on `period_col`, or nulls if unmatched."""
        version = col("_version")
        join_condition = _all_of(
            *(col(key) == version[key] for key in self.keys),
            col(period_col).between(version[self.start], version[self.end]),
        )
        lookup_df = versions.select(struct(*self.columns).alias("_version"))
        return lookup_join(df, lookup_df, join_condition, "left").select(
            *df.columns, *(version[name].alias(name) for name in self.tracked)
        )

    def require_unbroken(self, versions: DataFrame) -> DataFrame:
        """Enforce that each entity's versions have valid ranges with no overlaps or gaps."""
        start, end = quoted(self.start), quoted(self.end)
        previous_end = f"lag({end}) OVER (PARTITION BY {format_column_list(self.keys)} ORDER BY {start})"
        rules = {
            "version ends before it starts": f"{end} < {start}",
            "version overlaps the one before": f"{start} <= {previous_end}",
            "gap before version": f"{start} > {previous_end} + 1",
        }
        return enforce_constraints(versions, rules, self.columns)

    def _per_entity(self, order_by: str) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(order_by)


def _all_of(*conditions: Column) -> Column:
    return reduce(and_, conditions)
