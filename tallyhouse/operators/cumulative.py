"""Cumulative dimensions: one row per entity and period, containing the entity's full history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tallyhouse.functions.sql import quoted
from tallyhouse.operators.constraints import enforce_constraints
from tallyhouse.operators.joins import new, old, join_old_and_new
from tallyhouse.operators.spans import split_by_age, valid_until

_ACTIVITY_AGE_BANDS = {True: (0, 0), False: (1, None)}


@dataclass(frozen=True)
class CumulativeDimension:
    """Builds cumulative dimension snapshots from per-period increments.

    An increment is one row per entity and integer `period`. It contains the `static` attributes,
    that period's entries in the `history` array, and its class `label`. A snapshot has one row
    for every entity seen so far, with

    - the earliest non-null value of each static attribute,
    - all history entries, oldest period first,
    - the latest label,
    - `idle`, the number of periods since the latest increment, and `active`, true if that is 0.

    `step`, `snapshot` and `snapshots` produce the same rows for a period. None deduplicates
    increments: `step` outputs duplicate keys and the others fail.
    """

    keys: tuple[str, ...]
    period: str
    history: str
    label: str
    static: tuple[str, ...] = ()
    idle: str = "idle_periods"
    active: str = "is_active"

    def step(
        self, previous: DataFrame, increments: DataFrame, period: int
    ) -> DataFrame:
        """Compute the snapshot for `period` from the previous one and that period's increments.

        The result has the columns of `previous`, which may be a subset of the snapshot schema.
        """
        incoming = increments.filter(col(self.period) == period)
        is_active = isnotnull("new")
        old_history = old(self.history)
        new_history = new(self.history)
        exprs = {
            **{name: coalesce(old(name), new(name)) for name in self.static},
            self.history: coalesce(
                concat(old_history, new_history), old_history, new_history
            ),
            self.label: when(is_active, new(self.label)).otherwise(old(self.label)),
            self.idle: when(is_active, 0).otherwise(old(self.idle) + 1),
            self.period: lit(period),
            self.active: is_active,
        }
        columns = [name for name in exprs if name in previous.columns]
        updates = incoming.select(
            *self.keys, *(name for name in columns if name in incoming.columns)
        )
        joined = join_old_and_new(previous, updates, self.keys)
        return joined.select(*self.keys, *(exprs[name].alias(name) for name in columns))

    def snapshot(self, increments: DataFrame, period: int) -> DataFrame:
        """Compute the snapshot for `period` from all increments up to and including it."""
        period_col = col(self.period)
        sorted_history = sort_array(collect_list(struct(self.period, self.history)))
        # Partial aggregation would not reduce shuffle size, so repartition first and collect once.
        states = (
            increments.filter(period_col <= period)
            .repartition(*self.keys)
            .groupBy(*self.keys)
            .agg(
                *(
                    min_by(name, when(col(name).isNotNull(), period_col)).alias(name)
                    for name in self.static
                ),
                flatten(sorted_history[self.history]).alias(self.history),
                max_by(self.label, period_col).alias(self.label),
                F.max(period_col).alias("_delivered"),
                (size(collect_set(period_col)) < count("*")).alias("_repeats"),
            )
        )
        states = enforce_constraints(
            states, {"repeated delivery": "_repeats"}, self.keys
        )
        return self._with_recency(states.withColumn(self.period, lit(period)))

    def snapshots(
        self, increments: DataFrame, start: int | None, end: int
    ) -> DataFrame:
        """Compute all snapshots from `start` (the earliest period if None) through `end`.

        Uses one shuffle: an entity's state is computed once per increment and forward-filled until
        the next. The history arrays are only built if the caller selects them.
        """
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(self.period)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        states = self._timeline(increments, end).select(
            *self.keys,
            *(
                F.first(name, ignorenulls=True).over(window).alias(name)
                for name in self.static
            ),
            flatten(collect_list(self.history).over(window)).alias(self.history),
            self.label,
            col(self.period).alias("_delivered"),
            greatest(self.period, lit(start)).alias("_from"),
            "_until",
        )
        return self._with_recency(
            states.filter(col("_from") <= col("_until")).withColumn(
                self.period, explode(sequence("_from", "_until"))
            )
        )

    def spans(
        self, increments: DataFrame, as_of: int, start_col: str, end_col: str
    ) -> DataFrame:
        """Return label and activity spans through `as_of`, one per increment and inactive gap."""
        timeline = self._timeline(increments, as_of)
        span_cols = (self.active, start_col, end_col)
        spans = split_by_age(
            timeline, self.period, "_until", _ACTIVITY_AGE_BANDS, span_cols
        )
        return spans.select(*self.keys, self.label, *span_cols)

    def unnest(self, snapshot: DataFrame, *extra_cols: str) -> DataFrame:
        """Explode the history into one row per entry, with the keys, fields and `extra_cols`."""
        return snapshot.select(*self.keys, inline(self.history), *extra_cols)

    def last_over_first(self, field: str) -> Column:
        """Divide the history's latest `field` value by its earliest, treating a 0 divisor as 1."""
        first, last = (
            try_element_at(self.history, lit(index))[field] for index in (1, -1)
        )
        return last / when(first == 0, 1).otherwise(first)

    def _timeline(self, increments: DataFrame, as_of: int) -> DataFrame:
        timeline = increments.filter(col(self.period) <= as_of).withColumn(
            "_until", valid_until(self.keys, self.period, as_of)
        )
        rules = {"repeated delivery": f"_until < {quoted(self.period)}"}
        return enforce_constraints(timeline, rules, [*self.keys, self.period])

    def _with_recency(self, states: DataFrame) -> DataFrame:
        idle_periods = col(self.period) - col("_delivered")
        return states.select(
            *self.keys,
            *self.static,
            self.history,
            self.label,
            idle_periods.alias(self.idle),
            self.period,
            (idle_periods == 0).alias(self.active),
        )
