"""Model types supported by the load plans."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators.history import ScdType2
from tallyhouse.operators.monthly import LastDay, MonthlyArrays
from tallyhouse.periods import Period
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.tables import TableSpec

SourceTransform = Callable[[Sources], DataFrame]


class SnapshotOperator(Protocol):
    """Computes a period's snapshot, either from scratch or incrementally."""

    period: str

    def snapshot(self, df: DataFrame, period: Period, /) -> DataFrame:
        """Compute the snapshot for `period` from all rows up to and including it."""

    def step(self, previous: DataFrame, df: DataFrame, period: Period, /) -> DataFrame:
        """Compute the snapshot incrementally from the previous one and the rows for `period`."""


@dataclass(frozen=True)
class SnapshotModel:
    """A table with one full snapshot per period."""

    table: TableSpec
    operator: SnapshotOperator
    feed: SourceTransform

    def snapshot(self, sources: Sources, period: Period) -> DataFrame:
        """Compute the snapshot for `period` from the sources without writing it."""
        return self.operator.snapshot(self.feed(sources), period)


@dataclass(frozen=True)
class HistoryModel:
    """The SCD Type 2 history of a cumulative dimension's class and activity status.

    In a routine load, changes to the `overwrite` columns update the open version in place.
    """

    table: TableSpec
    operator: ScdType2
    dimension: SnapshotModel
    overwrite: tuple[str, ...] = ()

    def on_states_only(self) -> "HistoryModel":
        """Return a copy whose dimension stores only the key, tracked and period columns.

        Use this when a warehouse needs the history but not the dimension's arrays.
        """
        spec, scd = self.dimension.table, self.operator
        state_cols = (*scd.keys, *scd.tracked, scd.period)
        ddl = ", ".join(
            f"{name} {spec.schema[name].dataType.simpleString()}" for name in state_cols
        )
        state_spec = replace(spec, name=f"{spec.name}_states", columns=ddl)
        return replace(self, dimension=replace(self.dimension, table=state_spec))

    def versions(self, increments: DataFrame, as_of: int) -> DataFrame:
        """Build the history directly from increments, without a row per inactive period."""
        scd = self.operator
        spans = self.dimension.operator.spans(increments, as_of, scd.start, scd.end)
        return scd.from_spans(spans)

    def stamped(self, versions: DataFrame, as_of: int) -> DataFrame:
        """Set the history table's period and `as_of` columns to the given `as_of` value."""
        return versions.withColumns(
            {self.operator.period: lit(as_of), "as_of": lit(as_of)}
        )


@dataclass(frozen=True)
class MonthlyModel:
    """Monthly arrays stored in a dedicated table or as one `metric` in a shared table."""

    table: TableSpec
    operator: MonthlyArrays
    feed: SourceTransform
    metric: str | None = None

    @property
    def name(self) -> str:
        """The table name, suffixed with the metric name if there is one."""
        return f"{self.table.name}.{self.metric}" if self.metric else self.table.name

    def arrays(self, sources: Sources, end_date: LastDay = None) -> DataFrame:
        """Compute the arrays for all months from the sources without writing them."""
        arrays = self.operator.build(self.feed(sources), end_date)
        return (
            arrays.withColumn("metric_name", lit(self.metric))
            if self.metric
            else arrays
        )
