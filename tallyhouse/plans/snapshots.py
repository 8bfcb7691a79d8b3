"""Loads for tables that store one snapshot per period: dimensions, date lists and bitmaps."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.models.kinds import SnapshotModel
from tallyhouse.operators.joins import bloom_anti_join
from tallyhouse.periods import Period, shift_period, span
from tallyhouse.plans.ingest import partition_sources_by_day
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class SnapshotLoader:
    """Loads the table of `model` from `sources`. Only seeding affects periods it does not write."""

    def __init__(self, model: SnapshotModel, sources: Sources, warehouse: Warehouse):
        self.model = model
        self.table = warehouse.snapshots(model.table)
        self._sources = sources
        self._warehouse = warehouse

    @cached_property
    def rows(self) -> DataFrame:
        """The model's input rows."""
        return self.model.feed(self._sources)

    def is_loaded(self, period: Period) -> bool:
        """Return whether `period` is fully loaded."""
        return self.table.is_loaded(period)

    def seed(self, period: Period) -> None:
        """Build a snapshot from all source rows up to `period`, as the base for incremental loads.

        Later snapshots were not derived from this one, so they are unpublished.
        """
        log.info("Seeding %s at %s", self.model.table.name, period)
        rows = self.model.operator.snapshot(self.rows, period)
        self.table.publish(
            rows, period, withdraw=self.table.loaded_periods(after=period)
        )

    def load(self, period: Period) -> None:
        """Incrementally build a snapshot from the previous one and the period's source rows."""
        log.info("Loading %s into %s", period, self.model.table.name)
        previous = self.table.snapshot(shift_period(period, -1))
        rows = self.table.colocate(
            self.model.feed(self._sources.during(period, period))
        )
        self.table.publish(self.model.operator.step(previous, rows, period), period)

    def backfill(self, last: Period, first: Period | None = None) -> list[Period]:
        """Build all snapshots from `first` (default: the earliest source period) in one job.

        For cumulative dimensions and date lists, whose operators implement `snapshots`. Returns
        the periods written.
        """
        periods = (
            (self.source_periods(last) or [last])
            if first is None
            else span(first, last)
        )
        log.info("Backfilling %d snapshots of %s", len(periods), self.model.table.name)
        self.table.publish(
            self.model.operator.snapshots(self.rows, first, last), periods
        )
        return periods

    def catch_up(self, through: Period) -> list[Period]:
        """Load each period after the last complete one in order, and return the periods loaded.

        An empty table is seeded at the earliest source period. An unpartitioned event log is
        scanned only once for all days.
        """
        loaded = self.table.loaded_periods()
        pending = (
            span(shift_period(loaded[-1], 1), through)
            if loaded
            else self.source_periods(through)
        )
        loader = SnapshotLoader(
            self.model,
            partition_sources_by_day(self._sources, pending),
            self._warehouse,
        )
        for period in pending:
            if not loaded and period == pending[0]:
                loader.seed(period)
            else:
                loader.load(period)
        return pending

    def restate(self, entities: DataFrame, periods: list[Period]) -> None:
        """Rebuild the given keys in the snapshots for `periods`, leaving other rows unchanged."""
        log.info("Restating %d snapshots of %s", len(periods), self.model.table.name)
        operator = self.model.operator
        keys = entities.columns
        unaffected = bloom_anti_join(
            self.table.read(**{operator.period: periods}), entities, keys
        )
        rebuilt = operator.snapshots(
            self.rows.join(entities, keys, "semi"), None, max(periods)
        )
        rebuilt = rebuilt.filter(col(operator.period).isin(periods)).select(
            *unaffected.columns
        )
        self.table.publish(rebuilt, periods, kept=unaffected)

    def source_periods(self, through: Period) -> list[Period]:
        """Return all periods from the earliest source period to `through`, inclusive."""
        earliest = self.rows.agg(F.min(self.model.operator.period)).first()[0]
        return [] if earliest is None else span(earliest, through)
