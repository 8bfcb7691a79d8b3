"""Loads for the SCD Type 2 history of a cumulative dimension.

The table stores the full history as of each loaded period in a separate partition, so a merge
never overwrites its own input and earlier states of the history remain readable.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.errors import MissingPeriod
from tallyhouse.models.kinds import HistoryModel
from tallyhouse.periods import span
from tallyhouse.plans.snapshots import SnapshotLoader
from tallyhouse.sources.files import staged
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.tables import TableSpec
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class HistoryLoader:
    """Loads the history table of `model` and, via `dimension`, its cumulative dimension.

    In addition to the table's own checks, validates that no entity's versions overlap or have gaps.
    """

    def __init__(self, model: HistoryModel, sources: Sources, warehouse: Warehouse):
        self.model = model
        self.table = warehouse.snapshots(model.table)
        self.dimension = SnapshotLoader(model.dimension, sources, warehouse)
        self._history = model.operator
        self._restatements = warehouse.table(_build_restatements_spec(model.table))

    def is_loaded(self, as_of: int) -> bool:
        """Return whether the history as of the given period is fully loaded."""
        return self.table.is_loaded(as_of)

    def versions(self, as_of: int) -> DataFrame:
        """Read the stored history as of the given period."""
        return self.table.snapshot(as_of).drop("as_of")

    def seed(self, as_of: int, stamp_with_end: bool = False) -> None:
        """Build the full history from the sources in one job, as the base for incremental loads.

        Each version's period column is set to `as_of`, or to its end period if `stamp_with_end`.
        Histories as of later periods are unpublished.
        """
        log.info("Building %s as of %s", self.model.table.name, as_of)
        rows = self._as_rows(self.model.versions(self.dimension.rows, as_of), as_of)
        if stamp_with_end:
            rows = rows.withColumn(self._history.period, col(self._history.end))
        self.table.publish(rows, as_of, withdraw=self.table.loaded_periods(after=as_of))

    def seed_from_snapshots(self, as_of: int) -> None:
        """Build the history from the dimension's stored snapshots, raising if any are missing."""
        snapshots = self.dimension.table
        periods = self.dimension.source_periods(as_of)
        if missing := set(periods) - set(snapshots.loaded_periods()):
            raise MissingPeriod(f"{snapshots.spec.name} lacks {sorted(missing)}")
        versions = self._history.snapshot(
            snapshots.read(**{self._history.period: periods}), as_of
        )
        later_periods = self.table.loaded_periods(after=as_of)
        self.table.publish(
            self._as_rows(versions, as_of), as_of, withdraw=later_periods
        )

    def load(self, period: int) -> None:
        """Incrementally merge the dimension snapshot for `period` into the previous history."""
        log.info("Merging %s into %s", period, self.model.table.name)
        previous_history = self.table.snapshot(period - 1)
        snapshot = self.dimension.table.snapshot(period)
        versions = self._history.step(
            previous_history, snapshot, period, self.model.overwrite
        )
        self.table.publish(self._as_rows(versions, period), period)

    def catch_up(self, through: int) -> list[int]:
        """Load pending periods into both the dimension and the history, and return those periods.

        Each period's snapshot is written first, so a run interrupted between the two writes
        resumes at the merge.
        """
        loaded = self.table.loaded_periods()
        if not loaded:
            raise MissingPeriod(f"{self.model.table.name} is empty; seed it first")
        pending = span(loaded[-1] + 1, through)
        for period in pending:
            if not self.dimension.is_loaded(period):
                self.dimension.load(period)
            self.load(period)
        return pending

    def restate(self, late_period: int, as_of: int) -> DataFrame:
        """Run `restate_entities` for the entities with rows in a late-arriving period."""
        late_rows = self.dimension.rows.filter(col(self._history.period) == late_period)
        entities = staged(late_rows.select(*self._history.keys))
        return self.restate_entities(entities, as_of, f"period-{late_period}")

    def restate_entities(
        self, entities: DataFrame, as_of: int, cause: str
    ) -> DataFrame:
        """Rebuild the stored versions of the given keys, leaving other entities unchanged.

        Returns the `removed` and `added` versions. These changes are computed once, written to an
        audit table under `cause`, and applied from there. Update the dimension's snapshots
        separately with `dimension.restate` or `dimension.backfill`.
        """
        log.info("Restating %s as of %s for %s", self.model.table.name, as_of, cause)
        operator = self._history
        keys = entities.columns
        stored = self.table.snapshot(as_of)
        rebuilt = self.model.versions(
            self.dimension.rows.join(entities, keys, "semi"), as_of
        )
        changes = operator.difference(stored.join(entities, keys, "semi"), rebuilt)
        self._restatements.replace(
            self.model.stamped(changes, as_of), as_of=as_of, cause=cause
        )

        changes = self._restatements.read(as_of=as_of, cause=cause)
        unchanged = stored.join(
            changes.filter("change = 'removed'"), [*keys, operator.start], "anti"
        )
        added = changes.filter("change = 'added'").select(*unchanged.columns)
        self.table.publish(operator.require_unbroken(unchanged.union(added)), as_of)
        return changes.select(*operator.columns, "change")

    def drift(self, as_of: int) -> DataFrame:
        """Return the versions that a full rebuild would remove from or add to the stored history.

        Incremental loads drift from a rebuild when they overwrite a column, or when source rows
        for earlier periods have changed since they were loaded.
        """
        rebuilt = self.model.versions(self.dimension.rows, as_of)
        return self._history.difference(self.table.snapshot(as_of), rebuilt)

    def _as_rows(self, versions: DataFrame, as_of: int) -> DataFrame:
        return self.model.stamped(self._history.require_unbroken(versions), as_of)


def _build_restatements_spec(history_spec: TableSpec) -> TableSpec:
    return replace(
        history_spec,
        name=f"{history_spec.name}_restatements",
        columns=f"{history_spec.columns}, change string, cause string",
        partition_by=("as_of", "cause"),
        key=(),
        bucket_by=(),
    )
