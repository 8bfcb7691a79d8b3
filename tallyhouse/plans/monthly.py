"""Loads for month-array tables, which are updated in place one day at a time."""

import logging
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame

from tallyhouse.errors import MissingPeriod
from tallyhouse.models.kinds import MonthlyModel
from tallyhouse.periods import get_month_starts, shift_period, span
from tallyhouse.plans.ingest import partition_sources_by_day
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class MonthlyLoader:
    """Loads the month arrays of `model` without reading or changing the table's other metrics.

    The watermark (last loaded day) is recorded after each write. If a run is interrupted between
    the two, that day is loaded again, which is safe because loads are idempotent.
    """

    def __init__(self, model: MonthlyModel, sources: Sources, warehouse: Warehouse):
        self.model = model
        self.table = warehouse.table(model.table)
        self._sources = sources
        self._warehouse = warehouse
        self._scope = {"metric_name": model.metric} if model.metric else {}
        self._progress = warehouse.progress(f"{model.table.name}/_loads/{model.name}")

    @cached_property
    def rows(self) -> DataFrame:
        """The model's input rows."""
        return self.model.feed(self._sources)

    def read(self, **scope: object) -> DataFrame:
        """Read this model's stored rows, optionally limited to the partitions in `scope`."""
        return self.table.read(**self._scope, **scope)

    def loaded_through(self) -> date:
        """Return the last loaded day. Raises `MissingPeriod` if the model was never seeded."""
        entries = self._progress.entries()
        if not entries:
            raise MissingPeriod(f"{self.model.name} is empty; seed it first")
        return date.fromisoformat(entries[-1])

    def is_loaded(self, day: date) -> bool:
        """Return whether the arrays cover `day`."""
        return bool(self._progress.entries()) and day <= self.loaded_through()

    def seed(self, through: date) -> None:
        """Build all months from the source rows up to `through`, in one job."""
        log.info("Building %s through %s", self.model.name, through)
        self.table.replace(self.model.operator.build(self.rows, through), **self._scope)
        self._progress.record(through)

    def load(self, day: date) -> None:
        """Incrementally upsert one day's source rows into the stored rows for its month.

        `day` must either immediately follow the last loaded day or already be loaded.
        """
        log.info("Loading %s into %s", day, self.model.name)
        watermark = self.loaded_through()
        if watermark < shift_period(day, -1):
            raise MissingPeriod(
                f"{self.model.name} ends on {watermark}; cannot load {day}"
            )
        rows = self.model.feed(self._sources.during(day, day))
        through = max(day, watermark)
        operator = self.model.operator
        self.table.rewrite(
            lambda stored: operator.step(
                stored, rows, day, through, self.table.colocate
            ),
            month_start=day.replace(day=1),
            **self._scope,
        )
        self._progress.record(through)

    def catch_up(self, through: date) -> list[date]:
        """Load each day after the watermark in order, and return the days loaded.

        An unpartitioned event log is scanned only once for all days.
        """
        pending = span(shift_period(self.loaded_through(), 1), through)
        loader = MonthlyLoader(
            self.model,
            partition_sources_by_day(self._sources, pending),
            self._warehouse,
        )
        for day in pending:
            loader.load(day)
        return pending

    def merge(self, days: list[date], through: date) -> None:
        """Merge new and already loaded `days` in one rewrite and set the watermark to `through`.

        The input must contain all rows for new days and, for loaded days, all rows of each key it
        includes. Counts can only increase. Arrays with no input rows are copied without a shuffle.
        """
        log.info("Merging %d days into %s", len(days), self.model.name)
        operator = self.model.operator
        recomputed = self.table.colocate(operator.build(self.rows, through))
        months = get_month_starts([*days, through])
        affected, unaffected = operator.split_by_activity(
            self.read(month_start=months), self.rows
        )
        self.table.replace(
            operator.merge_counts(affected, recomputed, through),
            operator.extend(unaffected, through),
            month_start=months,
            **self._scope,
        )
        self._progress.record(through)

    def roll_back(self, day: date) -> None:
        """Roll back the loads after `day`. Assumes every stored key has a nonzero count.

        The watermark is reset before the arrays are truncated; rerun to finish a partial rollback.
        """
        log.info("Rolling %s back to %s", self.model.name, day)
        months = get_month_starts(
            span(day, date.fromisoformat(max(self._progress.entries())))
        )
        self._progress.record(day)
        truncate_arrays = partial(self.model.operator.cut_back, day=day)
        self.table.rewrite(truncate_arrays, month_start=months, **self._scope)
