"""Append-only model storage in the warehouse. Each training run adds a new version."""

from uuid import uuid4

from pyspark.ml import PipelineModel

from tallyhouse import periods
from tallyhouse.errors import MissingPeriod
from tallyhouse.periods import Period
from tallyhouse.sources.warehouse import Warehouse

_INSUFFICIENT_DATA_MARKER = "none"


class ModelStore:
    """Store model versions by period. A version is visible only after it is fully written."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._name = name
        self._folder = warehouse.path(f"_models/{name}")
        self._versions = warehouse.progress(f"_models/{name}/versions")

    def save(self, model: PipelineModel | None, period: Period) -> None:
        """Save a model trained as of `period`. Pass None to record insufficient training data."""
        version = f"{period}_{uuid4().hex if model else _INSUFFICIENT_DATA_MARKER}"
        if model:
            model.save(f"{self._folder}/{version}")
        self._versions.record(version)

    def as_of(self, period: Period) -> PipelineModel | None:
        """Load the latest model as of `period`, or return None if that run had insufficient data.

        Raises `MissingPeriod` if no training run exists at or before `period`.
        """
        versions_by_period = {
            periods.parse(entry.split("_")[0]): entry
            for entry in self._versions.entries()
        }
        eligible_periods = [
            run_period for run_period in versions_by_period if run_period <= period
        ]
        if not eligible_periods:
            raise MissingPeriod(f"{self._name} was not trained by {period}")
        version = versions_by_period[max(eligible_periods)]
        if version.endswith(_INSUFFICIENT_DATA_MARKER):
            return None
        return PipelineModel.load(f"{self._folder}/{version}")
