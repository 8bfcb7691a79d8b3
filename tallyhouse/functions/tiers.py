"""Classify numeric scores into tiers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class TierThresholds:
    """Tier labels mapped to exclusive lower bounds, plus a default label."""

    above: Mapping[str, float]
    otherwise: str

    @property
    def labels(self) -> tuple[str, ...]:
        """All labels that `classify` can return."""
        return (*self.above, self.otherwise)

    def classify(self, score: Column) -> Column:
        """Return the label of the highest threshold `score` exceeds. Nulls get the default."""
        label = lit(self.otherwise)
        for tier in sorted(self.above, key=self.above.get):
            label = when(score > self.above[tier], tier).otherwise(label)
        return label
