"""Rolling activity bitmaps: recent activity in eight bytes per key, without date lists."""

from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, lit

from tallyhouse.functions.bitmaps import age_one_day, day_bit


@dataclass(frozen=True)
class RollingBitmap:
    """Builds one bitmap per key from rows with a `date` column. Duplicates are allowed.

    Keys are retained even after their bitmap becomes 0.
    """

    keys: tuple[str, ...]
    bits: str = "datelist_int"

    period: ClassVar[str] = "date"

    def step(self, previous: DataFrame, df: DataFrame, day: date) -> DataFrame:
        """Compute bitmaps incrementally from the previous day's bitmaps and the rows for `day`."""
        shifted = previous.select(
            *self.keys, age_one_day(col(self.bits)).alias(self.bits)
        )
        current = self._day_bits(df.filter(col("date") == day), day)
        return self._combine(shifted.unionByName(current), day)

    def snapshot(self, df: DataFrame, day: date) -> DataFrame:
        """Compute the bitmaps for `day` from all rows up to and including it."""
        return self._combine(self._day_bits(df.filter(col("date") <= day), day), day)

    def _day_bits(self, df: DataFrame, day: date) -> DataFrame:
        return df.select(*self.keys, day_bit(col("date"), lit(day)).alias(self.bits))

    def _combine(self, bitmaps: DataFrame, day: date) -> DataFrame:
        combined = bitmaps.groupBy(*self.keys).agg(bit_or(self.bits).alias(self.bits))
        return combined.withColumn("date", lit(day))
