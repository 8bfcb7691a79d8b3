"""Timelines stored as spans, so an inactive interval takes one row instead of one per period.

A timeline has one row per key and active period. Window sizes are therefore bounded by the number
of calendar periods, regardless of how many source rows a key has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.periods import Period

# Maps each label to its inclusive (min, max) age, in periods since the latest activity.
# A max age of None means the band lasts until the next activity.
AgeBands = Mapping[str | bool, tuple[int, int | None]]


def valid_until(
    keys: Sequence[str], period_col: str, end_period: Period | Column
) -> Column:
    """Return the period before the key's next row, or `end_period` if there is no next row."""
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    return coalesce(next_period - 1, lit(end_period))


def split_by_age(
    df: DataFrame,
    period_col: str,
    valid_to_col: str,
    bands: AgeBands,
    output_cols: tuple[str, str, str],
) -> DataFrame:
    """Split each interval from `period_col` to `valid_to_col` into one span per overlapping band.

    `output_cols` names the added columns: the band label and the span's first and last period.
    """
    label_col, start_col, end_col = output_cols
    valid_from = col(period_col)
    valid_to = col(valid_to_col)
    spans = [
        struct(
            lit(label).alias(label_col),
            (valid_from + min_age).alias(start_col),
            (
                valid_to if max_age is None else least(valid_from + max_age, valid_to)
            ).alias(end_col),
        )
        for label, (min_age, max_age) in bands.items()
    ]
    return df.select("*", inline(array(*spans))).filter(col(start_col) <= col(end_col))


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], end_date: Period | Column
) -> DataFrame:
    """Add each key's missing days from its first `date` to `end_date`, with null values."""
    value_cols = [column for column in df.columns if column not in (*keys, "date")]
    return (
        df.filter(col("date") <= lit(end_date))
        .withColumn("_until", valid_until(keys, "date", end_date))
        .withColumn("_day", explode(sequence("date", "_until")))
        .select(
            *keys,
            col("_day").alias("date"),
            *(
                when(col("_day") == col("date"), col(name)).alias(name)
                for name in value_cols
            ),
        )
    )


def sum_span_weights_by_day(
    spans: DataFrame, labels: Sequence[str], end_date: Period | Column
) -> DataFrame:
    """Sum the weights of the spans covering each `date` up to `end_date`, one column per label.

    `spans` has the columns `label`, `start`, `end` and `weight`. Spans are first aggregated into
    net daily deltas, and only those deltas are exploded over later days, so the size of the final
    step depends only on the date range.
    """
    label, weight = col("label"), col("weight")
    boundaries = stack(lit(2), col("start"), weight, col("end") + 1, -weight)
    deltas_df = (
        spans.select("label", boundaries.alias("since", "change"))
        .groupBy("since")
        .agg(
            *(F.sum(when(label == name, col("change"))).alias(name) for name in labels)
        )
        .withColumn("through", lit(end_date))
    )
    return (
        deltas_df.filter(col("since") <= col("through"))
        .withColumn("date", explode(sequence("since", "through")))
        .groupBy("date")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in labels))
    )
