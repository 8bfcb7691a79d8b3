"""Runs of consecutive equal values (gaps and islands), for keys with any number of rows per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lag,
    max_by,
    min_by,
    struct,
    trunc,
)


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], value_col: str, day: str
) -> DataFrame:
    """Return one row per key and maximal run of equal values, ordering by `day` and `value_col`.

    Adds `run`, which numbers a key's runs from 1, `start_date`, `end_date` and `row_count`.
    Gaps between dates do not end a run. Rows with a null key or day are dropped.

    No task processes all rows of a key. Runs are computed per month, and a monthly summary then
    gives the number of earlier runs and whether the first run continues the previous month's last.
    """
    month_keys = [*keys, "_month"]
    state = struct(value_col)

    month_window = Window.partitionBy(*month_keys).orderBy(day, value_col)
    value_changed = ~lag(state).over(month_window).eqNullSafe(state)
    monthly_runs_df = (
        df.select(*keys, value_col, day, trunc(day, "month").alias("_month"))
        # Filter explicitly: the join would push this to only one branch, preventing shuffle reuse.
        .filter(isnotnull("_month"))
        .withColumn("_differs", value_changed.cast("int"))
        .withColumn("_piece", F.sum("_differs").over(month_window))
        .groupBy(*month_keys, "_piece", value_col)
        .agg(
            F.min(day).alias("_start"),
            F.max(day).alias("_end"),
            count("*").alias("_rows"),
        )
    )

    key_window = Window.partitionBy(*keys).orderBy("_month")
    continues_run = lag("_last").over(key_window).eqNullSafe(col("_first"))
    offsets_df = (
        monthly_runs_df.groupBy(*month_keys)
        .agg(
            F.max("_piece").alias("_pieces"),
            min_by(state, "_piece").alias("_first"),
            max_by(state, "_piece").alias("_last"),
        )
        .withColumn("_opened", col("_pieces") - continues_run.cast("int"))
        .select(
            *month_keys,
            (F.sum("_opened").over(key_window) - col("_pieces")).alias("_offset")
        )
    )

    return (
        monthly_runs_df.join(offsets_df, month_keys)
        .groupBy(*keys, (col("_offset") + col("_piece")).alias("run"), value_col)
        .agg(
            F.min("_start").alias("start_date"),
            F.max("_end").alias("end_date"),
            F.sum("_rows").alias("row_count"),
        )
    )
