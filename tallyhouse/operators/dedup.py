"""Deterministic deduplication: rows are chosen by value, regardless of input order.

Null keys are treated as equal. Every operator reduces its input before the shuffle, so a heavily
duplicated key shuffles only about one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr

from tallyhouse.functions.sql import quoted


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct `keys`, each with its row count as `copies`."""
    return df.groupBy(*keys).agg(count("*").alias("copies"))


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted ascending by `order_by` with nulls last."""
    sort_cols = [asc_nulls_last(column) for column in order_by]
    return get_top_n_per_key(df, keys, sort_cols, 1, "_rank").drop("_rank")


def deduplicate_with_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, sorted by all non-key columns, and add duplicate counts.

    `copies` is the key's row count and `variants` its distinct row count. Counting in a window
    would move all of a key's rows to one task, so an aggregate selects the row instead. An
    `IS NULL` flag before each value makes nulls sort last within the struct.
    """
    value_cols = [quoted(column) for column in df.columns if column not in keys]
    sort_fields = ", ".join(f"{column} IS NULL, {column}" for column in value_cols)
    return (
        count_rows_per_key(df, df.columns)
        .groupBy(*keys)
        .agg(
            expr(f"min(struct({sort_fields}))").alias("_row"),
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
        )
        .select(
            *keys, *(f"_row.{column}" for column in value_cols), "copies", "variants"
        )
    )
