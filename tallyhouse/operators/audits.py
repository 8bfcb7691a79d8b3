"""Data quality checks to run before or after a load. Violations are reported, never raised."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.text import columns_to_json, cast_to_string


def find_key_violations(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Find keys with duplicates or nulls, returning `key` as JSON, `has_null` and `row_count`."""
    has_null = reduce(or_, map(isnull, key_cols))
    return (
        rows.groupBy(*key_cols)
        .agg(count("*").alias("row_count"))
        .filter(has_null | (col("row_count") > 1))
        .select(
            columns_to_json(*key_cols).alias("key"),
            has_null.alias("has_null"),
            "row_count",
        )
    )


def find_label_violations(
    rows: DataFrame, column: str, labels: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each non-null value not in `labels`, with its `row_count` and `extra_aggs`."""
    invalid_rows = rows.filter(~col(column).isin(*labels))
    return invalid_rows.groupBy(column).agg(count("*").alias("row_count"), *extra_aggs)


def first_violation(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in rules.items()))


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row count, null count and min/max (as strings) in one scan, one row per column."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            cast_to_string(F.min(name), rows.schema[name].dataType).alias("min_value"),
            cast_to_string(F.max(name), rows.schema[name].dataType).alias("max_value"),
        )
        for name in columns
    ]
    return rows.agg(array(*profiles).alias("_profiles")).select(inline("_profiles"))


def lookup(rows: DataFrame, **filters: object) -> DataFrame:
    """Return rows matching all given column values. The filters are pushed down to the scan."""
    for column, value in filters.items():
        rows = rows.filter(col(column).eqNullSafe(value))
    return rows


def get_latest_period_per_key(
    rows: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Return each key's `latest` period and how far it lags `behind` the table's latest period."""
    latest = rows.groupBy(*keys).agg(F.max(period_col).alias("latest"))
    return latest.withColumn(
        "behind", max_value_subquery(rows, period_col) - col("latest")
    )


def max_value_subquery(rows: DataFrame, column: str) -> Column:
    """Return a column's maximum as a scalar subquery for use in another query."""
    return rows.agg(F.max(column)).scalar()


def compute_length_histogram(rows: DataFrame, array_col: str) -> DataFrame:
    """Return the `row_count` for each `array_length`."""
    return rows.groupBy(array_size(array_col).alias("array_length")).agg(
        count("*").alias("row_count")
    )


def union_with_table_name(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union results that share a schema, tagging each row with its `table_name`."""
    tagged = (
        rows.select(lit(name).alias("table_name"), "*")
        for name, rows in results.items()
    )
    return reduce(DataFrame.unionByName, tagged)
