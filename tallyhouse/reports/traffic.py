"""Traffic metrics from the monthly arrays and date lists, without rescanning the event log."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    asc,
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    day,
    desc,
    inline,
    lag,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from tallyhouse.functions.bitmaps import DAYS_PER_WEEK
from tallyhouse.operators.audits import max_value_subquery
from tallyhouse.operators.dedup import get_top_n_per_key
from tallyhouse.operators.monthly import sum_slots, explode_to_daily
from tallyhouse.operators.spans import fill_missing_days


def daily_metric_totals(array_metrics: DataFrame) -> DataFrame:
    """Sum each metric over all users per day. Arrays within a month must have the same length."""
    summed_arrays = sum_slots(array_metrics, ["metric_name"], "metrics_array")
    return explode_to_daily(summed_arrays, ["metric_name"], "metrics_array").select(
        "metric_name",
        "month_start",
        col("date").alias("daily_date"),
        col("value").cast("double"),
        day("date").alias("index"),
    )


def last_active_day(host_arrays: DataFrame) -> Column:
    """Return the last day on which any host had a hit, as a scalar subquery."""
    return max_value_subquery(_hits_per_day(host_arrays, "hits"), "date")


def rolling_week_hits(host_arrays: DataFrame, through: date | Column) -> DataFrame:
    """Compute each host's daily hits, current and previous rolling 7-day sums, and their ratio."""
    daily_hits = _hits_per_day(host_arrays, "hits")
    host_window = Window.partitionBy("host").orderBy("date")
    week_hits = col("week_hits")
    previous_week_hits = col("previous_week_hits")
    return (
        fill_missing_days(daily_hits, ["host"], through)
        .fillna(0, "hits")
        .withColumn(
            "week_hits",
            F.sum("hits").over(host_window.rowsBetween(1 - DAYS_PER_WEEK, 0)),
        )
        .withColumn(
            "previous_week_hits", lag(week_hits, DAYS_PER_WEEK, 0).over(host_window)
        )
        .withColumn("growth", try_divide(week_hits, previous_week_hits))
    )


def top_pages(page_arrays: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` URLs by hits per host and month, breaking ties by ascending URL."""
    # Each user has one array per page and month, so counting first non-zero slots counts visitors.
    slot, hits = col("slot"), col("hits")
    first_active_slot = (
        array_position(col("hit_array").cast("array<boolean>"), True) - 1
    )
    day_bit = call_function("shiftleft", lit(1), slot)
    page_totals = (
        page_arrays.withColumn("first_busy", first_active_slot)
        .select("*", posexplode("hit_array").alias("slot", "hits"))
        .filter(hits > 0)
        .groupBy("host", "month_start", "url")
        .agg(
            F.sum(hits).alias("hits"),
            count_if(slot == col("first_busy")).alias("visitors"),
            bit_count(bit_or(day_bit)).alias("active_days"),
        )
    )
    order_by = [desc("hits"), asc("url")]
    return get_top_n_per_key(
        page_totals, ["host", "month_start"], order_by, top_n, "page_rank"
    ).select(
        "host", "month_start", "page_rank", "url", "hits", "visitors", "active_days"
    )


def hit_reconciliation(
    host_arrays: DataFrame, page_arrays: DataFrame, page_datelists: DataFrame
) -> DataFrame:
    """Reconcile the three tables' hit counts per host and day, and break down the differences.

    Host arrays count every row. Page arrays exclude rows without a user or URL, and the date lists
    also exclude duplicate hits.
    """
    host_hits = _hits_per_day(host_arrays, "host_hits")
    page_hits = _hits_per_day(
        sum_slots(page_arrays, ["host"], "hit_array"), "page_hits"
    )
    dates = col("host_activity_datelist")
    counts = col("host_count")
    distinct_hits = page_datelists.select(
        "host", inline(arrays_zip(dates.alias("date"), counts.alias("distinct_hits")))
    )
    hit_columns = ("host_hits", "page_hits", "distinct_hits")
    return (
        host_hits.unionByName(page_hits, allowMissingColumns=True)
        .unionByName(distinct_hits, allowMissingColumns=True)
        .groupBy("host", "date")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in hit_columns))
        .withColumn("unattributed_hits", col("host_hits") - col("page_hits"))
        .withColumn("repeated_hits", col("page_hits") - col("distinct_hits"))
    )


def _hits_per_day(hit_arrays: DataFrame, output_column: str) -> DataFrame:
    active_days = explode_to_daily(hit_arrays, ["host"], "hit_array").filter(
        col("value") > 0
    )
    return active_days.select(
        "host", "date", col("value").cast("bigint").alias(output_column)
    )
