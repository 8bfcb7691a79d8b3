"""Approximate distinct visitor counts from bounded-size sketches per host and day.

Daily visitor counts are not additive, since a user may visit on several days. HyperLogLog
sketches can be merged instead, across any date range and set of hosts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
)

from tallyhouse.functions.bitmaps import MAX_DAYS_PER_MONTH, DAYS_PER_WEEK
from tallyhouse.models import events
from tallyhouse.operators.audits import max_value_subquery
from tallyhouse.operators.spans import fill_missing_days
from tallyhouse.sources.tables import TableSpec

# 2^13 registers: each sketch is at most 8 KiB, with a standard error of about 1%.
LOG_REGISTERS = 13

HOST_SKETCHES = TableSpec(
    name="host_visitor_sketches",
    columns="host string, date date, hits bigint, sketch binary, month_start date",
    partition_by=("month_start",),
    key=("month_start", "host", "date"),
)


def build_daily_sketches(web_events: DataFrame) -> DataFrame:
    """Compute exact hits and an HLL sketch of users per host and day, excluding anonymous hits."""
    sketch = hll_sketch_agg(col("user_id").cast("string"), LOG_REGISTERS)
    return (
        events.aggregate_user_visits(
            events.filter_valid_hits(web_events, "user_id", "host"), "host"
        )
        .groupBy("host", "date")
        .agg(F.sum("hits").alias("hits"), sketch.alias("sketch"))
        .withColumn("month_start", trunc("date", "month"))
    )


def monthly_visitors(sketches: DataFrame) -> DataFrame:
    """Sum hits and estimate visitors per host and month; a null host marks the monthly total."""
    grouping_sets = [["host", "month_start"], ["month_start"]]
    return sketches.groupingSets(grouping_sets, "host", "month_start").agg(
        F.sum("hits").alias("hits"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"),
    )


def estimate_rolling_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate rolling weekly and monthly visitors for every day since each host was first seen."""
    host_window = Window.partitionBy("host").orderBy("date")

    def estimate_visitors(num_days: int) -> Column:
        merged = hll_union_agg("sketch").over(host_window.rowsBetween(1 - num_days, 0))
        return hll_sketch_estimate(merged)

    active_days = sketches.select("host", "date", "sketch")
    return fill_missing_days(
        active_days, ["host"], max_value_subquery(sketches, "date")
    ).select(
        "host",
        "date",
        estimate_visitors(DAYS_PER_WEEK).alias("weekly_visitors"),
        estimate_visitors(MAX_DAYS_PER_MONTH).alias("monthly_visitors"),
    )
