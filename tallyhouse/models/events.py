"""Transformations that prepare the web event log for the activity models.

Hits are dated by `event_time`. The log contains duplicate, anonymous and late-arriving rows and
is heavily skewed by user, so these transformations aggregate before shuffling.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    size,
    to_date,
    when,
)

from tallyhouse.operators.joins import lookup_join

PAGE_KEY = ("user_id", "host", "url")
HIT_KEY = (*PAGE_KEY, "event_time")
UNKNOWN_BROWSER = "unknown"


def event_day(web_events: DataFrame) -> Column:
    """Return the event date, using `event_date` when available to allow partition pruning."""
    return (
        col("event_date")
        if "event_date" in web_events.columns
        else to_date("event_time")
    )


def filter_valid_hits(web_events: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows with non-null `event_time` and `required_cols`, and add the event `date`."""
    not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in ("event_time", *required_cols)
    )
    return web_events.filter(not_null).withColumn("date", event_day(web_events))


def get_latest_event_date(web_events: DataFrame, *required_cols: str) -> date | None:
    """Return the date of the latest hit with non-null `required_cols`, or None if there is none."""
    return filter_valid_hits(web_events, *required_cols).agg(F.max("date")).first()[0]


def is_late() -> Column:
    """Flag rows that were received after their event date and so missed that day's load."""
    return to_date("received_at") > to_date("event_time")


def active_days(web_events: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct combinations of non-null `keys` and `date` that have a hit."""
    return filter_valid_hits(web_events, *keys).select(*keys, "date").distinct()


def get_user_days_with_string_id(web_events: DataFrame) -> DataFrame:
    """Return each user's active days, with `user_id` cast to string."""
    return active_days(web_events, "user_id").withColumn(
        "user_id", col("user_id").cast("string")
    )


def aggregate_daily_page_hits(web_events: DataFrame) -> DataFrame:
    """Count distinct event times per user, host, URL and `date` as `host_count`.

    `collect_set` needs one shuffle, whereas a distinct count needs two. Tasks sort by the grouping
    columns, which are ordered to keep rows for the same page adjacent for better compression.
    """
    grouped = filter_valid_hits(web_events, *PAGE_KEY).groupBy(
        "url", "host", "date", "user_id"
    )
    distinct_times = size(collect_set("event_time")).alias("host_count")
    return grouped.agg(distinct_times).select(*PAGE_KEY, "date", "host_count")


def aggregate_user_visits(df: DataFrame, *keys: str) -> DataFrame:
    """Count `hits` per key, `date` and user, with `visitors` set to 1 (0 if anonymous).

    Both columns sum to exact totals per key and day. Including the user in the shuffle key
    spreads a high-traffic host across many tasks.
    """
    return df.groupBy(*keys, "date", "user_id").agg(
        count("*").alias("hits"), isnotnull("user_id").cast("int").alias("visitors")
    )


def aggregate_daily_traffic(df: DataFrame, *keys: str) -> DataFrame:
    """Count total hits, anonymous hits and exact unique visitors per key and `date`."""
    anonymous_hits = when(isnull("user_id"), col("hits")).otherwise(0)
    return (
        aggregate_user_visits(df, *keys)
        .groupBy(*keys, "date")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum(anonymous_hits).alias("anonymous_hits"),
            F.sum("visitors").alias("unique_visitors"),
        )
    )


def with_browser(
    df: DataFrame, devices: DataFrame, default: str | None = None
) -> DataFrame:
    """Keep rows with a match in `devices` and add `browser_type`, using `default` if it is null.

    Devices are deduplicated by taking the minimum browser type, which prevents join fan-out.
    """
    browser = coalesce(F.min("browser_type"), lit(default)).alias("browser_type")
    return lookup_join(df, devices.groupBy("device_id").agg(browser), "device_id")
