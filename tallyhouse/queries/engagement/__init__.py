"""Queries on user acquisition, retention and churn.

Only hits with a user and an event time count. Daily series have a row for every calendar day up to
the latest such hit, including days with no activity.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.learning import returns, segments
from tallyhouse.models import events
from tallyhouse.operators.audits import max_value_subquery
from tallyhouse.operators.bitmaps import RollingBitmap
from tallyhouse.reports import users
from tallyhouse.sources.files import staged
from tallyhouse.sources.raw import Sources, read_source
from tallyhouse.sources.warehouse import Warehouse


def active_users_daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active user counts for every day of the log.

    Weekly and monthly counts use 7-day and 31-day windows ending on the row's date.
    """
    return users.active_users(*_timeline(spark, source_dir))


def user_growth_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users per day.

    Every known user is in exactly one category, so the counts explain each change in active users.
    """
    return users.growth_accounting(*_timeline(spark, source_dir))


def user_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the retention curve of each daily user cohort.

    A cohort contains the users first seen on the same day; day-N retention is the fraction active
    exactly N days later.
    """
    return users.retention_cohorts(*_timeline(spark, source_dir))


def user_activity_scd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each user's engagement level.

    The level is `daily`, `weekly`, `monthly` or `dormant`, based on days since the last activity.
    """
    return users.activity_level_history(*_timeline(spark, source_dir))


def user_activity_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's streaks of consecutive active days and the longest gap between them."""
    return users.activity_streaks(*_timeline(spark, source_dir))


def browser_active_days_histogram(
    spark: SparkSession, source_dir: str, day: date = date(2023, 1, 31)
) -> DataFrame:
    """Count users by browser and number of active days in the 31 days ending on `day`."""
    sources = Sources(spark, source_dir)
    key = ("user_id", "device_id")
    bitmaps = RollingBitmap(key).snapshot(
        events.filter_valid_hits(sources["web_events"], *key), day
    )
    return users.active_days_by_browser(bitmaps, sources["devices"])


def approx_daily_hits_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of hits per active user for each day.

    Quantiles describe the typical user, whereas a crawler would skew the mean.
    """
    web_events = read_source(spark, source_dir, "web_events")
    return users.daily_hit_quantiles(events.filter_valid_hits(web_events, "user_id"))


def user_return_model(
    spark: SparkSession,
    source_dir: str,
    day: date = date(2023, 1, 24),
    weeks: int | None = None,
) -> DataFrame:
    """Train and save a user return model on data as of `day`, then score every user.

    `probability` predicts activity in the next 7 days; `returned` is the actual outcome. Training
    uses all complete weeks of the log, or only the latest `weeks` if given.
    """
    user_days, _ = _timeline(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    returns.train(user_days, warehouse, day, weeks)
    return returns.score(user_days, warehouse, day)


def user_activity_segments(
    spark: SparkSession, source_dir: str, month: date = date(2023, 1, 1)
) -> DataFrame:
    """Group a month's users into four segments by their daily activity pattern."""
    hits = events.filter_valid_hits(
        read_source(spark, source_dir, "web_events"), "user_id"
    )
    return segments.segment_users(hits, Warehouse.scratch(spark), month)


def _timeline(spark: SparkSession, source_dir: str) -> tuple[DataFrame, Column]:
    """Return each user's active days and the overall latest active date, scanning the log once."""
    user_days = staged(
        events.active_days(read_source(spark, source_dir, "web_events"), "user_id")
    )
    return user_days, max_value_subquery(user_days, "date")
