"""Queries on date lists and activity bitmaps.

A key is active on each date it has a hit. Hits with a null event time or key column are excluded,
as are hits from unknown devices in device-based queries. Snapshots are cumulative: each contains
every key seen so far, so a single snapshot can answer queries about any earlier day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, explode

from tallyhouse.models import activity, events
from tallyhouse.periods import shift_period, span
from tallyhouse.plans.ingest import partition_sources_by_day
from tallyhouse.plans.late import repair_datelists
from tallyhouse.plans.snapshots import SnapshotLoader
from tallyhouse.queries.scratch import (
    run_backfill,
    run_bucketed_load,
    run_incremental_load,
    run_streaming_job,
    exclude_late_events,
)
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import web

JANUARY_3 = date(2023, 1, 3)
JANUARY_31 = date(2023, 1, 31)
FEBRUARY_1 = date(2023, 2, 1)


def user_activity_flags(
    spark: SparkSession, source_dir: str, day: date = JANUARY_31
) -> DataFrame:
    """Build each user's 32-bit activity bitmap and daily, weekly and monthly flags from raw events.

    Each user has two rows: one as of `day` and one as of the previous day.
    """
    model = activity.USER_DATELIST
    return model.operator.activity_flags(
        model.snapshot(Sources(spark, source_dir), day), (0, 1)
    )


def device_activity_flags(
    spark: SparkSession, source_dir: str, day: date = JANUARY_31
) -> DataFrame:
    """Build 32-bit activity bitmaps and flags per user and device, with and without `day`."""
    model = activity.DEVICE_DATELIST
    return model.operator.activity_flags(
        model.snapshot(Sources(spark, source_dir), day), (0, 1)
    )


def user_datelist_daily_load(
    spark: SparkSession, source_dir: str, day: date = FEBRUARY_1
) -> DataFrame:
    """Incrementally load a day into the user date lists and return its snapshot."""
    return run_incremental_load(spark, source_dir, activity.USER_DATELIST, day)


def user_devices_daily_load(
    spark: SparkSession, source_dir: str, day: date = FEBRUARY_1
) -> DataFrame:
    """Incrementally load a day into the date lists per user and device, including the browser."""
    return run_incremental_load(spark, source_dir, activity.DEVICE_DATELIST, day)


def user_page_datelist_daily_load(
    spark: SparkSession, source_dir: str, day: date = JANUARY_3
) -> DataFrame:
    """Incrementally load a day into the date lists and distinct hit counts per user, host and URL.

    Counts and dates are aligned by index. Duplicates count once, and inactive days have no entry.
    """
    return run_incremental_load(spark, source_dir, activity.PAGE_DATELIST, day)


def user_page_datelist_bucketed_load(
    spark: SparkSession,
    source_dir: str,
    day: date = JANUARY_3,
    buckets: int | None = None,
) -> DataFrame:
    """Incrementally load a day into bucketed page date lists, shuffling only that day's rows.

    `buckets` defaults to the session's number of shuffle partitions.
    """
    return run_bucketed_load(spark, source_dir, activity.PAGE_DATELIST, day, buckets)


def host_datelist_daily_load(
    spark: SparkSession, source_dir: str, day: date = JANUARY_3
) -> DataFrame:
    """Incrementally load a day into the host date lists.

    Anonymous hits count as activity.
    """
    return run_incremental_load(spark, source_dir, activity.HOST_DATELIST, day)


def user_datelist_snapshots_backfill(
    spark: SparkSession,
    source_dir: str,
    first: date = date(2023, 1, 1),
    last: date = JANUARY_31,
) -> DataFrame:
    """Backfill the user date list snapshots for a date range in one job.

    Each snapshot contains only activity up to its date, as if it had been loaded on that day.
    """
    return run_backfill(spark, source_dir, activity.USER_DATELIST, last, first)


def user_page_datelist_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and store the latest snapshot of dates and hit counts per user, host and URL.

    The snapshot date is that of the latest valid hit, and daily loads can resume from it.
    """
    sources = Sources(spark, source_dir)
    loader = SnapshotLoader(activity.PAGE_DATELIST, sources, Warehouse.scratch(spark))
    if latest_date := events.get_latest_event_date(
        sources["web_events"], *events.PAGE_KEY
    ):
        loader.seed(latest_date)
    return loader.table.read()


def user_browser_datelist_map(
    spark: SparkSession, source_dir: str, day: date = FEBRUARY_1
) -> DataFrame:
    """Store a map from browser to active dates for each user and return the exploded entries.

    A user's devices with the same browser are merged. Devices without a browser count as `unknown`.
    """
    table = Warehouse.scratch(spark).snapshots(activity.BROWSER_DATELIST_MAPS)
    table.publish(
        activity.build_browser_datelist_maps(Sources(spark, source_dir), day), day
    )
    datelist_column = "device_activity_datelist"
    entries = explode(datelist_column).alias("browser_type", datelist_column)
    return table.snapshot(day).select("user_id", entries, "date")


def user_datelist_late_repair(
    spark: SparkSession, source_dir: str, day: date = JANUARY_31
) -> DataFrame:
    """Merge late-arriving events into a snapshot built without them and return the changed users.

    An event is late if it was received after its event date and so missed that day's load.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    SnapshotLoader(
        activity.USER_DATELIST, exclude_late_events(sources), warehouse
    ).seed(day)
    changes = repair_datelists(activity.USER_DATELIST, sources, warehouse, day)
    return changes.withColumnRenamed("is_new", "is_new_user")


def user_page_datelist_late_repair(
    spark: SparkSession, source_dir: str, day: date = JANUARY_31
) -> DataFrame:
    """Merge late-arriving events into the page date lists and return the changed keys.

    Only keys and days with a late row are recounted. A late row may be a new hit or a duplicate.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    SnapshotLoader(
        activity.PAGE_DATELIST, exclude_late_events(sources), warehouse
    ).seed(day)
    return repair_datelists(activity.PAGE_DATELIST, sources, warehouse, day)


def activity_bitmap_daily_roll(
    spark: SparkSession,
    source_dir: str,
    first: date = date(2023, 1, 26),
    last: date = FEBRUARY_1,
) -> DataFrame:
    """Update the user bitmaps day by day, restarting midway, and return the final snapshot.

    Unlike a date list, a bitmap has a fixed size: each day shifts it by one bit. An unpartitioned
    log is scanned once for the initial bitmaps and once for the whole date range.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    SnapshotLoader(activity.USER_BITMAP, sources, warehouse).seed(
        shift_period(first, -1)
    )
    by_day = partition_sources_by_day(sources, span(first, last))
    SnapshotLoader(activity.USER_BITMAP, by_day, warehouse).catch_up(
        first + (last - first) // 2
    )
    loader = SnapshotLoader(activity.USER_BITMAP, by_day, warehouse)
    loader.catch_up(last)
    return loader.table.snapshot(last).withColumn(
        "active_days", bit_count("datelist_int")
    )


def stream_user_datelist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each user's date list and activity bitmap from the event stream."""
    return web.read_current_users(
        run_streaming_job(spark, source_dir, "web_events", web.user_activity)
    )
