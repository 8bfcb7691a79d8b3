"""Activity tables: date lists, bitmaps and monthly arrays built from the web event log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from tallyhouse.models import events
from tallyhouse.models.events import PAGE_KEY
from tallyhouse.models.kinds import MonthlyModel, SnapshotModel
from tallyhouse.operators.bitmaps import RollingBitmap
from tallyhouse.operators.datelists import DateList
from tallyhouse.operators.monthly import Measure, MonthlyArrays
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.tables import TableSpec


def _get_device_days(sources: Sources, default_browser: str | None = None) -> DataFrame:
    active_days = events.active_days(sources["web_events"], "user_id", "device_id")
    return events.with_browser(active_days, sources["devices"], default_browser)


def _get_daily_user_urls(sources: Sources) -> DataFrame:
    """Return the distinct URLs per user and day. A null URL keeps its user's row but counts as 0."""
    user_urls = (
        events.filter_valid_hits(sources["web_events"], "user_id")
        .select("user_id", "date", "url")
        .distinct()
    )
    return user_urls.withColumn("urls", isnotnull("url").cast("int"))


USER_DATELIST = SnapshotModel(
    table=TableSpec(
        name="user_cumulated",
        columns="user_id string, dates_active array<date>, date date",
        partition_by=("date",),
        key=("user_id", "date"),
        bucket_by=("user_id",),
    ),
    operator=DateList(keys=("user_id",), dates="dates_active"),
    feed=lambda sources: events.get_user_days_with_string_id(sources["web_events"]),
)

DEVICE_DATELIST = SnapshotModel(
    table=TableSpec(
        name="user_devices_cumulated",
        columns="""
            device_id decimal(38,0), user_id decimal(38,0), browser_type string,
            device_activity_datelists array<date>, date date
        """,
        partition_by=("date",),
        key=("user_id", "device_id", "date"),
        bucket_by=("user_id", "device_id"),
    ),
    operator=DateList(
        keys=("user_id", "device_id"),
        dates="device_activity_datelists",
        attributes=("browser_type",),
    ),
    feed=_get_device_days,
)

PAGE_DATELIST = SnapshotModel(
    table=TableSpec(
        name="hosts_cumulated",
        columns="""
            user_id decimal(38,0), host string, url string, host_count array<int>,
            host_activity_datelist array<date>, date date
        """,
        partition_by=("date",),
        key=(*PAGE_KEY, "date"),
        bucket_by=PAGE_KEY,
    ),
    operator=DateList(
        keys=PAGE_KEY, dates="host_activity_datelist", counts=("host_count",)
    ),
    feed=lambda sources: events.aggregate_daily_page_hits(sources["web_events"]),
)

HOST_DATELIST = SnapshotModel(
    table=TableSpec(
        name="host_datelists",
        columns="host string, host_activity_datelist array<date>, date date",
        partition_by=("date",),
        key=("host", "date"),
    ),
    operator=DateList(keys=("host",), dates="host_activity_datelist"),
    feed=lambda sources: events.active_days(sources["web_events"], "host"),
)

USER_BITMAP = SnapshotModel(
    table=TableSpec(
        name="user_bitmaps",
        columns="user_id decimal(38,0), date date, datelist_int bigint",
        partition_by=("date",),
        key=("user_id", "date"),
    ),
    operator=RollingBitmap(keys=("user_id",)),
    feed=lambda sources: events.filter_valid_hits(sources["web_events"], "user_id"),
)

ARRAY_METRICS = TableSpec(
    name="array_metrics",
    columns="""
        user_id decimal(38,0), month_start date, metric_name string, metrics_array array<float>
    """,
    partition_by=("metric_name", "month_start"),
    key=("metric_name", "month_start", "user_id"),
    bucket_by=("user_id",),
)

USER_HITS = MonthlyModel(
    table=ARRAY_METRICS,
    operator=MonthlyArrays(("user_id",), (Measure("metrics_array", "float"),)),
    feed=lambda sources: events.filter_valid_hits(sources["web_events"], "user_id"),
    metric="site_hits",
)

USER_URLS = MonthlyModel(
    table=ARRAY_METRICS,
    operator=MonthlyArrays(
        ("user_id",), (Measure("metrics_array", "float", amount="urls"),)
    ),
    feed=_get_daily_user_urls,
    metric="distinct_urls",
)

PAGE_HITS = MonthlyModel(
    table=TableSpec(
        name="host_activity_reduced",
        columns="""
            user_id decimal(38,0), host string, url string, month_start date, metric_name string,
            hit_array array<int>, unique_visitors_array array<int>
        """,
        partition_by=("metric_name", "month_start"),
        key=("metric_name", "month_start", *PAGE_KEY),
        bucket_by=PAGE_KEY,
    ),
    operator=MonthlyArrays(
        keys=PAGE_KEY,
        measures=(
            Measure("hit_array", "int"),
            Measure("unique_visitors_array", "int", presence=True),
        ),
    ),
    feed=lambda sources: events.filter_valid_hits(sources["web_events"], *PAGE_KEY),
    metric="site_hits",
)

HOST_HITS = MonthlyModel(
    table=TableSpec(
        name="host_arrays",
        columns="""
            host string, month_start date, hit_array array<int>, unique_visitors_array array<int>
        """,
        partition_by=("month_start",),
        key=("host", "month_start"),
    ),
    operator=MonthlyArrays(
        keys=("host",),
        measures=(
            Measure("hit_array", "int", amount="hits"),
            Measure("unique_visitors_array", "int", amount="visitors"),
        ),
    ),
    feed=lambda sources: events.aggregate_user_visits(
        events.filter_valid_hits(sources["web_events"], "host"), "host"
    ),
)

BROWSER_DATELIST_MAPS = TableSpec(
    name="user_browser_datelists",
    columns="user_id decimal(38,0), device_activity_datelist map<string,array<date>>, date date",
    partition_by=("date",),
    key=("user_id", "date"),
)


def build_hit_arrays(web_events: DataFrame, *keys: str) -> DataFrame:
    """Build only the `hit_array` per key and month, for reports that sum its elements.

    Elements are bigints, so counts too large for the tables' narrower element types stay exact.
    """
    monthly_arrays = MonthlyArrays(keys, (Measure("hit_array"),))
    return monthly_arrays.build(events.filter_valid_hits(web_events, *keys))


def build_browser_datelist_maps(sources: Sources, day: date) -> DataFrame:
    """Build one row per user that maps each browser to its active dates up to `day`, across devices.

    Dates are deduplicated across devices before the lists are built, so even a user with many
    devices has at most one entry per browser and date.
    """
    datelist = DateList(
        keys=("user_id", "browser_type"), dates="device_activity_datelist"
    )
    active_days = (
        _get_device_days(sources, events.UNKNOWN_BROWSER)
        .select(*datelist.keys, "date")
        .distinct()
    )
    return datelist.as_map(
        datelist.snapshot(active_days, day), "browser_type"
    ).withColumn("date", lit(day))
