"""Queries on monthly metric arrays and the reports built from them.

An array has one element per loaded day of its month, with 0 for inactive days. Hits are counted as
logged, including duplicates; hits with a null event time or key column are excluded. Monthly
reports read one row per key instead of every event.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.models import events
from tallyhouse.models.activity import (
    HOST_HITS,
    PAGE_DATELIST,
    PAGE_HITS,
    USER_DATELIST,
    USER_HITS,
    USER_URLS,
    build_hit_arrays,
)
from tallyhouse.operators.audits import (
    union_with_table_name,
    max_value_subquery,
    compute_length_histogram,
)
from tallyhouse.operators.monthly import Measure, MonthlyArrays
from tallyhouse.periods import shift_period
from tallyhouse.plans.late import repair_arrays
from tallyhouse.plans.monthly import MonthlyLoader
from tallyhouse.queries.scratch import (
    run_streaming_job,
    run_daily_upserts,
    run_bucketed_upsert,
    exclude_late_events,
)
from tallyhouse.reports import traffic
from tallyhouse.sources.files import staged
from tallyhouse.sources.raw import Sources, read_source
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import web

JANUARY_8 = date(2023, 1, 8)
JANUARY_31 = date(2023, 1, 31)


def user_metric_arrays_daily_upsert(
    spark: SparkSession,
    source_dir: str,
    first: date = date(2023, 1, 1),
    last: date = date(2023, 1, 3),
) -> DataFrame:
    """Upsert one day at a time into the user hit arrays and return the table."""
    return run_daily_upserts(spark, source_dir, USER_HITS, first, last)


def user_page_reduced_daily_upsert(
    spark: SparkSession, source_dir: str, day: date = JANUARY_8
) -> DataFrame:
    """Upsert a day into the stored hit and visitor arrays per user, host and URL.

    Because the key includes the user, the visitor count is 1 on days with hits and 0 otherwise.
    """
    return run_daily_upserts(spark, source_dir, PAGE_HITS, day, day)


def user_page_reduced_bucketed_upsert(
    spark: SparkSession,
    source_dir: str,
    day: date = JANUARY_8,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert a day into bucketed page arrays, avoiding a shuffle of the month's existing rows.

    `buckets` defaults to the session's number of shuffle partitions.
    """
    return run_bucketed_upsert(spark, source_dir, PAGE_HITS, day, buckets)


def host_reduced_daily_upsert(
    spark: SparkSession, source_dir: str, day: date = JANUARY_8
) -> DataFrame:
    """Upsert a day into each host's stored arrays of hits and exact distinct visitors.

    Anonymous hits count as hits, but not as visitors.
    """
    return run_daily_upserts(spark, source_dir, HOST_HITS, day, day)


def user_metric_arrays_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the monthly hit arrays per user from the full event log in one job."""
    sources = Sources(spark, source_dir)
    loader = MonthlyLoader(USER_HITS, sources, Warehouse.scratch(spark))
    if latest_date := events.get_latest_event_date(sources["web_events"], "user_id"):
        loader.seed(latest_date)
    return loader.read()


def metric_arrays_add_metric(
    spark: SparkSession, source_dir: str, day: date = JANUARY_31
) -> DataFrame:
    """Add a daily distinct URL metric to the table that holds user hits and return the table.

    Each metric has its own partitions, so loading one does not affect the other.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    MonthlyLoader(USER_HITS, sources, warehouse).seed(day)
    url_loader = MonthlyLoader(USER_URLS, sources, warehouse)
    url_loader.seed(shift_period(day, -1))
    url_loader.load(day)
    return url_loader.table.read()


def metric_arrays_late_upsert(
    spark: SparkSession, source_dir: str, through: date = JANUARY_31
) -> DataFrame:
    """Upsert late-arriving events into the hit arrays and return every row with its outcome.

    `action` is `inserted`, `updated` or `untouched`, and `late_hits` counts the hits added.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    loader = MonthlyLoader(USER_HITS, exclude_late_events(sources), warehouse)
    loader.seed(through)
    repairs = repair_arrays(USER_HITS, sources, warehouse).drop("metrics_array")
    outcomes = loader.read().join(
        repairs, ["user_id", "month_start", "metric_name"], "left"
    )
    return outcomes.fillna({"late_hits": 0, "action": "untouched"})


def stream_host_reduced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each host's monthly hit and visitor arrays from the event stream."""
    warehouse = run_streaming_job(spark, source_dir, "web_events", web.host_arrays)
    return warehouse.table(web.LIVE_HOST_ARRAYS).read()


def metric_arrays_daily_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum all user hit arrays element-wise and explode them into a daily series.

    The values match the log's daily counts while summing only one row per user and month. The end
    date is the last day with hits in the series itself, so the log is scanned only once.
    """
    arrays = build_hit_arrays(read_source(spark, source_dir, "web_events"), "user_id")
    metric_columns = {
        "metric_name": lit(USER_HITS.metric),
        "metrics_array": col("hit_array"),
    }
    totals = staged(traffic.daily_metric_totals(arrays.withColumns(metric_columns)))
    last_day = max_value_subquery(totals.filter(col("value") > 0), "daily_date")
    return totals.filter(col("daily_date") <= last_day)


def array_length_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows per array length to check monthly array alignment and date list growth.

    Both are built from daily hit counts per user, aggregated in a single scan of the log.
    """
    hits = events.filter_valid_hits(
        read_source(spark, source_dir, "web_events"), "user_id"
    )
    user_days = staged(hits.groupBy("user_id", "date").count())
    monthly_operator = MonthlyArrays(
        ("user_id",), (Measure("metrics_array", amount="count"),)
    )
    arrays = monthly_operator.build(user_days, max_value_subquery(user_days, "date"))
    datelists = USER_DATELIST.operator.collect(user_days.drop("count"))
    return union_with_table_name(
        {
            USER_HITS.table.name: compute_length_histogram(arrays, "metrics_array"),
            USER_DATELIST.table.name: compute_length_histogram(
                datelists, "dates_active"
            ),
        }
    )


def host_rolling_week_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each host's rolling seven-day hits and weekly growth across month boundaries."""
    host_arrays = staged(
        build_hit_arrays(read_source(spark, source_dir, "web_events"), "host")
    )
    return traffic.rolling_week_hits(host_arrays, traffic.last_active_day(host_arrays))


def host_top_pages(spark: SparkSession, source_dir: str, count: int = 10) -> DataFrame:
    """Return each host's most visited URLs per month from the arrays per user, host and URL."""
    return traffic.top_pages(PAGE_HITS.arrays(Sources(spark, source_dir)), count)


def host_hits_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile hit counts per host and day across three activity tables.

    The counts differ by design; differences are split into unattributed and duplicate hits.
    """
    sources = Sources(spark, source_dir)
    datelists = PAGE_DATELIST.operator.collect(PAGE_DATELIST.feed(sources))
    host_arrays = build_hit_arrays(sources["web_events"], "host")
    page_arrays = build_hit_arrays(sources["web_events"], *events.PAGE_KEY)
    return traffic.hit_reconciliation(host_arrays, page_arrays, datelists)
