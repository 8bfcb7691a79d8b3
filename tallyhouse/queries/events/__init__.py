"""Queries that clean, enrich and aggregate the web event log.

Hits are dated by event time. Strings are compared exactly and timestamps to the microsecond.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tallyhouse.models import events, visitors
from tallyhouse.operators.dedup import count_rows_per_key
from tallyhouse.plans.ingest import EVENTS_BY_DAY, store_events_by_day
from tallyhouse.queries.scratch import run_streaming_job
from tallyhouse.sources.raw import Sources, read_source
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import web


def web_events_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the hits of known users, recording each hit's row count in `copies`.

    The deduplication key is user, host, URL and event time; device and arrival time are ignored.
    """
    hits = events.filter_valid_hits(
        read_source(spark, source_dir, "web_events"), "user_id"
    )
    return count_rows_per_key(hits, events.HIT_KEY)


def web_events_partition_by_day(
    spark: SparkSession, source_dir: str, copied_on: date = date(2023, 1, 31)
) -> DataFrame:
    """Write the log partitioned by event date and return the row count per partition.

    Rows without an event time have a null date. Rows received by `copied_on` are written first,
    and the rest are appended without rewriting them.
    """
    web_events = read_source(spark, source_dir, "web_events")
    warehouse = Warehouse.scratch(spark)
    in_initial_load = to_date("received_at") <= copied_on
    for batch in (
        web_events.filter(in_initial_load),
        web_events.filter(~in_initial_load),
    ):
        store_events_by_day(batch, warehouse)
    daily_counts = warehouse.table(EVENTS_BY_DAY).read().groupBy("event_date").count()
    return daily_counts.withColumnRenamed("count", "row_count")


def device_events_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich distinct hits from known users and devices with the device's browser.

    Duplicate device rows do not cause join fan-out.
    """
    sources = Sources(spark, source_dir)
    key = ("user_id", "device_id")
    hits = (
        events.filter_valid_hits(sources["web_events"], *key)
        .select(*key, "event_time")
        .distinct()
    )
    enriched = events.with_browser(hits, sources["devices"])
    return enriched.select(*key, "event_time", "browser_type")


def page_daily_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count hits, anonymous hits and exact distinct visitors per host, URL and day."""
    hits = events.filter_valid_hits(
        read_source(spark, source_dir, "web_events"), "host", "url"
    )
    return events.aggregate_daily_traffic(hits, "host", "url")


def approx_host_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate monthly distinct visitors per host and across hosts from stored sketches.

    Daily visitor counts are not additive, because a user can visit on multiple days.
    """
    return visitors.monthly_visitors(_build_visitor_sketches(spark, source_dir))


def approx_host_rolling_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate rolling weekly and monthly visitors per host and day from stored sketches."""
    return visitors.estimate_rolling_visitors(
        _build_visitor_sketches(spark, source_dir)
    )


def stream_web_events_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the event stream and return the table of distinct hits.

    Rows without a user or an event time go to a quarantine table.
    """
    warehouse = run_streaming_job(spark, source_dir, "web_events", web.distinct_hits)
    return warehouse.table(web.DISTINCT_HITS).read().drop("batch_id")


def stream_browser_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count daily hits, users and late hits per browser from the event stream.

    A row is late if it was received after its event date. Late rows are also stored for repairs.
    """
    job = partial(
        web.browser_activity, devices=read_source(spark, source_dir, "devices")
    )
    warehouse = run_streaming_job(spark, source_dir, "web_events", job)
    return warehouse.table(web.BROWSER_DAYS).read().drop("month_start")


def _build_visitor_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    table = Warehouse.scratch(spark).table(visitors.HOST_SKETCHES)
    table.replace(
        visitors.build_daily_sketches(read_source(spark, source_dir, "web_events"))
    )
    return table.read()
