"""Streaming jobs over web events."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    isnull,
    lit,
    sort_array,
    trunc,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions import bitmaps
from tallyhouse.models import events
from tallyhouse.models.activity import HOST_HITS
from tallyhouse.operators.dedup import get_top_n_per_key
from tallyhouse.session import cached
from tallyhouse.sources.raw import SCHEMAS
from tallyhouse.sources.tables import TableSpec, get_partition_scope
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import (
    FILTER_WORDS,
    append_batch,
    append_deduplicated,
    batch_table_spec,
    for_each_batch,
)

DISTINCT_HITS = batch_table_spec(
    "distinct_hits",
    "user_id decimal(38,0), host string, url string, event_time timestamp_ntz, date date",
    "date",
    rebalance=True,
)
INCOMPLETE_EVENTS = batch_table_spec("incomplete_events", SCHEMAS["web_events"])
LATE_EVENTS = batch_table_spec("late_events", SCHEMAS["web_events"])

USER_CHANGES = batch_table_spec(
    "user_activity_changes",
    "user_id string, dates_active array<date>, last_active date, datelist_int bigint",
)

LIVE_HOST_ARRAYS = replace(HOST_HITS.table, name="live_host_arrays")

# Users already counted for each day. Only users not yet recorded increment the visitor count.
HOST_VISITORS, BROWSER_USERS = (
    batch_table_spec(
        name, f"{key} string, user_id decimal(38,0), date date", "date", rebalance=True
    )
    for name, key in (("host_visitors", "host"), ("browser_users", "browser_type"))
)

BROWSER_DAYS = TableSpec(
    name="browser_daily_activity",
    columns="""
        date date, browser_type string, hits bigint, active_users bigint, late_hits bigint,
        month_start date
    """,
    partition_by=("month_start",),
    key=("month_start", "date", "browser_type"),
)


def distinct_hits(
    web_events: DataFrame, warehouse: Warehouse, broadcast_limit: int = FILTER_WORDS
) -> DataStreamWriter:
    """Append distinct hits to a date-partitioned table; quarantine rows with a null user or time.

    Each batch is deduplicated against the existing hits for its dates, so duplicates are detected
    however late they arrive. Regardless of batch size, a Bloom filter of at most `broadcast_limit`
    words is broadcast first, so that few existing hits other than the duplicates are shuffled.
    """
    table = warehouse.table(DISTINCT_HITS)
    quarantine = warehouse.table(INCOMPLETE_EVENTS)

    def quarantine_incomplete(batch_df: DataFrame, batch_id: int) -> None:
        is_incomplete = isnull("user_id") | isnull("event_time")
        append_batch(quarantine, batch_df.filter(is_incomplete), batch_id)

    def append_new_hits(batch_df: DataFrame, batch_id: int) -> None:
        append_deduplicated(
            table,
            events.filter_valid_hits(batch_df, "user_id"),
            batch_id,
            broadcast_limit,
        )

    return for_each_batch(
        web_events,
        warehouse,
        DISTINCT_HITS.name,
        append_new_hits,
        quarantine_incomplete,
    )


def user_activity(
    web_events: DataFrame, warehouse: Warehouse, compact_every: int = 24
) -> DataStreamWriter:
    """Maintain each user's active dates, last active date and activity bitmap as of that date.

    The dates are kept in Spark's state store, one entry per user, so a batch's cost depends only on
    the users it affects. Their rows are appended to a changelog table, which `read_current_users`
    reads. The changelog is compacted to one row per user every `compact_every` batches.
    """
    table = warehouse.table(USER_CHANGES)
    dates = col("dates_active")
    users = (
        events.filter_valid_hits(web_events, "user_id")
        .groupBy("user_id")
        .agg(sort_array(collect_set("date"), asc=False).alias("dates_active"))
        .select(
            col("user_id").cast("string"),
            dates,
            dates[0].alias("last_active"),
            bitmaps.dates_to_bitmap(dates, dates[0]).alias("datelist_int"),
        )
    )

    def write_changes(changes: DataFrame, batch_id: int) -> None:
        def with_batch_id(df: DataFrame) -> DataFrame:
            return df.withColumn("batch_id", lit(batch_id))

        if (batch_id + 1) % compact_every:
            table.replace(changes, batch_id=batch_id)
        else:
            table.rewrite(
                lambda df: with_batch_id(
                    _get_latest_user_records(df.unionByName(with_batch_id(changes)))
                )
            )

    return for_each_batch(
        users, warehouse, USER_CHANGES.name, write_changes
    ).outputMode("update")


def read_current_users(warehouse: Warehouse) -> DataFrame:
    """Return the latest record for each user written by the `user_activity` job."""
    return _get_latest_user_records(warehouse.table(USER_CHANGES).read())


def host_arrays(web_events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each host's monthly arrays of hit counts and exact distinct visitor counts.

    Each batch increments the counts by its hits and first-seen visitors, with no recomputation.
    """
    table = warehouse.table(LIVE_HOST_ARRAYS)
    arrays = HOST_HITS.operator
    seen_visitors = warehouse.table(HOST_VISITORS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_visitors = append_deduplicated(
            seen_visitors, batch_df.dropna(subset="user_id"), batch_id
        )
        increments = batch_df.withColumn("hits", lit(1)).unionByName(
            new_visitors.withColumn("visitors", lit(1)), allowMissingColumns=True
        )
        add_increments = partial(arrays.add_counts, increments=arrays.build(increments))
        table.rewrite_once(batch_id, add_increments, **_get_month_partitions(batch_df))

    hits = events.filter_valid_hits(web_events, "host").select(
        "host", "date", "user_id"
    )
    return for_each_batch(hits, warehouse, LIVE_HOST_ARRAYS.name, process_batch)


def browser_activity(
    web_events: DataFrame, devices: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Count hits and exact active users per day and browser, and record late events.

    Late events are counted separately, and all of them are written to `late_events`, which is the
    input to the repair plans.
    """
    table = warehouse.table(BROWSER_DAYS)
    late_events = warehouse.table(LATE_EVENTS)
    seen_users = warehouse.table(BROWSER_USERS)
    is_late = events.is_late()
    totals = [
        zeroifnull(F.sum(n)).alias(n) for n in ("hits", "active_users", "late_hits")
    ]

    def append_late_events(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(late_events, batch_df.filter(is_late), batch_id)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        device_visits = (
            events.filter_valid_hits(batch_df, "user_id", "device_id")
            .groupBy("device_id", "date", "user_id")
            .agg(count_if(~is_late).alias("hits"), count_if(is_late).alias("late_hits"))
        )
        visits = events.with_browser(device_visits, devices, events.UNKNOWN_BROWSER)
        with cached(visits):
            new_users = append_deduplicated(
                seen_users, visits.filter("hits > 0"), batch_id
            )
            increments = visits.unionByName(
                new_users.withColumn("active_users", lit(1)), allowMissingColumns=True
            )

            def add_increments(existing: DataFrame) -> DataFrame:
                combined = existing.unionByName(increments, allowMissingColumns=True)
                return combined.groupBy("date", "browser_type").agg(
                    *totals, _month_start()
                )

            table.rewrite_once(
                batch_id, add_increments, **_get_month_partitions(visits)
            )

    return for_each_batch(
        web_events, warehouse, BROWSER_DAYS.name, update_counts, append_late_events
    )


def _month_start() -> Column:
    return trunc("date", "month").alias("month_start")


def _get_month_partitions(df: DataFrame) -> dict[str, list]:
    return get_partition_scope(df.select(_month_start()), ["month_start"])


def _get_latest_user_records(user_changes: DataFrame) -> DataFrame:
    latest = get_top_n_per_key(
        user_changes, ["user_id"], [desc("batch_id")], 1, "_rank"
    )
    return latest.drop("_rank", "batch_id")
