"""Incremental load for an event log that arrives in batches: append a batch and update the tables.

A run reads the new days in full and, for earlier days, only the users that appear in the batch.
New and late-arriving events are merged together, so each table is written once per batch.
Only stored rows whose keys have such events are shuffled and merged; the rest are copied.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, lit, zeroifnull

from tallyhouse.errors import MissingPeriod
from tallyhouse.models import activity
from tallyhouse.models.kinds import MonthlyModel, SnapshotModel
from tallyhouse.operators.joins import split_by_bloom_filter
from tallyhouse.operators.monthly import sum_slots, explode_to_daily
from tallyhouse.periods import shift_period, span
from tallyhouse.plans import daily
from tallyhouse.plans.ingest import (
    EVENTS_BY_DAY,
    get_batch_date_range,
    store_events_by_day,
)
from tallyhouse.plans.late import get_affected_events
from tallyhouse.plans.monthly import MonthlyLoader
from tallyhouse.plans.snapshots import SnapshotLoader
from tallyhouse.session import run_together
from tallyhouse.sources.files import staged
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.tables import get_partition_scope
from tallyhouse.sources.warehouse import Warehouse


def initialize_event_log(
    history: DataFrame, devices: DataFrame, warehouse: Warehouse, through: date
) -> None:
    """Write historical events as the log's first batch and build the five activity tables."""
    store_events_by_day(history, warehouse)
    events = warehouse.table(EVENTS_BY_DAY).read()
    sources = Sources(warehouse.spark, web_events=events, devices=devices)
    daily.seed_activity(sources, warehouse, through)


def load_event_batch(
    batch: DataFrame, devices: DataFrame, warehouse: Warehouse
) -> None:
    """Append `batch` to the log and load the five activity tables through its last received date.

    Late-arriving rows are merged; rows dated after that day stay in the log for a later run. A
    batch missing a declared column is rejected before any write. The load is idempotent, even after
    a failure. It never decreases a count: to remove events, roll the tables back.
    """
    spark = warehouse.spark
    event_log = warehouse.table(EVENTS_BY_DAY)
    watermarks = [
        _get_last_loaded_day(loader)
        for loader in daily.get_activity_loaders(Sources(spark), warehouse).values()
    ]
    if (batch_id := store_events_by_day(batch, warehouse)) is None:
        return
    through = max(get_batch_date_range(batch_id)[1], *watermarks)
    min_watermark = min(watermarks)
    new_days = span(shift_period(min_watermark, 1), through)

    # A table that lags after a failed run or a rollback is also missing the later batches.
    pending_batch_ids = (
        stored_id
        for stored_id in event_log.values("delivery")
        if get_batch_date_range(stored_id)[0] > min_watermark
    )
    late_events = event_log.read(
        delivery=sorted({batch_id, *pending_batch_ids})
    ).filter(col("event_date") <= min_watermark)
    late_days = get_partition_scope(late_events, ["event_date"])["event_date"]
    affected_events = get_affected_events(
        late_events, event_log.read(event_date=late_days), ["user_id"]
    )
    events = event_log.read(event_date=new_days).union(staged(affected_events))

    def merge_into_table(
        loader: SnapshotLoader | MonthlyLoader, watermark: date
    ) -> None:
        if isinstance(loader, MonthlyLoader):
            loader.merge([*late_days, *new_days], through)
        else:
            operator = loader.model.operator
            incoming = staged(loader.rows)
            affected, unaffected = split_by_bloom_filter(
                loader.table.snapshot(watermark), incoming, operator.keys
            )
            merged = operator.merge(affected, incoming, through, loader.table.colocate)
            loader.table.publish(merged, through, kept=unaffected)

    loaders = daily.get_activity_loaders(
        Sources(spark, web_events=events, devices=devices), warehouse
    )
    run_together(
        spark,
        [
            partial(merge_into_table, *pair)
            for pair in zip(loaders.values(), watermarks)
        ],
    )


def reconcile_daily_totals(
    warehouse: Warehouse, as_of: date, *extra_aggs: Column
) -> DataFrame:
    """Return `log_rows` and the totals of the five activity tables for each `date` in the log.

    Date lists are read from the `as_of` snapshot. Rows without an event time have a null date.
    `extra_aggs` are additional counts over the log's rows.
    """

    def get_array_totals(model: MonthlyModel, name: str) -> DataFrame:
        arrays = warehouse.table(model.table).read(metric_name=model.metric)
        counts = col(model.operator.measures[0].array).cast("array<bigint>")
        daily_rows = explode_to_daily(
            sum_slots(arrays.withColumn(name, counts), [], name), [], name
        )
        return daily_rows.select("date", col("value").alias(name))

    def get_datelist_counts(model: SnapshotModel, name: str) -> DataFrame:
        operator = model.operator
        snapshot = warehouse.snapshots(model.table).snapshot(as_of)
        daily_rows = snapshot.select(
            inline(arrays_zip(operator.dates, *operator.counts))
        )
        count_col = col(operator.counts[0]) if operator.counts else lit(1)
        return daily_rows.select(
            col(operator.dates).alias("date"), count_col.alias(name)
        )

    events_by_date = (
        warehouse.table(EVENTS_BY_DAY).read().groupBy(col("event_date").alias("date"))
    )
    metric_dfs = [
        events_by_date.agg(*extra_aggs, count("*").alias("log_rows")),
        get_array_totals(activity.USER_HITS, "site_hits"),
        get_datelist_counts(activity.USER_DATELIST, "active_users"),
        get_datelist_counts(activity.DEVICE_DATELIST, "device_pairs"),
        get_array_totals(activity.PAGE_HITS, "page_hits"),
        get_datelist_counts(activity.PAGE_DATELIST, "distinct_hits"),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    totals = (zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:])
    return combined.groupBy("date").agg(*totals).filter("log_rows > 0")


def _get_last_loaded_day(loader: SnapshotLoader | MonthlyLoader) -> date:
    if isinstance(loader, MonthlyLoader):
        return loader.loaded_through()
    if not (days := loader.table.loaded_periods()):
        raise MissingPeriod(f"{loader.model.table.name} is empty; seed it first")
    return days[-1]
