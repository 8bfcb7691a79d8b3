"""Daily job that loads one day of web events into the five core activity tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from tallyhouse.errors import MissingPeriod
from tallyhouse.models.activity import (
    DEVICE_DATELIST,
    PAGE_DATELIST,
    PAGE_HITS,
    USER_DATELIST,
    USER_HITS,
)
from tallyhouse.models.kinds import MonthlyModel, SnapshotModel
from tallyhouse.operators.audits import union_with_table_name
from tallyhouse.periods import shift_period, span
from tallyhouse.plans.ingest import partition_sources_by_day
from tallyhouse.plans.monthly import MonthlyLoader
from tallyhouse.plans.snapshots import SnapshotLoader
from tallyhouse.reports.loads import control_total, sum_count_array
from tallyhouse.session import cached, run_together
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.warehouse import Warehouse

DATELISTS = (USER_DATELIST, DEVICE_DATELIST, PAGE_DATELIST)
MONTH_ARRAYS = (USER_HITS, PAGE_HITS)
TABLES = tuple(model.table.name for model in (*DATELISTS, *MONTH_ARRAYS))


def get_activity_loaders(
    sources: Sources, warehouse: Warehouse
) -> dict[str, SnapshotLoader | MonthlyLoader]:
    """Return the five activity loaders, keyed by table name. They are independent of each other."""
    loaders = [
        *(SnapshotLoader(model, sources, warehouse) for model in DATELISTS),
        *(MonthlyLoader(model, sources, warehouse) for model in MONTH_ARRAYS),
    ]
    return {loader.model.table.name: loader for loader in loaders}


def seed_activity(sources: Sources, warehouse: Warehouse, end_date: date) -> None:
    """Backfill the five tables from all events up to `end_date`, so that daily runs can follow."""
    loaders = get_activity_loaders(sources, warehouse).values()
    run_together(
        warehouse.spark, [partial(loader.seed, end_date) for loader in loaders]
    )


def run_day(
    sources: Sources, warehouse: Warehouse, day: date, stop_after: int | None = None
) -> list[str]:
    """Load `day` into the tables that do not have it yet, and return their names.

    Each table tracks its own completed days, so a restart runs only the pending loads. Nothing is
    written unless all pending tables have the previous day. `stop_after` limits the number of
    tables loaded.
    """
    loaders = get_activity_loaders(sources, warehouse)
    pending = [name for name, loader in loaders.items() if not loader.is_loaded(day)]
    require_day(warehouse, shift_period(day, -1), pending)
    _load_day(sources, warehouse, day, pending[:stop_after])
    return pending[:stop_after]


def reload_days(
    sources: Sources, warehouse: Warehouse, start_date: date, end_date: date
) -> None:
    """Reload a date range into all five tables after its events have been corrected.

    Each snapshot builds on the previous one, so `end_date` should be the latest loaded day.
    """
    days = span(start_date, end_date)
    partitioned_sources = partition_sources_by_day(sources, days)
    for day in days:
        _load_day(partitioned_sources, warehouse, day, TABLES)


def roll_back(warehouse: Warehouse, day: date) -> None:
    """Roll the five tables back to their state as of `day`, without reading any source.

    The removed days can then be reloaded. If interrupted, call again to complete the rollback.
    """
    require_day(warehouse, day)

    def roll_back_table(loader: SnapshotLoader | MonthlyLoader) -> None:
        if isinstance(loader, MonthlyLoader):
            loader.roll_back(day)
        else:
            loader.table.withdraw(loader.table.loaded_periods(after=day))

    loaders = get_activity_loaders(Sources(warehouse.spark), warehouse).values()
    run_together(
        warehouse.spark, [partial(roll_back_table, loader) for loader in loaders]
    )


def require_day(
    warehouse: Warehouse, day: date, tables: Sequence[str] = TABLES
) -> None:
    """Raise `MissingPeriod` unless `day` is fully loaded in all `tables`."""
    loaders = get_activity_loaders(Sources(warehouse.spark), warehouse)
    if incomplete_tables := [
        name for name in tables if not loaders[name].is_loaded(day)
    ]:
        raise MissingPeriod(f"{day} is not stored in {', '.join(incomplete_tables)}")


def summarize_day(warehouse: Warehouse, day: date) -> DataFrame:
    """Return control totals for the stored snapshots of `day` and the arrays of its month.

    `total` counts active days for plain date lists, and hits for the other tables.
    """
    totals = {}
    for model in DATELISTS:
        snapshot_df = warehouse.snapshots(model.table).snapshot(day)
        totals[model.table.name] = control_total(
            snapshot_df, _control_total_expr(model)
        )
    for model in MONTH_ARRAYS:
        partition = {"metric_name": model.metric, "month_start": day.replace(day=1)}
        monthly_df = warehouse.table(model.table).read(**partition)
        totals[model.table.name] = control_total(monthly_df, _control_total_expr(model))
    return union_with_table_name(totals)


def summarize_periods(warehouse: Warehouse) -> DataFrame:
    """Return control totals for every stored `period`, with the monthly array length as `slots`."""

    def aggregate_by_period(
        df: DataFrame, period_col: str, amount: Column, length: Column
    ) -> DataFrame:
        aggregates = {
            "row_count": count("*"),
            "total": F.sum(amount),
            "slots": F.max(length),
        }
        by_period = df.groupBy(col(period_col).alias("period"))
        return by_period.agg(*(expr.alias(name) for name, expr in aggregates.items()))

    summaries = {}
    for model in DATELISTS:
        df, null_length = warehouse.snapshots(model.table).read(), lit(None).cast("int")
        summaries[model.table.name] = aggregate_by_period(
            df, "date", _control_total_expr(model), null_length
        )
    for model in MONTH_ARRAYS:
        df = warehouse.table(model.table).read(metric_name=model.metric)
        length = size(model.operator.measures[0].array)
        summaries[model.table.name] = aggregate_by_period(
            df, "month_start", _control_total_expr(model), length
        )
    return union_with_table_name(summaries)


def _control_total_expr(model: SnapshotModel | MonthlyModel) -> Column:
    if isinstance(model, MonthlyModel):
        return sum_count_array(model.operator.measures[0].array)
    datelist = model.operator
    return (
        sum_count_array(datelist.counts[0]) if datelist.counts else size(datelist.dates)
    )


def _load_day(
    sources: Sources, warehouse: Warehouse, day: date, tables: Sequence[str]
) -> None:
    """Load `day` into `tables` concurrently, caching its events so they are read only once."""
    with cached(sources.during(day, day)["web_events"]) as events:
        loaders = get_activity_loaders(sources.replacing(web_events=events), warehouse)
        run_together(
            warehouse.spark, [partial(loaders[name].load, day) for name in tables]
        )
