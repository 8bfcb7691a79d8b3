"""Run a single load in a scratch warehouse after seeding its initial state."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.sql import literal
from tallyhouse.models.events import is_late
from tallyhouse.models.kinds import HistoryModel, MonthlyModel, SnapshotModel
from tallyhouse.periods import Period, shift_period
from tallyhouse.plans.histories import HistoryLoader
from tallyhouse.plans.monthly import MonthlyLoader
from tallyhouse.plans.snapshots import SnapshotLoader
from tallyhouse.session import run_together
from tallyhouse.sources.bucketed import Bucketing
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.replay import replay
from tallyhouse.sources.warehouse import Warehouse


def run_incremental_load(
    spark: SparkSession, source_dir: str, model: SnapshotModel, period: Period
) -> DataFrame:
    """Seed the previous snapshot, load `period` incrementally and return its stored snapshot."""
    loader = SnapshotLoader(model, Sources(spark, source_dir), Warehouse.scratch(spark))
    loader.seed(shift_period(period, -1))
    loader.load(period)
    return loader.table.snapshot(period)


def run_bucketed_load(
    spark: SparkSession,
    source_dir: str,
    model: SnapshotModel,
    period: Period,
    buckets: int | None,
) -> DataFrame:
    """Run the same load as `run_incremental_load` on a bucketed table."""
    plain = Warehouse.scratch(spark)
    with _bucketed_warehouse(plain, buckets) as warehouse:
        loader = SnapshotLoader(model, Sources(spark, source_dir), warehouse)
        loader.seed(shift_period(period, -1))
        loader.load(period)
    return plain.snapshots(model.table).snapshot(period)


def run_backfill(
    spark: SparkSession,
    source_dir: str,
    model: SnapshotModel,
    last: Period,
    first: Period | None = None,
) -> DataFrame:
    """Run a backfill and return all stored snapshots."""
    loader = SnapshotLoader(model, Sources(spark, source_dir), Warehouse.scratch(spark))
    loader.backfill(last, first)
    return loader.table.read()


def run_history_merge(
    spark: SparkSession, source_dir: str, model: HistoryModel, period: int
) -> HistoryLoader:
    """Merge the stored snapshot of `period` into a seeded history table and return the loader."""
    loader = HistoryLoader(
        model.on_states_only(), Sources(spark, source_dir), Warehouse.scratch(spark)
    )
    run_together(
        spark,
        [partial(loader.seed, period - 1), partial(loader.dimension.seed, period)],
    )
    loader.load(period)
    return loader


def run_daily_upserts(
    spark: SparkSession, source_dir: str, model: MonthlyModel, first: date, last: date
) -> DataFrame:
    """Upsert each day from `first` to `last` in order and return all stored monthly arrays."""
    loader = MonthlyLoader(model, Sources(spark, source_dir), Warehouse.scratch(spark))
    loader.seed(shift_period(first, -1))
    loader.catch_up(last)
    return loader.read()


def run_bucketed_upsert(
    spark: SparkSession,
    source_dir: str,
    model: MonthlyModel,
    day: date,
    buckets: int | None,
) -> DataFrame:
    """Upsert one day into a bucketed table and return all stored monthly arrays."""
    plain = Warehouse.scratch(spark)
    with _bucketed_warehouse(plain, buckets) as warehouse:
        loader = MonthlyLoader(model, Sources(spark, source_dir), warehouse)
        loader.seed(shift_period(day, -1))
        loader.load(day)
    return plain.table(model.table).read()


def run_streaming_job(
    spark: SparkSession,
    source_dir: str,
    source: str,
    job: Callable[..., DataStreamWriter],
) -> Warehouse:
    """Replay `source` through `job`, with one stop and restart, and return the warehouse."""
    warehouse = Warehouse.scratch(spark)
    replay(
        Sources(spark, source_dir), source, warehouse, partial(job, warehouse=warehouse)
    )
    return warehouse


def exclude_late_events(sources: Sources) -> Sources:
    """Return the sources without late-arriving events, as the daily loads originally read them."""
    return sources.replacing(web_events=sources["web_events"].filter(~is_late()))


@contextmanager
def _bucketed_warehouse(plain: Warehouse, buckets: int | None) -> Iterator[Warehouse]:
    """Yield a bucketed version of `plain`, backed by a temporary session catalog database."""
    spark = plain.spark
    database = f"tallyhouse_{uuid4().hex}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    location = plain.files.qualified(plain.path("_database"))
    spark.sql(f"CREATE DATABASE {database} LOCATION {literal(location)}")
    try:
        yield Warehouse(spark, plain.root, Bucketing(database, buckets))
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
