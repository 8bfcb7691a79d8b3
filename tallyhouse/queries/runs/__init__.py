"""Queries that run multi-table load plans or report on the tables they produce."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, min_by, size, struct, to_date

from tallyhouse.models.activity import DEVICE_DATELIST, USER_DATELIST, USER_HITS
from tallyhouse.models.actors import ACTORS
from tallyhouse.models.kinds import SnapshotModel
from tallyhouse.models.players import PLAYERS
from tallyhouse.periods import shift_period, span
from tallyhouse.plans import daily, deliveries, stored
from tallyhouse.plans.ingest import partition_sources_by_day
from tallyhouse.plans.rebuild import Horizon, summarize_core_tables, rebuild
from tallyhouse.plans.snapshots import SnapshotLoader
from tallyhouse.queries.actors import DEFAULT_YEAR
from tallyhouse.queries.players import SEASON
from tallyhouse.reports.loads import compare_period_summaries
from tallyhouse.session import run_together
from tallyhouse.sources.files import staged
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.tables import get_partition_scope
from tallyhouse.sources.warehouse import Warehouse


def web_models_daily_run(
    spark: SparkSession, source_dir: str, day: date = date(2023, 1, 31)
) -> DataFrame:
    """Load a day into the five activity tables, restarting after two, and return control totals."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    daily.seed_activity(sources, warehouse, shift_period(day, -1))
    daily.run_day(sources, warehouse, day, stop_after=2)
    daily.run_day(sources, warehouse, day)
    return daily.summarize_day(warehouse, day)


def web_deliveries_append_and_load(
    spark: SparkSession, source_dir: str, start: date = date(2023, 1, 31)
) -> DataFrame:
    """Load daily batches into the log and the five activity tables and return totals per run.

    The warehouse is initialized with events received by `start`, and the next batch is loaded
    twice. For each run and event date, `new_rows` counts the rows added by that batch; the other
    totals reflect the log and the tables after that run.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    devices = sources["devices"]
    received_date = to_date("received_at")
    deliveries.initialize_event_log(
        sources["web_events"].filter(received_date <= start), devices, warehouse, start
    )
    pending = (
        sources["web_events"]
        .filter(received_date > start)
        .withColumn("delivery_date", received_date)
    )
    pending = staged(pending, by="delivery_date")

    def summarize_run(day: date) -> DataFrame:
        new_rows = count_if(col("delivery").startswith(str(day))).alias("new_rows")
        daily_totals = deliveries.reconcile_daily_totals(warehouse, day, new_rows)
        return daily_totals.select(lit(day).alias("delivery_date"), "*")

    run_summaries = [summarize_run(start).limit(0)]
    for day in sorted(get_partition_scope(pending, ["delivery_date"])["delivery_date"]):
        for _ in range(2 if len(run_summaries) == 1 else 1):
            deliveries.load_event_batch(
                pending.filter(col("delivery_date") == day), devices, warehouse
            )
        run_summaries.append(staged(summarize_run(day)))
    return reduce(DataFrame.union, run_summaries)


def web_models_rollback(
    spark: SparkSession,
    source_dir: str,
    day: date = date(2023, 1, 30),
    loaded_through: date = date(2023, 2, 1),
) -> DataFrame:
    """Load the five activity tables past `day`, then roll them back to it.

    Returns each period's totals before and after the rollback. The totals count active days for
    plain date lists and hits for the other tables.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    daily.seed_activity(sources, warehouse, day)
    rollback_dates = span(shift_period(day, 1), loaded_through)
    by_day = partition_sources_by_day(sources, rollback_dates)
    for load_date in rollback_dates:
        daily.run_day(by_day, warehouse, load_date)
    summary_before = staged(daily.summarize_periods(warehouse))
    daily.roll_back(warehouse, day)
    return compare_period_summaries(summary_before, daily.summarize_periods(warehouse))


def warehouse_full_rebuild(
    spark: SparkSession,
    source_dir: str,
    season: int | None = None,
    film_year: int | None = None,
    day: date | None = None,
) -> DataFrame:
    """Rebuild the ten core tables, restarting after six, and return a summary of each table.

    The tables cover all source data by default. If a cutoff period is given, `rows_beyond_horizon`
    counts the source rows after it. `built_after_restart` flags tables built by the second run.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    horizon = Horizon(season, film_year, day)
    run_rebuild = partial(
        rebuild, sources, warehouse, horizon.resolved(sources), "full"
    )
    run_rebuild(stop_after=6)
    after_restart = col("table_name").isin(run_rebuild()).alias("built_after_restart")
    return summarize_core_tables(warehouse, horizon.rows_beyond(sources)).select(
        "*", after_restart
    )


def warehouse_activity_report(
    spark: SparkSession, source_dir: str, day: date = date(2023, 1, 31)
) -> DataFrame:
    """Load three activity tables and report member and hit counts by activity level.

    The report reads only the stored tables. A user or device is `daily`, `weekly`, `monthly` or
    `dormant` based on its last activity as of `day`.
    """
    warehouse = Warehouse.scratch(spark)
    loaders = daily.get_activity_loaders(Sources(spark, source_dir), warehouse)
    required = (
        loaders[model.table.name]
        for model in (USER_DATELIST, DEVICE_DATELIST, USER_HITS)
    )
    run_together(spark, [partial(loader.seed, day) for loader in required])
    return stored.activity_levels(warehouse, day)


def warehouse_entity_lookup(
    spark: SparkSession,
    source_dir: str,
    season: int = SEASON,
    film_year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Backfill both dimensions and return all snapshot rows for one player and one actor.

    Selects the player with the most seasons and the actor with the most films, breaking ties by
    ascending name. The selection reads only the stored tables.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    targets = ((PLAYERS, season), (ACTORS, film_year))
    backfills = [
        partial(SnapshotLoader(model, sources, warehouse).backfill, end)
        for model, end in targets
    ]
    run_together(spark, backfills)

    def get_top_entity_snapshots(model: SnapshotModel, end: int) -> DataFrame:
        dimension = model.operator
        key_column = model.operator.keys[0]
        top_entity_expr = min_by(
            key_column, struct(-size(dimension.history), key_column)
        )
        entity = (
            warehouse.snapshots(model.table)
            .snapshot(end)
            .agg(top_entity_expr)
            .first()[0]
        )
        return stored.read_entity_rows(warehouse, model.table.name, entity).select(
            lit(model.table.name).alias("table_name"),
            col(key_column).alias("entity"),
            col(dimension.period).alias("period"),
            dimension.history,
            col(dimension.label).alias("class_label"),
            "is_active",
        )

    player_rows, actor_rows = (
        get_top_entity_snapshots(model, end) for model, end in targets
    )
    combined = player_rows.unionByName(actor_rows, allowMissingColumns=True)
    return combined.select(*player_rows.columns[:4], *actor_rows.columns[3:])
