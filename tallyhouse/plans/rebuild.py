"""Full rebuild of the ten core tables from the six sources."""

from collections.abc import Callable, Mapping
from dataclasses import astuple, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.models.actors import ACTORS, ACTORS_SCD
from tallyhouse.models.events import event_day
from tallyhouse.models.games import GAME_FACTS
from tallyhouse.models.players import PLAYERS, PLAYERS_SCD
from tallyhouse.operators.audits import union_with_table_name
from tallyhouse.periods import Period
from tallyhouse.plans import daily
from tallyhouse.plans.catalog import Loader, get_table
from tallyhouse.plans.facts import load_game_facts
from tallyhouse.plans.histories import HistoryLoader
from tallyhouse.plans.monthly import MonthlyLoader
from tallyhouse.session import run_together
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

# Tables grouped by time grain: season, film year and event date.
_TABLE_GROUPS = (
    (PLAYERS.table.name, PLAYERS_SCD.table.name),
    (ACTORS.table.name, ACTORS_SCD.table.name),
    daily.TABLES,
)
CORE_TABLES = (*(name for group in _TABLE_GROUPS for name in group), GAME_FACTS.name)
# Fallback end date for the month arrays when the log has no dated events.
_EPOCH_DATE = date(1970, 1, 1)


@dataclass(frozen=True)
class Horizon:
    """Inclusive cutoffs for a rebuild: the last season, film year and event date to load.

    None means the latest period in the sources, so no rows are excluded.
    """

    season: int | None = None
    film_year: int | None = None
    day: date | None = None

    def resolved(self, sources: Sources) -> "Horizon":
        """Return a copy with each unset cutoff replaced by its source's latest period, if any."""
        cutoffs = (
            periods.agg(F.max("period")).first()[0] if cutoff is None else cutoff
            for cutoff, periods in zip(astuple(self), _get_source_periods(sources))
        )
        return Horizon(*cutoffs)

    def rows_beyond(self, sources: Sources) -> dict[str, int]:
        """Count the source rows after the cutoff for each core table."""
        counts = dict.fromkeys(CORE_TABLES, 0)
        for cutoff, periods, tables in zip(
            astuple(self), _get_source_periods(sources), _TABLE_GROUPS
        ):
            if cutoff is not None:
                counts |= dict.fromkeys(
                    tables, periods.filter(col("period") > cutoff).count()
                )
        return counts


def rebuild(
    sources: Sources,
    warehouse: Warehouse,
    horizon: Horizon,
    run_name: str,
    stop_after: int | None = None,
) -> list[str]:
    """Rebuild the tables that the run `run_name` has not completed yet, and return their names.

    Every table passes its schema and key checks and is left ready for incremental loads. Existing
    periods that the rebuild does not write are unpublished, so the result matches a fresh build.
    Calling this again with the same name and horizon resumes the run; anything else starts over.
    `stop_after` limits the number of tables rebuilt in this call.
    """
    horizon = horizon.resolved(sources)
    run_id = f"{run_name}-{horizon.season}-{horizon.film_year}-{horizon.day}"
    progress = warehouse.progress(f"_rebuilds/{run_id}")
    completed = progress.entries()
    stages = _plan_rebuild_stages(sources, warehouse, horizon)
    pending = [name for stage in stages for name in stage if name not in completed][
        :stop_after
    ]

    def build_and_record(name: str, build: Callable[[], None]) -> None:
        build()
        progress.record(name)

    for stage in stages:
        builds = [
            partial(build_and_record, name, stage[name])
            for name in stage
            if name in pending
        ]
        run_together(warehouse.spark, builds)
    return pending


def summarize_core_tables(
    warehouse: Warehouse, excluded_counts: Mapping[str, int]
) -> DataFrame:
    """Return each core table's row count, first and last period, and excluded source row count."""

    def summarize_table(table: Table) -> DataFrame:
        period_col = table.spec.partition_by[-1]
        return table.read().agg(
            count("*").alias("row_count"),
            F.min(period_col).cast("string").alias("first_period"),
            F.max(period_col).cast("string").alias("last_period"),
            lit(excluded_counts[table.spec.name])
            .cast("bigint")
            .alias("rows_beyond_horizon"),
        )

    return union_with_table_name(
        {name: summarize_table(get_table(name, warehouse)) for name in CORE_TABLES}
    )


def _plan_rebuild_stages(
    sources: Sources, warehouse: Warehouse, horizon: Horizon
) -> list[dict[str, Callable[[], None]]]:
    """Plan two stages: tables built from sources, then histories built from stored dimensions."""
    player_loader = HistoryLoader(PLAYERS_SCD, sources, warehouse)
    actor_loader = HistoryLoader(ACTORS_SCD, sources, warehouse)
    activity_loaders = daily.get_activity_loaders(sources, warehouse)
    from_sources = {
        PLAYERS.table.name: partial(
            _rebuild_table, player_loader.dimension, horizon.season
        ),
        ACTORS.table.name: partial(
            _rebuild_table, actor_loader.dimension, horizon.film_year
        ),
        GAME_FACTS.name: partial(load_game_facts, sources, warehouse),
        **{
            name: partial(_rebuild_table, loader, horizon.day)
            for name, loader in activity_loaders.items()
        },
    }
    from_dimensions = {
        PLAYERS_SCD.table.name: partial(_rebuild_table, player_loader, horizon.season),
        ACTORS_SCD.table.name: partial(_rebuild_table, actor_loader, horizon.film_year),
    }
    return [from_sources, from_dimensions]


def _rebuild_table(load: Loader, last: Period | None) -> None:
    """Replace a table's contents with the source data through `last`, or empty it if None."""
    if isinstance(load, MonthlyLoader):
        load.seed(last or _EPOCH_DATE)
        return
    written_periods = [last]
    if isinstance(last, date):
        load.seed(last)
    elif last is not None and isinstance(load, HistoryLoader):
        load.seed_from_snapshots(last)
    elif last is not None:
        written_periods = load.backfill(last)
    load.table.withdraw(
        [
            period
            for period in load.table.loaded_periods()
            if period not in written_periods
        ]
    )


def _get_source_periods(sources: Sources) -> list[DataFrame]:
    """Select a `period` column from each of the season, film and event sources."""
    events = sources["web_events"]
    return [
        sources["player_seasons"].select(col("season").alias("period")),
        sources["actor_films"].select(col("film_year").alias("period")),
        events.select(event_day(events).alias("period")),
    ]
