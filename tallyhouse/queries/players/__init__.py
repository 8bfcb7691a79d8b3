"""Queries on the player dimension and its SCD tables.

A player appears from their first season onward and is active in seasons with a source row. The
scoring class is based on the points in their latest row and carries forward over inactive seasons.
Names are compared exactly.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.learning import points
from tallyhouse.models.players import (
    CONFORMED_SEASONS,
    PLAYER_ATTRIBUTES_SCD,
    PLAYERS,
    PLAYERS_SCD,
    conform_seasons,
)
from tallyhouse.operators.audits import get_latest_period_per_key
from tallyhouse.plans.histories import HistoryLoader
from tallyhouse.plans.snapshots import SnapshotLoader
from tallyhouse.queries.scratch import (
    run_backfill,
    run_incremental_load,
    run_history_merge,
    run_streaming_job,
)
from tallyhouse.reports import careers
from tallyhouse.reports.loads import player_snapshot_totals
from tallyhouse.sources.raw import Sources, read_source
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sports import LIVE_PLAYERS_SCD, player_history

SEASON = 2022


def players_season_load(
    spark: SparkSession, source_dir: str, season: int = SEASON
) -> DataFrame:
    """Incrementally load a season into the player dimension and return its snapshot.

    This yearly load reads only the previous season's snapshot and the new rows.
    """
    return run_incremental_load(spark, source_dir, PLAYERS, season)


def players_snapshots_backfill(
    spark: SparkSession, source_dir: str, through: int = SEASON
) -> DataFrame:
    """Backfill every season's snapshot of the player dimension in one job.

    Equivalent to loading season by season. Use it for an initial load or after a correction.
    """
    return run_backfill(spark, source_dir, PLAYERS, through)


def players_catch_up_resume(
    spark: SparkSession, source_dir: str, through: int = SEASON, stop_after: int = 2009
) -> DataFrame:
    """Load an empty player dimension by season, restarting midway, and return totals per snapshot.

    The second run resumes using only the state persisted by the first.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    SnapshotLoader(PLAYERS, sources, warehouse).catch_up(min(stop_after, through))
    loader = SnapshotLoader(PLAYERS, sources, warehouse)
    loader.catch_up(through)
    return player_snapshot_totals(loader.table.read())


def players_history_unnest(
    spark: SparkSession, source_dir: str, season: int = SEASON
) -> DataFrame:
    """Flatten a snapshot's nested season histories into rows, alongside the snapshot's values.

    Nesting is lossless, so this recovers the source rows without a join.
    """
    snapshot = PLAYERS.snapshot(Sources(spark, source_dir), season)
    dimension = PLAYERS.operator
    return dimension.unnest(snapshot, dimension.label, dimension.idle, dimension.period)


def star_players_improvement(
    spark: SparkSession, source_dir: str, season: int = 2001
) -> DataFrame:
    """Rank a snapshot's star players by the ratio of latest to first-season points per game.

    A first-season value of 0 is treated as 1. A missing value gives null, which ranks first.
    """
    return careers.star_improvement(
        PLAYERS.snapshot(Sources(spark, source_dir), season)
    )


def player_status_by_season(
    spark: SparkSession, source_dir: str, through: int = SEASON
) -> DataFrame:
    """Count new, continuing, returned and retired players in each snapshot."""
    return careers.status_by_season(_build_player_snapshots(spark, source_dir, through))


def scoring_class_transitions(
    spark: SparkSession, source_dir: str, through: int = SEASON
) -> DataFrame:
    """Return player transitions between scoring classes in consecutive seasons.

    `share` is the fraction among the season's active players with the same previous class.
    """
    return careers.class_transitions(PLAYERS.feed(Sources(spark, source_dir)), through)


def player_latest_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each player's latest season and its lag behind the latest season in the source."""
    seasons = read_source(spark, source_dir, "player_seasons")
    renames = {"latest": "latest_season", "behind": "seasons_behind"}
    return get_latest_period_per_key(
        seasons, ["player_name"], "season"
    ).withColumnsRenamed(renames)


def players_schema_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the season rows in their declared nested schema, flagging failed casts.

    A draft year such as `Undrafted` becomes null and sets `cast_failed`; no row is dropped.
    """
    table = Warehouse.scratch(spark).table(CONFORMED_SEASONS)
    table.replace(conform_seasons(read_source(spark, source_dir, "player_seasons")))
    return table.read()


def players_change_streaks(
    spark: SparkSession, source_dir: str, through: int = SEASON
) -> DataFrame:
    """Identify changes in each player's class or active status and the streaks between them.

    Each streak is one SCD Type 2 version, so this shows why a version was created.
    """
    return PLAYERS_SCD.operator.streaks(
        _build_player_snapshots(spark, source_dir, through)
    )


def players_scd_backfill(
    spark: SparkSession, source_dir: str, as_of: int = 2021
) -> DataFrame:
    """Backfill the SCD Type 2 history of each player's class and active status in one job.

    A version covers consecutive seasons with the same state; both bounds are inclusive.
    """
    loader = HistoryLoader(
        PLAYERS_SCD, Sources(spark, source_dir), Warehouse.scratch(spark)
    )
    loader.seed(as_of)
    return loader.versions(as_of)


def players_scd_incremental(
    spark: SparkSession, source_dir: str, season: int = SEASON
) -> DataFrame:
    """Merge a season into the SCD table, treating active status as Type 2 and class as Type 1.

    Returns the full history, which has fewer versions than a rebuild; see `players_scd_drift`.
    """
    return run_history_merge(spark, source_dir, PLAYERS_SCD, season).versions(season)


def players_scd_drift(
    spark: SparkSession, source_dir: str, season: int = SEASON
) -> DataFrame:
    """Return the versions that differ between a merge and a rebuild due to Type 1 overwrites."""
    return run_history_merge(spark, source_dir, PLAYERS_SCD, season).drift(season)


def players_scd_late_season_restate(
    spark: SparkSession, source_dir: str, late_season: int = 2015, as_of: int = SEASON
) -> DataFrame:
    """Restate the SCD history for a late-arriving season and return the changed versions.

    Only players with a row in that season are rebuilt.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    on_time = sources["player_seasons"].filter(col("season") != late_season)
    HistoryLoader(
        PLAYERS_SCD, sources.replacing(player_seasons=on_time), warehouse
    ).seed(as_of)
    return HistoryLoader(PLAYERS_SCD, sources, warehouse).restate(late_season, as_of)


def player_attributes_scd(
    spark: SparkSession, source_dir: str, season: int = SEASON
) -> DataFrame:
    """Merge a season into the SCD Type 2 history of college, country and draft year.

    Unlike the dimension, which keeps the earliest values, this tracks every change, including to
    and from null. A season without a row closes the current version.
    """
    return run_incremental_load(spark, source_dir, PLAYER_ATTRIBUTES_SCD, season).drop(
        "as_of"
    )


def stream_players_scd(
    spark: SparkSession, source_dir: str, as_of: int = SEASON
) -> DataFrame:
    """Build the SCD Type 2 history from a stream of out-of-order season rows.

    A row for an earlier season may split, merge or extend existing versions.
    """
    warehouse = run_streaming_job(
        spark, source_dir, "player_seasons", partial(player_history, as_of=as_of)
    )
    return warehouse.table(LIVE_PLAYERS_SCD).read().drop("as_of", "shard")


def player_points_forecast(
    spark: SparkSession, source_dir: str, season: int = 2021
) -> DataFrame:
    """Train and save a points model on the seasons up to `season`, then predict the next season.

    The output includes `last_pts` and `actual_pts` so that forecast error can be measured.
    """
    seasons = read_source(spark, source_dir, "player_seasons")
    warehouse = Warehouse.scratch(spark)
    points.train(seasons, warehouse, season)
    return points.score(seasons, warehouse, season)


def _build_player_snapshots(
    spark: SparkSession, source_dir: str, through: int
) -> DataFrame:
    return PLAYERS.operator.snapshots(
        PLAYERS.feed(Sources(spark, source_dir)), None, through
    )
