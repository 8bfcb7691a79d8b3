"""Queries on box-score rows and the game fact table.

The fact table has one deduplicated row per game date, team and player. Rows with a missing key or
an unknown game are excluded. Reports aggregate facts, so duplicate source rows never inflate them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import games
from tallyhouse.models.players import PLAYERS, PLAYERS_SCD
from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.plans.facts import load_game_facts, load_player_months
from tallyhouse.queries.players import SEASON
from tallyhouse.queries.scratch import run_streaming_job
from tallyhouse.reports import games as reports
from tallyhouse.sources.raw import Sources, read_source
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import sports


def game_details_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per game, team and player with its game header and duplicate counts.

    `variants` above 1 means a correction was sent and only one of the conflicting rows was kept.
    """
    sources = Sources(spark, source_dir)
    deduplicated = deduplicate_with_counts(sources["game_details"], games.LINE_KEY)
    value_columns = [
        column for column in deduplicated.columns if column not in games.LINE_KEY
    ]
    with_headers = deduplicated.join(sources["games"], "game_id")
    return with_headers.select(*games.LINE_KEY, *games.HEADER_COLUMNS, *value_columns)


def game_facts_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the game fact table, quarantining invalid rows.

    Adds a home flag, absence reason flags and playing time in minutes.
    """
    warehouse = Warehouse.scratch(spark)
    load_game_facts(Sources(spark, source_dir), warehouse)
    return games.drop_staging_columns(warehouse.table(games.GAME_FACTS).read())


def stream_game_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the game fact table from a stream of box-score rows that includes duplicates.

    The final table matches the batch load regardless of arrival order.
    """
    job = partial(sports.game_facts, games=read_source(spark, source_dir, "games"))
    warehouse = run_streaming_job(spark, source_dir, "game_details", job)
    return games.drop_staging_columns(warehouse.table(games.GAME_FACTS).read())


def player_season_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate playing time and scoring per player and season.

    Averages are per game played, defined as a game with more than 0 minutes.
    """
    return reports.season_totals(_build_game_facts(spark, source_dir, "m_pts"))


def player_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how often each listed player did not play, did not dress or was not with the team."""
    return reports.availability(_build_game_facts(spark, source_dir, "source_comment"))


def team_home_away_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each team's home and away scoring per season, with season totals."""
    return reports.venue_splits(_build_game_facts(spark, source_dir, "m_pts"))


def player_team_stints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each player's team history with date ranges.

    A stint lasts until the player appears for another team; rejoining a team starts a new stint.
    """
    return reports.team_stints(_build_game_facts(spark, source_dir, "dim_player_id"))


def player_monthly_points_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate and store the facts as arrays of daily points and games per player and month."""
    warehouse = Warehouse.scratch(spark)
    load_player_months(_build_game_facts(spark, source_dir, "m_pts"), warehouse)
    return warehouse.table(games.PLAYER_MONTHS).read()


def game_facts_by_scd_class(
    spark: SparkSession, source_dir: str, as_of: int = SEASON
) -> DataFrame:
    """Aggregate game facts by the player's scoring class and active status in the game's season.

    Facts with no matching SCD version for that season are kept under the class `unknown`.
    """
    versions = PLAYERS_SCD.versions(PLAYERS.feed(Sources(spark, source_dir)), as_of)
    return reports.totals_by_player_state(
        _build_game_facts(spark, source_dir, "m_pts"), versions
    )


def _build_game_facts(
    spark: SparkSession, source_dir: str, last_needed: str
) -> DataFrame:
    sources = Sources(spark, source_dir)
    return games.build_game_facts(
        sources["game_details"], sources["games"], last_needed
    )
