"""Roll-ups of the game fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.models.games import ABSENCE_MARKERS
from tallyhouse.models.players import PLAYERS_SCD
from tallyhouse.operators.runs import find_consecutive_runs


def season_totals(facts: DataFrame) -> DataFrame:
    """Aggregate playing time and scoring per player and season, across teams."""
    games_played = count_if(col("m_minutes_played") > 0)
    return facts.groupBy(*_dimension_columns("player_id", "season")).agg(
        count("*").alias("games_listed"),
        games_played.alias("games_played"),
        _sum_or_zero("m_minutes_played").alias("minutes"),
        *(_sum_or_zero(f"m_{name}").alias(name) for name in ("pts", "reb", "ast")),
        try_divide(_sum_or_zero("m_pts"), games_played).alias("pts_per_game"),
        try_divide(_sum_or_zero("m_fgm"), _sum_or_zero("m_fga")).alias("fg_pct"),
    )


def availability(facts: DataFrame) -> DataFrame:
    """Report how often each player was listed for a game but missed it, by reason and overall."""
    games_missed = count_if(greatest(*ABSENCE_MARKERS))
    return facts.groupBy(*_dimension_columns("player_id")).agg(
        count("*").alias("games_listed"),
        *(count_if(flag).alias(flag.removeprefix("dim_")) for flag in ABSENCE_MARKERS),
        (games_missed / count("*")).alias("missed_share"),
    )


def venue_splits(facts: DataFrame) -> DataFrame:
    """Aggregate scoring per team, season and venue: `home`, `away`, `unknown` or `all` (total)."""
    is_home = col("dim_home_team_id")
    venue = when(is_home, "home").when(~is_home, "away").otherwise("unknown")
    team_games = facts.groupBy(
        *_dimension_columns("team_id", "season"), venue.alias("venue"), "source_game_id"
    ).agg(_sum_or_zero("m_pts").alias("pts"))
    group_keys = ["team_id", "season"]
    return (
        team_games.groupingSets(
            [[*group_keys, "venue"], group_keys], *group_keys, "venue"
        )
        .agg(count("*").alias("games"), F.sum("pts").alias("pts"))
        .fillna("all", "venue")
        .withColumn("pts_per_game", col("pts") / col("games"))
    )


def team_stints(facts: DataFrame) -> DataFrame:
    """Return each player's numbered team stints, with the first and last game date of each."""
    games = facts.select(*_dimension_columns("player_id", "team_id", "game_date"))
    return find_consecutive_runs(games, ["player_id"], "team_id", "game_date").select(
        "player_id",
        col("run").cast("int").alias("stint"),
        "team_id",
        "start_date",
        "end_date",
        col("row_count").alias("games"),
    )


def totals_by_player_state(facts: DataFrame, player_versions: DataFrame) -> DataFrame:
    """Aggregate facts by the player's SCD scoring class and activity as of the game's season.

    Facts are pre-aggregated per player and season to keep the join with the history small.
    """
    player_seasons = facts.groupBy(
        *_dimension_columns("player_name", "player_id", "season")
    ).agg(count("*").alias("lines"), _sum_or_zero("m_pts").alias("pts"))
    return (
        PLAYERS_SCD.operator.state_at(player_seasons, player_versions, "season")
        .fillna("unknown", "scoring_class")
        .groupBy("season", "scoring_class", "is_active")
        .agg(
            F.sum("lines").alias("lines"),
            count_distinct("player_id").alias("players"),
            F.sum("pts").alias("pts"),
        )
    )


def _dimension_columns(*names: str) -> list[Column]:
    return [col(f"dim_{name}").alias(name) for name in names]


def _sum_or_zero(measure: str) -> Column:
    return zeroifnull(F.sum(measure))
