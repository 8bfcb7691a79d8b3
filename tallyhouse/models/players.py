"""Basketball player models: a cumulative dimension by season and two SCD Type 2 histories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, struct
from pyspark.sql.types import StructType

from tallyhouse.functions.text import digits_to_int
from tallyhouse.functions.tiers import TierThresholds
from tallyhouse.models.kinds import HistoryModel, SnapshotModel
from tallyhouse.operators.cumulative import CumulativeDimension
from tallyhouse.operators.history import ScdType2
from tallyhouse.operators.schema import conform
from tallyhouse.sources.tables import TableSpec

# Scoring classes and the points per game a player must exceed to qualify for each.
SCORING_CLASSES = TierThresholds(
    {"star": 20, "good": 15, "average": 10}, otherwise="bad"
)

ATTRIBUTES = ("college", "country", "draft_year")
_SEASON_STATS_TYPE = "array<struct<season:int,gp:int,pts:float,reb:float,ast:float>>"


def build_season_increments(player_seasons: DataFrame) -> DataFrame:
    """Convert each season to an increment with a single-element stats array and scoring class."""
    return player_seasons.select(
        "player_name",
        *ATTRIBUTES,
        col("season").alias("current_season"),
        array(struct("season", "gp", "pts", "reb", "ast")).alias("season_stats"),
        SCORING_CLASSES.classify(col("pts")).alias("scoring_class"),
    )


PLAYERS = SnapshotModel(
    table=TableSpec(
        name="players",
        columns=f"""
            player_name string, college string, country string, draft_year string,
            season_stats {_SEASON_STATS_TYPE}, scoring_class string, years_since_last_season int,
            current_season int, is_active boolean
        """,
        partition_by=("current_season",),
        key=("player_name", "current_season"),
        labels={"scoring_class": SCORING_CLASSES.labels},
        bucket_by=("player_name",),
    ),
    operator=CumulativeDimension(
        keys=("player_name",),
        period="current_season",
        history="season_stats",
        label="scoring_class",
        static=ATTRIBUTES,
        idle="years_since_last_season",
    ),
    feed=lambda sources: build_season_increments(sources["player_seasons"]),
)

PLAYERS_SCD = HistoryModel(
    table=TableSpec(
        name="players_scd",
        columns="""
            player_name string, scoring_class string, start_season int, end_season int,
            current_season int, is_active boolean, as_of int
        """,
        partition_by=("as_of",),
        key=("as_of", "player_name", "start_season"),
        labels={"scoring_class": SCORING_CLASSES.labels},
        bucket_by=("player_name",),
    ),
    operator=ScdType2(
        keys=("player_name",),
        tracked=("scoring_class", "is_active"),
        period="current_season",
        start="start_season",
        end="end_season",
    ),
    dimension=PLAYERS,
    overwrite=("scoring_class",),
)

PLAYER_ATTRIBUTES_SCD = SnapshotModel(
    table=TableSpec(
        name="player_attributes_scd",
        columns="""
            player_name string, college string, country string, draft_year string,
            start_season int, end_season int, as_of int
        """,
        partition_by=("as_of",),
        key=("as_of", "player_name", "start_season"),
        bucket_by=("player_name",),
    ),
    operator=ScdType2(
        keys=("player_name",),
        tracked=ATTRIBUTES,
        period="season",
        start="start_season",
        end="end_season",
    ),
    feed=lambda sources: sources["player_seasons"],
)

_CONFORMED_COLUMNS = f"""
    player_name string, season int, origin struct<college:string,country:string>,
    draft_year int, season_stats {_SEASON_STATS_TYPE}
"""

CONFORMED_SEASONS = TableSpec(
    name="player_seasons_conformed",
    columns=f"{_CONFORMED_COLUMNS}, cast_failed boolean",
    partition_by=("season",),
    key=("player_name", "season"),
    rebalance=True,
)


def conform_seasons(player_seasons: DataFrame) -> DataFrame:
    """Conform season rows to the nested schema, flagging non-numeric draft years."""
    nested = player_seasons.withColumns(
        {"origin": struct("*"), "season_stats": array(struct("*"))}
    )
    return conform(
        nested, StructType.fromDDL(_CONFORMED_COLUMNS), {"draft_year": digits_to_int}
    )
