"""Career progression reports for players and actors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_first, isnotnull, lag, when

from tallyhouse.models.players import PLAYERS, PLAYERS_SCD


def star_improvement(snapshot: DataFrame) -> DataFrame:
    """Return each star player's ratio of latest to first-season points per game, highest first."""
    return (
        snapshot.filter(col("scoring_class") == "star")
        .select(
            "player_name",
            PLAYERS.operator.last_over_first("pts").alias("improved_player"),
        )
        .orderBy(desc_nulls_first("improved_player"))
    )


def status_by_season(snapshots: DataFrame) -> DataFrame:
    """Count players per season by status: new, continuing, returned, retired or stayed retired."""
    is_active = col("is_active")
    was_active = col("previous_is_active")
    status = (
        when(was_active.isNull(), "new")
        .when(is_active & was_active, "continuing")
        .when(is_active, "returned")
        .when(was_active, "retired")
        .otherwise("stayed_retired")
    )
    return (
        PLAYERS_SCD.operator.streaks(snapshots)
        .groupBy(col("current_season").alias("season"), status.alias("status"))
        .agg(count("*").alias("players"))
    )


def class_transitions(season_increments: DataFrame, through: int) -> DataFrame:
    """Compute scoring class transition counts and shares for each season's active players.

    Inactive players keep their class, so `from_class` comes from the last season they played.
    """
    player_window = Window.partitionBy("player_name").orderBy("current_season")
    transitions = season_increments.filter(col("current_season") <= through).select(
        col("current_season").alias("season"),
        lag("scoring_class").over(player_window).alias("from_class"),
        col("scoring_class").alias("to_class"),
    )
    from_class_total = F.sum("players").over(Window.partitionBy("season", "from_class"))
    return (
        transitions.filter(isnotnull("from_class"))
        .groupBy("season", "from_class", "to_class")
        .agg(count("*").alias("players"))
        .withColumn("share", col("players") / from_class_total)
    )


def comebacks(yearly_increments: DataFrame, through: int) -> DataFrame:
    """Find actor comebacks after at least one inactive year, with the class before and after."""
    actor_window = Window.partitionBy("actor").orderBy("current_year")
    year = col("current_year")
    previous_active_year = lag("current_year").over(actor_window)
    year_pairs = yearly_increments.filter(year <= through).select(
        "actor",
        previous_active_year.alias("last_year"),
        year.alias("comeback_year"),
        (year - previous_active_year - 1).alias("idle_years"),
        lag("quality_class").over(actor_window).alias("class_before"),
        col("quality_class").alias("class_after"),
        col("film_count").alias("comeback_films"),
    )
    return year_pairs.filter(col("idle_years") > 0)
