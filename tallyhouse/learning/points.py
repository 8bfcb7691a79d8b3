"""Forecast each player's points per game for the next season.

A ridge regression predicts the change from the latest season. This lets it capture regression to
a player's own mean as well as career growth and decline. Without training data, the forecast
falls back to the latest value.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    when,
    zeroifnull,
)

from tallyhouse.learning.store import ModelStore
from tallyhouse.session import cached
from tallyhouse.sources.warehouse import Warehouse

_FEATURES = {
    "level": "points",
    "above_previous": "points - previous_points",
    "above_recent": "points - recent_points",
    "above_career": "points - career_points",
    "experience": "log(seasons_played)",
    "level_by_experience": "points * log(seasons_played)",
    "newcomer_level": "if(previous_points IS NULL, points, 0)",
    "games": "gp",
}


def build_season_features(player_seasons_df: DataFrame) -> DataFrame:
    """Build career-to-date features and the `next_pts` target for each player and season.

    Only `next_pts` uses future data. Null features are filled with 0.
    """
    career_window = Window.partitionBy("player_name").orderBy("season")
    season = col("season")
    points = _finite_or_null("pts")
    has_next_season = lead(season).over(career_window) == season + 1
    history_df = player_seasons_df.select(
        "player_name",
        "season",
        "gp",
        "pts",
        points.alias("points"),
        row_number().over(career_window).alias("seasons_played"),
        lag(points).over(career_window).alias("previous_points"),
        avg(points).over(career_window.rowsBetween(-3, 0)).alias("recent_points"),
        avg(points).over(career_window).alias("career_points"),
        when(has_next_season, lead("pts").over(career_window)).alias("next_pts"),
    )
    feature_exprs = (
        f"coalesce(double({expr}), 0) AS {name}" for name, expr in _FEATURES.items()
    )
    return history_df.selectExpr("*", *feature_exprs)


def train(player_seasons_df: DataFrame, warehouse: Warehouse, season: int) -> bool:
    """Train and save a model on pairs of consecutive seasons through `season`.

    If there are no more examples than features, record an insufficient-data marker and return False.
    """
    features_df = build_season_features(
        player_seasons_df.filter(col("season") <= season)
    )
    points_delta = (_finite_or_null("next_pts") - col("points")).alias("label")
    regression = GeneralizedLinearRegression(family="gaussian", regParam=0.01)
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    with cached(
        features_df.select(*_FEATURES, points_delta).dropna(subset="label")
    ) as train_df:
        has_enough_data = train_df.count() > len(_FEATURES)
        model = (
            Pipeline(stages=[assembler, regression]).fit(train_df)
            if has_enough_data
            else None
        )
    _get_model_store(warehouse).save(model, season)
    return has_enough_data


def score(player_seasons_df: DataFrame, warehouse: Warehouse, season: int) -> DataFrame:
    """Score players with non-null points in `season`, using the latest model as of that season.

    Falls back to the latest value if that training run had insufficient data, and raises
    `MissingPeriod` if there was no run. `actual_pts` holds next season's points, when available.
    """
    features_df = build_season_features(
        player_seasons_df.filter(col("season") <= season + 1)
    ).filter((col("season") == season) & isnotnull("pts"))
    model = _get_model_store(warehouse).as_of(season)
    scored_df = (
        model.transform(features_df)
        if model
        else features_df.withColumn("prediction", lit(0.0))
    )
    forecast = greatest(zeroifnull("points") + col("prediction"), lit(0.0))
    return scored_df.select(
        "player_name",
        "seasons_played",
        col("pts").alias("last_pts"),
        col("next_pts").alias("actual_pts"),
        # Round off floating-point noise from nondeterministic summation order during training.
        F.round(forecast, 6).alias("predicted_pts"),
    )


def _finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return when(F.abs(column) < float("inf"), col(column).cast("double"))


def _get_model_store(warehouse: Warehouse) -> ModelStore:
    return ModelStore(warehouse, "player_points")
