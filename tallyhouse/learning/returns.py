"""Predict the probability that each user is active in the next week.

Uses logistic regression on recency, frequency and tenure. Training examples pair point-in-time
features at past weekly cutoffs with a label for activity in the following week.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, explode, lit, when

from tallyhouse.functions.bitmaps import DAYS_PER_WEEK
from tallyhouse.learning.store import ModelStore
from tallyhouse.periods import shift_period
from tallyhouse.session import cached
from tallyhouse.sources.warehouse import Warehouse

DEFAULT_PROBABILITY = 0.5

_FEATURES = {
    "was_weekly_active": "double(weekly_active)",
    "last_week": "log1p(days_in_week)",
    "last_fortnight": "log1p(days_in_fortnight)",
    "last_four_weeks": "log1p(days_in_four_weeks)",
    "lifetime": "log(days_ever)",
    "regularity": "days_ever / (tenure + 7)",
    "recency": "log1p(idle_days)",
    "idle_share": "idle_days / (tenure + 1)",
    "age": "log1p(tenure)",
}


def build_user_features(user_days_df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build features and the `returned` label for each cutoff and each user seen by that date.

    Only `returned` uses data after the cutoff.
    """
    days_ago = datediff("cutoff", "date")

    def count_active_days(weeks: int) -> Column:
        return count_if(days_ago.between(0, weeks * DAYS_PER_WEEK - 1))

    history_df = (
        user_days_df.withColumn("cutoff", explode(lit(list(cutoffs))))
        .filter(days_ago >= -DAYS_PER_WEEK)
        .groupBy("user_id", "cutoff")
        .agg(
            (count_active_days(1) > 0).alias("weekly_active"),
            (F.min(days_ago) < 0).alias("returned"),
            count_active_days(1).alias("days_in_week"),
            count_active_days(2).alias("days_in_fortnight"),
            count_active_days(4).alias("days_in_four_weeks"),
            count_if(days_ago >= 0).alias("days_ever"),
            F.min(when(days_ago >= 0, days_ago)).alias("idle_days"),
            F.max(days_ago).alias("tenure"),
        )
    )
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURES.items())
    known_users_df = history_df.filter(col("days_ever") > 0)
    return known_users_df.selectExpr(
        "user_id", "weekly_active", "returned", *feature_exprs
    )


def train(
    user_days_df: DataFrame, warehouse: Warehouse, day: date, weeks: int | None = None
) -> bool:
    """Train and save a model on the outcomes of all complete weeks through `day`.

    `weeks` limits the lookback window. If no user had been seen by a week before `day`, record an
    insufficient-data marker and return False.
    """
    if weeks is None:
        weeks = (
            day - (user_days_df.agg(F.min("date")).first()[0] or day)
        ).days // DAYS_PER_WEEK
    cutoffs = [
        shift_period(day, -DAYS_PER_WEEK * week) for week in range(1, max(weeks, 1) + 1)
    ]
    features_df = build_user_features(user_days_df.filter(col("date") <= day), cutoffs)
    # Light regularization keeps coefficients finite on small, perfectly separable samples.
    regression = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3)
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    with cached(
        features_df.selectExpr(*_FEATURES, "double(returned) AS label")
    ) as train_df:
        has_enough_data = not train_df.isEmpty()
        model = (
            Pipeline(stages=[assembler, regression]).fit(train_df)
            if has_enough_data
            else None
        )
    _get_model_store(warehouse).save(model, day)
    return has_enough_data


def score(user_days_df: DataFrame, warehouse: Warehouse, day: date) -> DataFrame:
    """Predict each known user's return `probability`, using the latest model as of `day`.

    Falls back to 0.5 if that training run had insufficient data, and raises `MissingPeriod` if there
    was no run. `returned` is the observed outcome, to the extent the input covers the next week.
    """
    features_df = build_user_features(user_days_df, [day])
    model = _get_model_store(warehouse).as_of(day)
    scored_df = (
        model.transform(features_df)
        if model
        else features_df.withColumn("prediction", lit(DEFAULT_PROBABILITY))
    )
    # Round off floating-point noise from nondeterministic summation order during training.
    probability = F.round("prediction", 6).alias("probability")
    return scored_df.select("user_id", "weekly_active", "returned", probability)


def _get_model_store(warehouse: Warehouse) -> ModelStore:
    return ModelStore(warehouse, "user_return")
