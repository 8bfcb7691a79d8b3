"""Test that ML models outperform simple baselines on held-out data without data leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.errors import MissingPeriod
from tallyhouse.learning import points, returns
from tallyhouse.learning.segments import SEGMENT_PROFILES, segment_users
from tallyhouse.models import events
from tallyhouse.queries.engagement import user_activity_segments, user_return_model
from tallyhouse.queries.players import player_points_forecast
from tallyhouse.sources.raw import read_source
from tests.samples import make_hit, january, season, make_source_df, write_sources
from tests.support import rows, run_statement


def get_active_days_by_user(source_dir):
    days_by_user = {}
    for row in run_statement("user_days", source_dir).to_pylist():
        days_by_user.setdefault(row["user_id"], set()).add(row["date"])
    return days_by_user


def get_activity_around_cutoff(days_by_user, cutoff):
    """Map each user seen by `cutoff` to activity flags for the week ending then and the next."""
    days_ago_by_user = {
        user_id: [(cutoff - day).days for day in days]
        for user_id, days in days_by_user.items()
    }
    return {
        user_id: (
            any(0 <= offset < 7 for offset in days_ago),
            any(-7 <= offset < 0 for offset in days_ago),
        )
        for user_id, days_ago in days_ago_by_user.items()
        if max(days_ago) >= 0
    }


@pytest.fixture(scope="module")
def return_scores(spark, sample_dir):
    return user_return_model(spark, sample_dir).toPandas().set_index("user_id")


@pytest.fixture(scope="module")
def forecasts(spark, sample_dir):
    return player_points_forecast(spark, sample_dir).toPandas().set_index("player_name")


def test_return_model_outperforms_previous_week_baseline(return_scores, sample_dir):
    prior_flags = np.array(
        list(
            get_activity_around_cutoff(
                get_active_days_by_user(sample_dir), january(17)
            ).values()
        )
    )
    return_rates = {
        flag: prior_flags[prior_flags[:, 0] == flag, 1].mean() for flag in (False, True)
    }
    labels = return_scores.returned
    baseline_brier_score = (
        (return_scores.weekly_active.map(return_rates) - labels) ** 2
    ).mean()
    assert ((return_scores.probability - labels) ** 2).mean() < baseline_brier_score


def test_future_events_do_not_leak_into_probabilities(
    spark, return_scores, sample_dir, warehouse
):
    user_days_df = events.active_days(
        read_source(spark, sample_dir, "web_events"), "user_id"
    )
    train_df = user_days_df.where(col("date") <= january(24))
    assert returns.train(train_df, warehouse, january(24))
    probabilities = dict(
        rows(returns.score(train_df, warehouse, january(24)), "user_id", "probability")
    )
    assert probabilities == pytest.approx(return_scores.probability.to_dict(), abs=2e-6)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_known_user_has_activity_flags_and_probability(request, spark, folder):
    source_dir = request.getfixturevalue(folder)
    scores = user_return_model(spark, source_dir).collect()
    flags = {row.user_id: (row.weekly_active, row.returned) for row in scores}
    assert flags == get_activity_around_cutoff(
        get_active_days_by_user(source_dir), january(24)
    )
    assert all(0 <= row.probability <= 1 for row in scores)


@pytest.mark.parametrize(
    "days", [[[24]], [[17]], [[1], [2]], [[17, 20], [17]], [[16, 20], [11]]], ids=str
)
def test_scores_every_user_despite_insufficient_history(spark, tmp_path, days):
    hits = [
        make_hit(user_id, str(january(day)))
        for user_id, user_days in enumerate(days)
        for day in user_days
    ]
    scores = user_return_model(
        spark, write_sources(tmp_path, {"web_events": hits})
    ).collect()
    assert [0 <= row.probability <= 1 for row in scores] == [True] * len(days)


@pytest.mark.parametrize("days, rate", [([3, 10, 17, 24], 1.0), ([1], 0.0)])
def test_single_class_training_data_predicts_observed_rate(spark, tmp_path, days, rate):
    hits = [
        make_hit(user_id, str(january(day))) for user_id in range(5) for day in days
    ]
    scores_df = user_return_model(spark, write_sources(tmp_path, {"web_events": hits}))
    assert rows(scores_df, "probability") == [(rate,)] * 5


def test_scoring_uses_latest_prior_model_and_raises_if_none_exists(spark, warehouse):
    hits = [
        make_hit(user_id, str(january(day)))
        for user_id in range(5)
        for day in (3, 10, 17, 24)
    ]
    user_days_df = events.active_days(
        make_source_df(spark, "web_events", hits), "user_id"
    )
    assert returns.train(user_days_df, warehouse, january(24))
    assert not returns.train(user_days_df, warehouse, january(5))
    for day, probability in ((25, 1.0), (23, 0.5)):
        scores_df = returns.score(user_days_df, warehouse, january(day))
        assert rows(scores_df, "probability") == [(probability,)] * 5
    with pytest.raises(MissingPeriod, match="not trained"):
        returns.score(user_days_df, warehouse, january(4))
    with pytest.raises(MissingPeriod, match="not trained"):
        points.score(make_source_df(spark, "player_seasons", []), warehouse, 2021)


@pytest.mark.parametrize("weeks, newcomers_return", [(None, True), (3, False)])
def test_training_uses_full_history_unless_lookback_is_limited(
    spark, tmp_path, weeks, newcomers_return
):
    hits = [
        make_hit(user_id, day)
        for user_id in range(5)
        for day in ("2022-11-01", "2022-11-03")
    ]
    hits.append(make_hit(9, "2023-01-24"))
    scores_df = user_return_model(
        spark, write_sources(tmp_path, {"web_events": hits}), weeks=weeks
    )
    assert (
        scores_df.where("user_id = 9").first().probability > 0.5
    ) == newcomers_return


def test_forecast_outperforms_last_season_baseline(forecasts):
    labeled_pdf = forecasts.dropna(subset="actual_pts")
    baseline_mse = ((labeled_pdf.last_pts - labeled_pdf.actual_pts) ** 2).mean()
    assert (
        (labeled_pdf.predicted_pts - labeled_pdf.actual_pts) ** 2
    ).mean() < baseline_mse


def test_future_seasons_do_not_leak_into_forecast(
    spark, forecasts, sample_dir, warehouse
):
    train_df = read_source(spark, sample_dir, "player_seasons").where("season <= 2021")
    assert points.train(train_df, warehouse, 2021)
    predictions = dict(
        rows(points.score(train_df, warehouse, 2021), "player_name", "predicted_pts")
    )
    assert predictions == pytest.approx(forecasts.predicted_pts.to_dict(), abs=2e-6)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_player_with_points_has_forecast(request, spark, folder):
    source_dir = request.getfixturevalue(folder)
    seasons = read_source(spark, source_dir, "player_seasons").collect()
    pts = {(row.player_name, row.season): row.pts for row in seasons}
    expected = {
        name: (
            sum(player == name and season_year <= 2021 for player, season_year in pts),
            last_pts,
            pts.get((name, 2022)),
        )
        for (name, year), last_pts in pts.items()
        if year == 2021 and last_pts is not None
    }
    result = player_points_forecast(spark, source_dir).collect()
    assert {row.player_name: tuple(row[1:4]) for row in result} == expected
    assert all(0 <= row.predicted_pts < 1000 for row in result)


@pytest.mark.parametrize(
    "first_season", [2021, 2000], ids=["no history", "flat history"]
)
def test_forecasts_stay_finite_for_negative_and_non_finite_points(
    spark, tmp_path, first_season
):
    values = [7.0, -3.0, float("nan"), float("inf")]
    seasons = [
        season(str(pts), year, pts)
        for pts in values
        for year in range(first_season, 2022)
    ]
    forecast_df = player_points_forecast(
        spark, write_sources(tmp_path, {"player_seasons": seasons})
    )
    assert sorted(row.predicted_pts for row in forecast_df.collect()) == [0, 0, 0, 7]


def test_segments_are_compact_and_profiles_are_stored(spark, sample_dir, warehouse):
    hits_df = events.filter_valid_hits(
        read_source(spark, sample_dir, "web_events"), "user_id"
    )
    users_pdf = segment_users(hits_df, warehouse, january(1)).toPandas()
    days_by_user = get_active_days_by_user(sample_dir)
    month_days = [january(day) for day in range(1, 32)]
    patterns = np.array(
        [
            [day in days_by_user[user_id] for day in month_days]
            for user_id in users_pdf.user_id
        ],
        float,
    )
    assert set(users_pdf.user_id) == {
        user_id for user_id, days in days_by_user.items() if days & set(month_days)
    }
    assert list(users_pdf.active_days) == list(patterns.sum(axis=1))

    def compute_inertia(labels):
        clusters = (patterns[labels == label] for label in set(labels))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    centroids = np.array(
        [patterns[users_pdf.segment == label].mean(axis=0) for label in range(4)]
    )
    nearest_segments = ((patterns[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segments == users_pdf.segment).mean() >= 0.95
    assert compute_inertia(users_pdf.segment) < compute_inertia(
        users_pdf.active_days < 8
    )

    profiles = warehouse.table(SEGMENT_PROFILES).read().orderBy("segment").collect()
    assert [profile.users for profile in profiles] == list(
        np.bincount(users_pdf.segment)
    )
    assert np.allclose([profile.mean_pattern for profile in profiles], centroids)


@pytest.mark.parametrize("users", [0, 1, 6])
def test_fewer_patterns_than_segments(spark, tmp_path, users):
    hits = [
        make_hit(user_id, str(january(1 + user_id % 2))) for user_id in range(users)
    ]
    result = user_activity_segments(
        spark, write_sources(tmp_path, {"web_events": hits})
    ).collect()
    assert len(result) == users
    assert len({(row.user_id % 2, row.segment) for row in result}) == min(users, 2)


def test_pattern_length_matches_days_in_month(spark, warehouse):
    hits = [
        make_hit(1, day)
        for day in ("2023-01-31", "2023-02-01", "2023-02-27", "2023-03-01")
    ]
    hits_df = events.filter_valid_hits(
        make_source_df(spark, "web_events", hits), "user_id"
    )
    assert rows(segment_users(hits_df, warehouse, january(1).replace(month=2))) == [
        (1, 2, 0)
    ]
    profile = warehouse.table(SEGMENT_PROFILES).read().first()
    assert profile.mean_pattern == [1] + [0] * 25 + [1, 0]
