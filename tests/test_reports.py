"""Test reports on small datasets against hand-calculated expected results."""

from datetime import date

import pytest
from pyspark.sql.functions import transform

from tallyhouse.models import activity, actors, events, games, players
from tallyhouse.reports import careers, quality, traffic, users
from tallyhouse.reports.games import availability, season_totals, venue_splits
from tests.samples import (
    make_game,
    make_hit,
    january,
    make_box_score_line,
    season,
    make_source_df,
    make_sources,
)
from tests.support import rows

NEW_YEARS_EVE = date(2022, 12, 31)


@pytest.fixture
def log(spark):
    return lambda *hits: make_source_df(spark, "web_events", list(hits))


@pytest.fixture
def user_days(log):
    days_by_user = {1: (1, 2, 5), 2: (1,), 3: (2, 3)}
    hits = (
        make_hit(user, str(january(day)))
        for user, days in days_by_user.items()
        for day in days * 2
    )
    return events.active_days(log(*hits), "user_id")


def test_growth_accounting_reconciles_with_previous_day(user_days):
    actual = rows(users.growth_accounting(user_days, january(5)))
    # New, retained, resurrected, churned and stale users.
    assert actual == [
        (january(1), 2, 0, 0, 0, 0),
        (january(2), 1, 1, 0, 1, 0),
        (january(3), 0, 1, 0, 1, 1),
        (january(4), 0, 0, 0, 1, 2),
        (january(5), 0, 0, 1, 0, 2),
    ]
    for previous, (_, new, retained, resurrected, churned, stale) in zip(
        actual, actual[1:]
    ):
        assert retained + churned == sum(previous[1:4])
        assert resurrected + stale == sum(previous[4:])


def test_retention_starts_at_100_percent_and_includes_inactive_days(user_days):
    assert rows(users.retention_cohorts(user_days, january(5))) == [
        (january(1), 0, 2, 2, 1.0),
        (january(1), 1, 2, 1, 0.5),
        (january(1), 2, 2, 0, 0.0),
        (january(1), 3, 2, 0, 0.0),
        (january(1), 4, 2, 1, 0.5),
        (january(2), 0, 1, 1, 1.0),
        (january(2), 1, 1, 1, 1.0),
        (january(2), 2, 1, 0, 0.0),
        (january(2), 3, 1, 0, 0.0),
    ]


def test_activity_level_history_is_contiguous_and_only_latest_is_current(user_days):
    history = users.activity_level_history(
        user_days.filter("user_id = 1"), date(2023, 2, 9)
    )
    assert [row[1:] for row in history.orderBy("start_date").collect()] == [
        ("daily", january(1), january(2), False),
        ("weekly", january(3), january(4), False),
        ("daily", january(5), january(5), False),
        ("weekly", january(6), january(11), False),
        ("monthly", january(12), date(2023, 2, 4), False),
        ("dormant", date(2023, 2, 5), date(2023, 2, 9), True),
    ]


def test_rolling_week_spans_month_boundary(log):
    hits = log(
        *[make_hit(1, "2022-12-31")] * 2,
        make_hit(None, "2023-01-06"),
        *[make_hit(2, "2023-01-07")] * 5,
    )
    weeks = traffic.rolling_week_hits(
        activity.build_hit_arrays(hits, "host"), january(8)
    )
    assert rows(weeks, "date", "hits", "week_hits", "previous_week_hits", "growth") == [
        (NEW_YEARS_EVE, 2, 2, 0, None),
        *((january(day), 0, 2, 0, None) for day in range(1, 6)),
        (january(6), 1, 3, 0, None),
        (january(7), 5, 6, 2, 3.0),
        (january(8), 0, 6, 2, 3.0),
    ]


def test_top_pages_break_ties_by_url_and_count_distinct_visitors(spark):
    visits = [
        (1, 1, "/z"),
        (1, 2, "/z"),
        (2, 2, "/z"),
        (1, 1, "/b"),
        (2, 9, "/a"),
        (None, 1, "/b"),
    ]
    hits = [make_hit(user, str(january(day)), url=url) for user, day, url in visits]
    top_pages = traffic.top_pages(
        activity.PAGE_HITS.arrays(make_sources(spark, web_events=hits)), 2
    )
    columns = ("page_rank", "url", "hits", "visitors", "active_days")
    assert rows(top_pages, *columns) == [(1, "/z", 3, 2, 2), (2, "/a", 1, 1, 1)]


def test_hit_reconciliation_avoids_integer_overflow(log):
    hits = log(*[make_hit(1, "2023-01-01")] * 2, make_hit(None, "2023-01-01"))
    scaled_hits = transform("hit_array", lambda count: count * 1_000_000_000)
    hosts, pages = (
        activity.build_hit_arrays(hits, *keys).withColumn("hit_array", scaled_hits)
        for keys in (["host"], events.PAGE_KEY)
    )
    datelists = activity.PAGE_DATELIST.operator.collect(
        events.aggregate_daily_page_hits(hits)
    )
    assert rows(traffic.hit_reconciliation(hosts, pages, datelists)) == [
        (
            "a.example",
            january(1),
            3_000_000_000,
            2_000_000_000,
            1,
            1_000_000_000,
            1_999_999_999,
        )
    ]


def test_venue_splits_sum_to_season_total(spark):
    headers = [
        make_game(day, january(day), home)
        for day, home in enumerate([1, 1, 2, None], 1)
    ]
    scores = [
        (1, 10, 20),
        (1, 10, 20),
        (1, 11, 10),
        (2, 10, 40),
        (3, 10, 14),
        (4, 10, None),
    ]
    lines = [
        make_box_score_line(game_id, 1, player, pts=pts)
        for game_id, player, pts in scores
    ]
    sources = make_sources(spark, games=headers, game_details=lines)
    splits = venue_splits(
        games.build_game_facts(sources["game_details"], sources["games"])
    )
    assert rows(splits, "venue", "games", "pts", "pts_per_game") == [
        ("all", 4, 84, 21.0),
        ("away", 1, 14, 14.0),
        ("home", 2, 70, 35.0),
        ("unknown", 1, 0, 0.0),
    ]


def test_missed_game_counts_as_listed_but_not_played(spark):
    lines = [
        make_box_score_line(1, 1, 10, min_played="30:30", pts=20, fgm=8, fga=10),
        make_box_score_line(2, 1, 10, min_played="9:30", pts=5, fgm=2, fga=10),
        make_box_score_line(3, 1, 10, comment_text="DNP - rest"),
        make_box_score_line(4, 1, 10, comment_text="DND, NWT"),
    ]
    headers = [make_game(day, january(day)) for day in range(1, 5)]
    sources = make_sources(spark, games=headers, game_details=lines)
    facts = games.build_game_facts(sources["game_details"], sources["games"])
    metrics = (
        "games_listed",
        "games_played",
        "minutes",
        "pts",
        "pts_per_game",
        "fg_pct",
    )
    assert rows(season_totals(facts), *metrics) == [(4, 2, 40.0, 25, 12.5, 0.5)]
    assert rows(availability(facts)) == [(10, 4, 1, 1, 1, 0.5)]


def test_returning_player_transitions_from_last_scoring_class(spark):
    seasons = [season("a", 2000, 21.0), season("a", 2003, 12.0)]
    seasons += [season("b", 2002, 25.0), season("b", 2003, 22.0)]
    feed_df = players.PLAYERS.feed(make_sources(spark, player_seasons=seasons))
    assert rows(careers.class_transitions(feed_df, 2003)) == [
        (2003, "star", "average", 1, 0.5),
        (2003, "star", "star", 1, 0.5),
    ]
    snapshots = players.PLAYERS.operator.snapshots(feed_df, None, 2003)
    assert rows(careers.status_by_season(snapshots)) == [
        (2000, "new", 1),
        (2001, "retired", 1),
        (2002, "new", 1),
        (2002, "stayed_retired", 1),
        (2003, "continuing", 1),
        (2003, "returned", 1),
    ]


def test_comeback_requires_film_after_inactive_year(spark):
    ratings = [(1970, 9.0), (1971, 6.5), (1974, 7.0), (1974, 8.0)]
    films = [
        {"actor": "a", "film_year": year, "rating": rating, "filmid": str(film_id)}
        for film_id, (year, rating) in enumerate(ratings)
    ]
    actor_years = actors.ACTORS.feed(make_sources(spark, actor_films=films * 2))
    assert rows(careers.comebacks(actor_years, 1976)) == [
        ("a", 1971, 1974, 2, "average", "good", 2)
    ]


def test_dropped_rows_are_counted_by_first_failed_check(spark):
    day = "2023-01-01"
    hits = [
        make_hit(None, None, received=day),
        make_hit(None, day, device=None),
        make_hit(1, day, device=None),
    ]
    sources = make_sources(
        spark,
        web_events=[*hits, make_hit(1, day, device=2), *[make_hit(1, day)] * 4],
        devices=[{"device_id": 1}] * 2,
        games=[make_game(1, january(1)), make_game(2, None)],
        game_details=[
            *(make_box_score_line(n, None, None) for n in (1, 2, 3)),
            make_box_score_line(1, 1, None),
            make_box_score_line(1, 1, 1),
        ],
    )
    line_outcomes = ("no_date", "no_player", "no_team", "unknown_game", "usable")
    event_reasons = ("no_device", "no_time", "no_user", "unknown_device")
    assert rows(quality.row_validation_counts(sources)) == [
        *(("game_details", outcome, 1, 0.2) for outcome in line_outcomes),
        *(("web_events", reason, 1, 0.125) for reason in event_reasons),
        ("web_events", "usable", 4, 0.5),
    ]


def test_arrival_delays_use_calendar_days_and_accumulate_to_100_percent(log):
    arrivals = ["2022-12-31", "2023-01-01 23:59:59", "2023-01-02 00:00", "2023-01-07"]
    hits = [
        make_hit(None, "2023-01-01 23:59", received=received) for received in arrivals
    ]
    assert rows(
        quality.arrival_delays(log(*hits, make_hit(1, None, received="2023-01-01")))
    ) == [
        (january(1), 0, 2, 0.5),
        (january(1), 1, 1, 0.75),
        (january(1), 6, 1, 1.0),
    ]
