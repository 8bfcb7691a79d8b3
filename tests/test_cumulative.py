import pytest

from tallyhouse.models.actors import ACTORS
from tallyhouse.models.players import PLAYERS
from tallyhouse.reports.careers import star_improvement
from tests.samples import season, make_sources
from tests.support import assert_same_rows, rows

CAREERS = [
    season("a", 2000, 21.0, college=None, country="Atlantis"),
    season("a", 2002, 15.0, college="North", country="Lemuria"),
    season("b", 2001, 0.0, college=""),
    season("b", 2002, 25.0, college="South"),
    season("c", 2002, None),
    season("d", 2000, 20.0),
    season("later", 2003, 30.0),
]


@pytest.fixture
def snapshot(spark):
    return PLAYERS.snapshot(make_sources(spark, player_seasons=CAREERS), 2002)


def test_inactive_players_keep_scoring_class_and_accrue_inactive_years(snapshot):
    columns = ("player_name", "scoring_class", "years_since_last_season", "is_active")
    assert rows(snapshot, *columns) == [
        ("a", "average", 0, True),
        ("b", "star", 0, True),
        ("c", "bad", 0, True),
        ("d", "good", 2, False),
    ]


def test_attributes_keep_first_non_null_value(snapshot):
    assert rows(snapshot, "player_name", "college", "country")[:3] == [
        ("a", "North", "Atlantis"),
        ("b", "", None),
        ("c", None, None),
    ]


def test_unnest_recovers_source_rows(awkward):
    unnested_df = PLAYERS.operator.unnest(PLAYERS.snapshot(awkward, 2030))
    assert_same_rows(awkward["player_seasons"], unnested_df)


def test_star_improvement_sorts_nulls_first(spark):
    careers = [
        *CAREERS,
        season("e", 2002, 22.0),
        season("f", 2000, None),
        season("f", 2001, 23.0),
    ]
    ranked = star_improvement(
        PLAYERS.snapshot(make_sources(spark, player_seasons=careers), 2002)
    )
    assert ranked.collect() == [("f", None), ("b", 25.0), ("e", 1.0)]


def test_films_aggregate_to_one_row_per_year_classified_by_mean_rating(spark):
    ratings = {"z": (1975, 9.0), "y": (1975, 6.0), "c": (1976, 8.0), "a": (1976, 9.0)}
    films = [
        {"actor": "x", "filmid": filmid, "film_year": year, "rating": rating}
        for filmid, (year, rating) in ratings.items()
    ]
    sources = make_sources(spark, actor_films=films + [films[1]] * 5)
    snapshots = ACTORS.operator.snapshots(ACTORS.feed(sources), None, 1976)
    assert rows(snapshots, "current_year", "quality_class", "films.filmid") == [
        (1975, "good", ["y", "z"]),
        (1976, "star", ["y", "z", "a", "c"]),
    ]


@pytest.mark.parametrize(
    "model, period", [(PLAYERS, 1999), (PLAYERS, 2005), (PLAYERS, 2015), (ACTORS, 1973)]
)
def test_incremental_step_and_backfill_match_snapshot(awkward, model, period):
    dimension = model.operator
    source_df = model.feed(awkward)
    expected = dimension.snapshot(source_df, period)
    previous = dimension.snapshot(source_df, period - 1)
    assert_same_rows(dimension.step(previous, source_df, period), expected)
    assert_same_rows(dimension.snapshots(source_df, period, period), expected)
