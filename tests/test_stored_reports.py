"""Test reports on warehouse tables while the source files are unreadable."""

import pytest

from tallyhouse.errors import MissingPeriod
from tallyhouse.plans import daily, stored
from tallyhouse.plans.catalog import get_loader
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.warehouse import Warehouse
from tests.samples import make_hit, january, season, write_sources
from tests.support import rows, unreadable

DAY = january(2)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("sources")
    log = [
        make_hit(1, "2023-01-01"),
        *[make_hit(2, "2023-01-02", device=9)] * 2,
        make_hit(1, "2023-01-03"),
    ]
    seasons = [season("a", 2000, 10.0), season("a", 2002, 25.0), season("b", 2002, 1.0)]
    tables = {
        "web_events": log,
        "devices": [{"device_id": 1}],
        "player_seasons": seasons,
    }
    sources = Sources(spark, write_sources(source_dir, tables))
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    daily.seed_activity(sources, warehouse, DAY)
    daily.run_day(sources, warehouse, january(3))
    get_loader("players", sources, warehouse).backfill(2002)
    with unreadable(source_dir.iterdir()):
        yield warehouse


@pytest.mark.parametrize(
    "name, period, columns, expected",
    [
        ("user-flags", DAY, "user_id dim_daily_active", [("1", False), ("2", True)]),
        ("device-flags", DAY, "user_id device_id datelist_int", [(1, 1, 2**30)]),
        ("daily-hits", DAY, "daily_date value", [(january(1), 1), (DAY, 2)]),
        (
            "player-seasons",
            2001,
            "player_name season years_since_last_season",
            [("a", 2000, 1)],
        ),
        ("star-players", 2002, "player_name improved_player", [("a", 2.5)]),
    ],
)
def test_report_reads_only_warehouse_tables(warehouse, name, period, columns, expected):
    report, _ = stored.REPORTS[name]
    assert rows(report(warehouse, period), *columns.split()) == expected


def test_activity_levels_have_one_row_per_level_and_day(warehouse):
    assert rows(stored.activity_levels(warehouse, DAY)) == [
        ("daily", january(1), 1, 0, 0, 0),
        ("daily", DAY, 1, 0, 2, 1),
        *(
            (level, january(day), 0, 0, 0, 0)
            for level in ("dormant", "monthly")
            for day in (1, 2)
        ),
        ("weekly", january(1), 1, 1, 1, 1),
        ("weekly", DAY, 1, 1, 0, 0),
    ]


@pytest.mark.parametrize("name", stored.REPORTS)
def test_report_raises_on_missing_period(warehouse, name):
    report, period_type = stored.REPORTS[name]
    with pytest.raises(MissingPeriod):
        report(warehouse, 2003 if period_type is int else january(4))


def test_entity_lookup_returns_rows_across_periods(warehouse):
    def lookup_entity(*args):
        return rows(
            stored.read_entity_rows(warehouse, *args), "current_season", "is_active"
        )

    assert lookup_entity("players", "a") == [(2000, True), (2001, False), (2002, True)]
    assert lookup_entity("players", "a", 2001) == [(2001, False)]
    assert lookup_entity("players", "A") == []
    for invalid_args in (("players", "a", 1999), ("actors", "a"), ("teams", "a")):
        with pytest.raises(MissingPeriod):
            lookup_entity(*invalid_args)
