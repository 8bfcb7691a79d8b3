from datetime import date

import pytest
from pyspark.sql.functions import col, to_date

from tallyhouse.errors import MissingPeriod
from tallyhouse.models.events import is_late
from tallyhouse.plans import daily
from tallyhouse.plans.audits import KEY_VIOLATIONS, audit_keys
from tallyhouse.plans.catalog import get_loader, get_table
from tallyhouse.plans.rebuild import (
    CORE_TABLES,
    Horizon,
    summarize_core_tables,
    rebuild,
)
from tallyhouse.queries.runs import warehouse_full_rebuild
from tests.samples import make_hit, january, season, make_source_df, make_sources
from tests.support import (
    assert_same_rows,
    assert_same_table,
    list_data_files,
    failing,
    rows,
    run_statement,
)


def list_files_by_table(warehouse, table_names):
    return {name: list_data_files(get_table(name, warehouse)) for name in table_names}


def test_rebuild_resumes_and_supports_subsequent_incremental_loads(
    awkward, awkward_dir, warehouse
):
    horizon = Horizon(season=2021, film_year=1975, day=january(30))
    initial_tables = rebuild(awkward, warehouse, horizon, "trial", stop_after=4)
    files_before = list_files_by_table(warehouse, initial_tables)
    remaining_tables = rebuild(awkward, warehouse, horizon, "trial")
    assert sorted(initial_tables + remaining_tables) == sorted(CORE_TABLES)
    assert list_files_by_table(warehouse, initial_tables) == files_before
    assert rebuild(awkward, warehouse, horizon, "trial") == []
    assert (
        rebuild(awkward, warehouse, horizon, "another", stop_after=1)
        == initial_tables[:1]
    )

    for name, period in (("players_scd", 2022), ("actors_scd", 1976)):
        loader = get_loader(name, awkward, warehouse)
        loader.catch_up(period)
        expected = run_statement(f"{name}_incremental", awkward_dir)
        assert_same_table(loader.versions(period).toArrow(), expected)
    daily.run_day(awkward, warehouse, january(31))
    summary = daily.summarize_day(warehouse, january(31))
    assert_same_table(
        summary.toArrow(), run_statement("web_models_daily_run", awkward_dir)
    )


def test_rebuild_query_reports_every_table(spark, awkward, awkward_dir):
    report = warehouse_full_rebuild(spark, awkward_dir, season=2022, film_year=1976)
    excluded = dict(rows(report, "table_name", "rows_beyond_horizon"))
    assert (
        excluded["players"]
        == awkward["player_seasons"].filter("season > 2022").count()
        > 0
    )
    assert (
        excluded["actors_scd"]
        == awkward["actor_films"].filter("film_year > 1976").count()
        > 0
    )
    assert excluded["user_cumulated"] == 0
    row_counts = dict(rows(report, "table_name", "row_count"))
    assert sorted(row_counts) == sorted(CORE_TABLES)
    assert report.filter("built_after_restart").count() == 4
    for table, statement in {
        "players": "players_snapshots_backfill",
        "players_scd": "player_versions",
        "actors": "actors_snapshots_backfill",
        "actors_scd": "actors_scd_backfill",
        "fct_game_details": "game_facts_load",
    }.items():
        assert row_counts[table] == run_statement(statement, awkward_dir).num_rows


def test_rebuild_covers_all_rows_and_next_rebuild_removes_stale_data(spark, warehouse):
    correct_sources = make_sources(
        spark,
        player_seasons=[season("a", year, 30.0) for year in (2021, 2022, 2023)],
        actor_films=[
            {"actor": "b", "film_year": y, "filmid": f"{y}"} for y in (1976, 1977)
        ],
        web_events=[
            make_hit(1, "2023-01-30"),
            make_hit(2, "2023-01-31"),
            make_hit(3, "2023-02-01"),
        ],
        devices=[{"device_id": 1}],
        games=[],
        game_details=[],
    )
    faulty_seasons = [season("z", year, 1.0) for year in (2020, 2023)]
    faulty_sources = correct_sources.replacing(
        player_seasons=make_source_df(spark, "player_seasons", faulty_seasons),
        web_events=correct_sources["web_events"].withColumn("user_id", -col("user_id")),
    )
    rebuild(faulty_sources, warehouse, Horizon(), "faulty")
    report = summarize_core_tables(warehouse, Horizon().rows_beyond(faulty_sources))
    assert {last for (last,) in rows(report, "last_period")} == {
        "2023",
        "1977",
        "2023-02-01",
        None,
    }

    rebuild(correct_sources, warehouse, Horizon(2021, 1976, january(30)), "right")
    assert daily.run_day(correct_sources, warehouse, january(31)) == list(daily.TABLES)
    assert (
        rows(daily.summarize_day(warehouse, january(31)), "row_count", "total")
        == [(2, 2)] * 5
    )
    players_loader = get_loader("players_scd", correct_sources, warehouse)
    assert players_loader.catch_up(2023) == [2022, 2023]
    assert get_loader("actors_scd", correct_sources, warehouse).catch_up(1977) == [1977]
    assert rows(players_loader.dimension.table.read(), "player_name") == [("a",)] * 3
    assert players_loader.drift(2023).isEmpty()


def test_interrupted_rollback_can_be_retried_and_days_reloaded(awkward, warehouse):
    daily.seed_activity(awkward, warehouse, january(30))
    summaries = [rows(daily.summarize_periods(warehouse))]
    daily.run_day(awkward, warehouse, january(31))
    summaries.append(rows(daily.summarize_periods(warehouse)))
    daily.run_day(awkward, warehouse, date(2023, 2, 1))

    with pytest.raises(MissingPeriod):
        daily.roll_back(warehouse, january(29))
    with failing("move", within="array_metrics/"):
        daily.roll_back(warehouse, january(30))
    daily.roll_back(warehouse, january(30))
    assert rows(daily.summarize_periods(warehouse)) == summaries[0]
    for model in daily.MONTH_ARRAYS:
        assert_same_rows(
            warehouse.table(model.table).read(), model.arrays(awkward, january(30))
        )
    assert daily.run_day(awkward, warehouse, january(31)) == list(daily.TABLES)
    assert rows(daily.summarize_periods(warehouse)) == summaries[1]


def test_rebuild_handles_empty_sources(spark, empty_dir):
    assert rows(warehouse_full_rebuild(spark, empty_dir), "row_count") == [(0,)] * 10


def test_restarted_daily_run_skips_completed_tables(awkward, warehouse):
    daily.seed_activity(awkward, warehouse, january(30))
    first_run = daily.run_day(awkward, warehouse, january(31), stop_after=2)
    files_before = list_files_by_table(warehouse, first_run)
    second_run = daily.run_day(awkward, warehouse, january(31))
    assert (len(first_run), len(second_run), len({*first_run, *second_run})) == (
        2,
        3,
        5,
    )
    assert list_files_by_table(warehouse, first_run) == files_before
    assert daily.run_day(awkward, warehouse, january(31)) == []


def test_reloading_days_includes_late_events(awkward, awkward_dir, warehouse):
    is_excluded = is_late() & (to_date("event_time") >= january(30))
    incomplete_sources = awkward.replacing(
        web_events=awkward["web_events"].filter(~is_excluded)
    )
    daily.seed_activity(incomplete_sources, warehouse, january(29))
    for day in (january(30), january(31)):
        daily.run_day(incomplete_sources, warehouse, day)
    summary_before = rows(daily.summarize_day(warehouse, january(31)))

    daily.reload_days(awkward, warehouse, january(30), january(31))
    summary = daily.summarize_day(warehouse, january(31))
    assert rows(summary) != summary_before
    assert_same_table(
        summary.toArrow(), run_statement("web_models_daily_run", awkward_dir)
    )


def test_daily_run_writes_nothing_if_any_table_is_missing_previous_day(
    awkward, warehouse
):
    loader = get_loader("user_cumulated", awkward, warehouse)
    loader.seed(january(30))
    with pytest.raises(MissingPeriod, match="hosts_cumulated"):
        daily.run_day(awkward, warehouse, january(31))
    assert not loader.is_loaded(january(31))


def test_key_audit_writes_each_violating_key(awkward, warehouse):
    audit_keys(awkward, warehouse)
    violations = warehouse.table(KEY_VIOLATIONS)
    devices = rows(
        violations.read(table_name="devices"), "key", "has_null", "row_count"
    )
    assert devices[:2] == [
        ('{"device_id":0}', False, 2),
        ('{"device_id":18000000000000000000}', False, 2),
    ]
    event_keys = [
        key for (key,) in rows(violations.read(table_name="web_events"), "key")
    ]
    assert len(event_keys) == len(set(event_keys))
    assert any('"host":null' in key and "12:00:00.000001" in key for key in event_keys)
