from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallyhouse.errors import ConstraintViolation, MissingPeriod
from tallyhouse.models.actors import ACTORS_SCD
from tallyhouse.models.players import PLAYERS, PLAYERS_SCD
from tallyhouse.plans.histories import HistoryLoader
from tallyhouse.plans.snapshots import SnapshotLoader
from tallyhouse.sources.raw import Sources
from tests.samples import season, make_sources
from tests.support import assert_same_rows, list_data_files, rows


def test_load_needs_only_current_season_and_overwrites_only_its_partition(
    awkward, warehouse
):
    SnapshotLoader(PLAYERS, awkward, warehouse).seed(2021)
    sources_2022 = awkward.replacing(
        player_seasons=awkward["player_seasons"].filter("season = 2022")
    )
    loader = SnapshotLoader(PLAYERS, sources_2022, warehouse)
    files_before = list_data_files(loader.table)
    for _ in range(2):
        loader.load(2022)
        assert_same_rows(loader.table.snapshot(2022), PLAYERS.snapshot(awkward, 2022))
    assert list_data_files(loader.table, "current_season=2021") == files_before


def test_load_raises_when_previous_snapshot_is_missing(awkward, warehouse):
    with pytest.raises(MissingPeriod, match="2021"):
        SnapshotLoader(PLAYERS, awkward, warehouse).load(2022)


@pytest.mark.parametrize("player", ["known", "new"])
def test_rejects_duplicate_player_seasons(spark, warehouse, player):
    seasons = [
        season("known", 2000, 1.0),
        season(player, 2001, 2.0),
        season(player, 2001, 3.0),
    ]
    loader = SnapshotLoader(
        PLAYERS, make_sources(spark, player_seasons=seasons), warehouse
    )
    loader.seed(2000)
    for load_method in (loader.load, loader.seed, loader.backfill):
        with pytest.raises(ConstraintViolation, match="repeated"):
            load_method(2001)
    assert loader.table.loaded_periods() == [2000]


def test_catch_up_resumes_after_last_complete_snapshot(awkward, warehouse):
    loader = SnapshotLoader(PLAYERS, awkward, warehouse)
    assert loader.catch_up(1990) == []
    assert loader.catch_up(2001) == [1999, 2000, 2001]
    # Simulate a truncated Parquet file left by an interrupted write.
    truncated_file = Path(loader.table.path, "current_season=2002", "part-torn.parquet")
    truncated_file.parent.mkdir()
    truncated_file.write_bytes(b"PAR1")

    assert SnapshotLoader(PLAYERS, awkward, warehouse).catch_up(2003) == [2002, 2003]
    assert loader.catch_up(2003) == []
    assert_same_rows(
        loader.table.read(), PLAYERS.operator.snapshots(loader.rows, None, 2003)
    )


def test_partial_backfill_preserves_other_snapshots_and_allows_incremental_loads(
    awkward, warehouse
):
    loader = SnapshotLoader(PLAYERS, awkward, warehouse)
    loader.backfill(2001)
    files_before = list_data_files(loader.table, "current_season=1999")
    loader.backfill(2001, first=2000)
    loader.load(2002)
    assert list_data_files(loader.table, "current_season=1999") == files_before
    assert_same_rows(
        loader.table.read(), PLAYERS.operator.snapshots(loader.rows, None, 2002)
    )


def test_scd_merge_is_idempotent_and_reads_no_sources(spark, awkward, warehouse):
    seed_loader = HistoryLoader(ACTORS_SCD, awkward, warehouse)
    seed_loader.seed(1975, stamp_with_end=True)
    seed_loader.dimension.seed(1976)
    loader = HistoryLoader(ACTORS_SCD, Sources(spark), warehouse)
    for _ in range(2):
        loader.load(1976)
        assert seed_loader.drift(1976).isEmpty()


@pytest.mark.parametrize("states_only", [False, True])
def test_catch_up_reuses_snapshot_after_failure_before_scd_merge(
    awkward, warehouse, states_only
):
    model = ACTORS_SCD.on_states_only() if states_only else ACTORS_SCD
    interrupted_loader = HistoryLoader(model, awkward, warehouse)
    interrupted_loader.seed(1973)
    interrupted_loader.dimension.seed(1974)
    files_before = list_data_files(interrupted_loader.dimension.table)

    resumed_loader = HistoryLoader(model, awkward, warehouse)
    assert resumed_loader.catch_up(1975) == [1974, 1975]
    assert (
        list_data_files(resumed_loader.dimension.table, "current_year=1974")
        == files_before
    )
    assert resumed_loader.drift(1975).isEmpty()


def test_seed_from_snapshots_requires_all_snapshots(awkward, warehouse):
    loader = HistoryLoader(PLAYERS_SCD, awkward, warehouse)
    loader.dimension.seed(2002)
    with pytest.raises(MissingPeriod):
        loader.seed_from_snapshots(2002)
    loader.dimension.backfill(2003)
    loader.seed_from_snapshots(2002)
    assert loader.drift(2002).isEmpty()


def test_restate_repairs_stored_history_and_is_idempotent(awkward, warehouse):
    seasons_df = awkward["player_seasons"]
    on_time_sources = awkward.replacing(
        player_seasons=seasons_df.filter("season != 2015")
    )
    HistoryLoader(PLAYERS_SCD, on_time_sources, warehouse).seed(2022)
    loader = HistoryLoader(PLAYERS_SCD, awkward, warehouse)
    expected = rows(loader.drift(2022))

    changes_df = loader.restate(2015, 2022)
    assert rows(changes_df) == expected
    late_players = rows(seasons_df.filter(col("season") == 2015), "player_name")
    assert set(rows(changes_df, "player_name")) <= set(late_players)
    assert loader.drift(2022).isEmpty()
    assert loader.restate(2015, 2022).isEmpty()
