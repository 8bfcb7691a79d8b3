"""Test that streaming jobs match batch results despite out-of-order data and replayed batches."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tallyhouse.errors import SchemaMismatch
from tallyhouse.models.activity import USER_HITS
from tallyhouse.models.events import is_late
from tallyhouse.models.games import GAME_FACTS, drop_staging_columns, with_game_headers
from tallyhouse.operators.joins import bloom_filter_rows
from tallyhouse.plans.facts import load_game_facts
from tallyhouse.plans.late import repair_arrays
from tallyhouse.plans.monthly import MonthlyLoader
from tallyhouse.queries.scratch import exclude_late_events
from tallyhouse.sources.raw import stream_source
from tallyhouse.sources.replay import replay
from tallyhouse.streaming import batches, sports, web
from tests.samples import (
    make_game,
    january,
    make_box_score_line,
    season,
    make_source_table,
    make_sources,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    list_data_files,
    rows,
    run_statement,
)


@pytest.fixture
def run_with_a_crash(spark, awkward_dir, warehouse, tmp_path, monkeypatch):
    """Stream a source out of order in three micro-batches, crashing after the second is written.

    That batch is never committed to the checkpoint, so it is replayed when the job restarts.
    """
    original_run_together = batches.run_together
    applied_batches = []

    def crash_once(*args):
        original_run_together(*args)
        applied_batches.append(True)
        if len(applied_batches) == 2:
            raise RuntimeError("crash made up for the test")

    monkeypatch.setattr(batches, "run_together", crash_once)

    def run(source, job):
        table = pq.read_table(f"{awkward_dir}/{source}.parquet")
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for part in range(3):
            pq.write_table(table[part::3], landing_dir / f"{part}.parquet")

        def run_stream():
            writer = job(
                stream_source(spark, str(landing_dir), source, 1), warehouse=warehouse
            )
            writer.trigger(availableNow=True).start().awaitTermination()

        with pytest.raises(StreamingQueryException, match="crash made up"):
            run_stream()
        run_stream()
        assert len(applied_batches) == 4

    return run


@pytest.fixture
def assert_stated(awkward_dir):
    def check(df, statement_name):
        expected = run_statement(statement_name, awkward_dir)
        assert_same_table(df.select(*expected.column_names).toArrow(), expected)

    return check


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_distinct_hits(
    run_with_a_crash, assert_stated, awkward, warehouse, broadcast_limit
):
    run_with_a_crash(
        "web_events", partial(web.distinct_hits, broadcast_limit=broadcast_limit)
    )
    assert_stated(warehouse.table(web.DISTINCT_HITS).read(), "stream_web_events_dedup")
    incomplete_events = awkward["web_events"].filter(
        "user_id IS NULL OR event_time IS NULL"
    )
    assert_same_rows(warehouse.table(web.INCOMPLETE_EVENTS).read(), incomplete_events)


@pytest.mark.parametrize(
    "compact_every, batches_left", [(2, [1, 2]), (3, [2]), (9, [0, 1, 2])]
)
def test_user_activity(
    run_with_a_crash, assert_stated, warehouse, compact_every, batches_left
):
    run_with_a_crash(
        "web_events", partial(web.user_activity, compact_every=compact_every)
    )
    assert_stated(web.read_current_users(warehouse), "stream_user_datelist")
    changes = warehouse.table(web.USER_CHANGES).read()
    assert sorted({row.batch_id for row in changes.collect()}) == batches_left


def test_browser_activity(run_with_a_crash, assert_stated, awkward, warehouse):
    run_with_a_crash(
        "web_events", partial(web.browser_activity, devices=awkward["devices"])
    )
    assert_stated(
        warehouse.table(web.BROWSER_DAYS).read(), "stream_browser_daily_activity"
    )
    late_events = awkward["web_events"].filter(is_late())
    assert_same_rows(warehouse.table(web.LATE_EVENTS).read(), late_events)

    loader = MonthlyLoader(USER_HITS, exclude_late_events(awkward), warehouse)
    loader.seed(january(31))
    repair_arrays(
        USER_HITS, awkward, warehouse, late=warehouse.table(web.LATE_EVENTS).read()
    )
    assert_same_rows(loader.read(), USER_HITS.arrays(awkward, january(31)))


def test_game_facts(run_with_a_crash, assert_stated, awkward, warehouse):
    run_with_a_crash("game_details", partial(sports.game_facts, games=awkward["games"]))
    assert_stated(
        drop_staging_columns(warehouse.table(GAME_FACTS).read()), "stream_game_facts"
    )
    rejected_df = with_game_headers(awkward["game_details"], awkward["games"]).dropna(
        subset="reason"
    )
    quarantined_df = (
        warehouse.table(sports.REJECTED_STREAM_LINES).read().drop("batch_id")
    )
    assert_same_rows(rejected_df, quarantined_df)


def test_player_history(run_with_a_crash, assert_stated, warehouse):
    run_with_a_crash("player_seasons", partial(sports.player_history, as_of=2022))
    assert_stated(warehouse.table(sports.LIVE_PLAYERS_SCD).read(), "stream_players_scd")


def test_small_batches_are_compacted_into_few_partitions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(batches, "FOLD_EVERY", 2)
    table = warehouse.table(
        batches.batch_table_spec("seen", "id bigint, date date", "date")
    )
    for batch_id in range(9):
        batch = spark.range(batch_id + 1).withColumn("date", lit(date(2023, 1, 1)))
        for _ in range(2 if batch_id == 4 else 1):
            assert rows(batches.append_deduplicated(table, batch, batch_id), "id") == [
                (batch_id,)
            ]
        assert len(table.values("batch_id")) <= 4
    assert table.values("batch_id") == ["0", "8"]
    assert rows(table.read(), "id") == [(i,) for i in range(9)]


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    stored_df = spark.range(50_000).selectExpr("id", "nullif(id % 2, 0) AS other")
    candidates = bloom_filter_rows(
        stored_df, stored_df.filter("id < 4000"), stored_df.columns, words=1000
    )
    matches, false_positives = candidates.selectExpr(
        "count_if(id < 4000)", "count_if(id >= 4000)"
    ).first()
    assert matches == 4000 and false_positives < 1000


def test_scd_batch_rewrites_only_affected_shards(spark, warehouse, tmp_path):
    table = warehouse.table(sports.LIVE_PLAYERS_SCD)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_season(year, num_players, shards=16):
        seasons = [season(f"player {i}", year, 5.0) for i in range(num_players)]
        pq.write_table(
            make_source_table("player_seasons", seasons),
            landing_dir / f"{year}.parquet",
        )
        stream = stream_source(spark, str(landing_dir), "player_seasons", 1)
        writer = sports.player_history(stream, warehouse, 2022, shards)
        writer.trigger(availableNow=True).start().awaitTermination()
        return list_data_files(table)

    before = ingest_season(2020, num_players=100)
    after = ingest_season(2021, num_players=1)
    assert (len(before), len(before - after), len(after - before)) == (16, 1, 1)
    with pytest.raises(SchemaMismatch, match="16 shards"):
        ingest_season(2022, num_players=1, shards=4)


def test_fact_stream_upserts_into_batch_loaded_table_and_skips_other_months(
    spark, warehouse
):
    games = [make_game(1, date(2023, 1, 5)), make_game(2, date(2023, 2, 5))]
    existing_lines = [
        make_box_score_line(1, 1, 10, pts=5),
        make_box_score_line(2, 1, 10, pts=5),
        make_box_score_line(2, 1, 11, pts=5),
    ]
    load_game_facts(
        make_sources(spark, games=games, game_details=existing_lines), warehouse
    )
    table = warehouse.table(GAME_FACTS)
    january_files = list_data_files(table, "game_month=2023-01-01")

    incoming_lines = [
        make_box_score_line(2, 1, 10, pts=4),
        make_box_score_line(2, 1, 11, pts=6),
    ]
    sources = make_sources(spark, games=games, game_details=incoming_lines)
    job = partial(sports.game_facts, games=sources["games"], warehouse=warehouse)
    replay(sources, "game_details", warehouse, job)
    assert rows(table.read(), "source_game_id", "dim_player_id", "m_pts") == [
        (1, 10, 5),
        (2, 10, 4),
        (2, 11, 5),
    ]
    assert list_data_files(table, "game_month=2023-01-01") == january_files
