"""Test query plan properties that affect performance on large or skewed inputs."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallyhouse.errors import SchemaMismatch
from tallyhouse.models import activity, events, games
from tallyhouse.models.actors import ACTORS, ACTORS_SCD
from tallyhouse.models.players import PLAYERS, PLAYERS_SCD
from tallyhouse.periods import shift_period
from tallyhouse.plans import daily
from tallyhouse.plans.catalog import get_loader
from tallyhouse.plans.histories import HistoryLoader
from tallyhouse.plans.ingest import store_events_by_day
from tallyhouse.plans.late import repair_arrays, repair_datelists
from tallyhouse.plans.monthly import MonthlyLoader
from tallyhouse.plans.snapshots import SnapshotLoader
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.sources.bucketed import Bucketing
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.warehouse import Warehouse
from tests.samples import (
    make_hit,
    january,
    make_source_df,
    make_source_table,
    write_sources,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    list_data_files,
    get_final_plan,
    get_physical_plan,
    rows,
    run_statement,
    settings,
    unreadable,
)

READ_ONLY = """
    active_users_daily_series actor_comebacks actor_lookup approx_daily_hits_quantiles
    array_length_histogram audit_dropped_rows audit_enum_domain audit_event_delays
    browser_active_days_histogram device_activity_flags device_events_enrich game_details_dedup
    game_facts_by_scd_class host_hits_reconciliation host_rolling_week_hits host_top_pages
    metric_arrays_daily_rollup page_daily_aggregate player_availability player_latest_season
    player_season_totals player_status_by_season player_team_stints players_change_streaks
    players_history_unnest profile_source_tables scoring_class_transitions
    star_players_improvement team_home_away_splits user_activity_flags user_activity_scd
    user_activity_streaks user_growth_accounting user_retention_cohorts web_events_dedup
""".split()

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_shuffles(df) -> int:
    return get_physical_plan(df).count("Exchange hashpartitioning")


def capture_load_plan(loader, period) -> str:
    """Run an incremental load and return the final plan of the first DataFrame written."""
    plans, original_write = [], loader.table._write

    def write_spy(df, folder):
        plans.append(get_final_plan(df))
        original_write(df, folder)

    with patch.object(loader.table, "_write", write_spy):
        loader.load(period)
    return plans[0]


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_udf_cross_join_forced_broadcast_or_global_window(
    spark, sample_dir, name
):
    with settings(spark, NO_BROADCAST):
        plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("Python|Pandas|Cartesian|Broadcast", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_validated_builds_use_single_shuffle(awkward):
    feed_df = PLAYERS.feed(awkward)
    versions = PLAYERS_SCD.operator.require_unbroken(
        PLAYERS_SCD.versions(feed_df, 2022)
    )
    assert (
        count_shuffles(
            PLAYERS.table.checked(PLAYERS.operator.snapshots(feed_df, None, 2022))
        )
        == 1
    )
    assert (
        count_shuffles(PLAYERS_SCD.table.checked(PLAYERS_SCD.stamped(versions, 2022)))
        == 1
    )
    assert (
        count_shuffles(
            activity.PAGE_HITS.table.checked(activity.PAGE_HITS.arrays(awkward))
        )
        == 1
    )


def test_page_datelists_use_two_shuffles_and_zstd_compression(awkward, warehouse):
    model = activity.PAGE_DATELIST
    assert (
        count_shuffles(model.table.checked(model.snapshot(awkward, january(31)))) == 2
    )
    loader = SnapshotLoader(model, awkward, warehouse)
    loader.seed(january(31))
    footers = map(pq.read_metadata, list_data_files(loader.table))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_rejected_lines_are_prefiltered_with_broadcast_semi_join(spark, awkward):
    lines = awkward["game_details"]
    keys = games.find_rejected_keys(lines, awkward["games"])
    with settings(spark, NO_BROADCAST):
        rejected_df = games.get_rejected_lines(lines, keys)
        assert re.search("BroadcastHashJoin .*LeftSemi", get_physical_plan(rejected_df))
        assert_same_rows(rejected_df, keys.select("key.*", "reason"))


def test_validated_step_uses_single_shuffle_and_pushes_down_period_filter(
    awkward, warehouse
):
    loader = SnapshotLoader(PLAYERS, awkward, warehouse)
    loader.seed(2021)
    step = PLAYERS.table.checked(
        PLAYERS.operator.step(loader.table.snapshot(2021), loader.rows, 2022)
    )
    assert count_shuffles(step) == 1
    assert "EqualTo(season,2022)" in get_physical_plan(step)


def test_validated_scd_merge_scans_and_shuffles_versions_once(awkward, warehouse):
    loader = HistoryLoader(ACTORS_SCD, awkward, warehouse)
    loader.seed(1975)
    loader.dimension.seed(1976)
    plan = capture_load_plan(loader, 1976)
    assert (plan.count("Exchange hashpartitioning"), plan.count("FileScan")) == (1, 2)


@pytest.mark.parametrize("name", ["user_growth_accounting", "host_rolling_week_hits"])
def test_report_derives_end_date_from_aggregated_events(spark, tmp_path, name):
    log = [make_hit(1, str(january(day))) for day in (1, 3)]
    report = QUERIES[name](spark, write_sources(tmp_path, {"web_events": log}))
    with unreadable([tmp_path / "web_events.parquet"]):
        assert rows(report, "date") == [(january(day),) for day in (1, 2, 3)]


@pytest.mark.parametrize(
    "name, columns, expected",
    [
        ("metric_arrays_daily_rollup", ("index", "value"), [(1, 2), (2, 0), (3, 1)]),
        (
            "array_length_histogram",
            ("table_name", "array_length", "row_count"),
            [("array_metrics", 3, 1), ("user_cumulated", 2, 1)],
        ),
    ],
)
def test_array_reports_derive_end_date_from_aggregated_valid_events(
    spark, tmp_path, name, columns, expected
):
    log = [
        *(make_hit(1, str(january(day))) for day in (1, 1, 3)),
        make_hit(None, str(january(5))),
    ]
    report = QUERIES[name](spark, write_sources(tmp_path, {"web_events": log}))
    with unreadable([tmp_path / "web_events.parquet"]):
        assert rows(report, *columns) == expected


def test_daily_feed_prunes_unused_columns(awkward):
    plan = get_physical_plan(
        activity.USER_DATELIST.feed(awkward.during(january(3), january(3)))
    )
    assert "ReadSchema: struct<user_id:decimal(38,0),event_time:timestamp_ntz>" in plan


@pytest.mark.parametrize(
    "name, unit",
    [
        ("hosts_cumulated", "us"),
        ("user_devices_cumulated", "us"),
        (activity.USER_HITS.name, "ms"),
    ],
)
def test_daily_load_prunes_row_groups_of_unpartitioned_log(
    spark, warehouse, tmp_path, name, unit
):
    log = make_source_table(
        "web_events", [make_hit(day, f"{january(day)} 23:59") for day in range(1, 6)]
    )
    log = log.set_column(4, "event_time", log["event_time"].cast(f"timestamp[{unit}]"))
    sources = Sources(spark, write_sources(tmp_path, {"devices": [{"device_id": 1}]}))
    pq.write_table(log, path := tmp_path / "web_events.parquet", row_group_size=1)
    loader = get_loader(name, sources, warehouse)
    loader.seed(january(2))

    # Deliberately corrupt the row groups of all days but the third.
    content = bytearray(path.read_bytes())
    footer = pq.read_metadata(path)
    for group in (0, 1, 3, 4):
        time_chunk = footer.row_group(group).column(4)
        start = time_chunk.dictionary_page_offset
        size = time_chunk.total_compressed_size
        content[start : start + size] = b"?" * size
    path.write_bytes(content)

    loader.load(january(3))
    assert set(rows(loader.table.read(), "user_id")) == {(1,), (2,), (3,)}
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        loader.load(january(4))


@pytest.mark.parametrize("name", ["user_bitmaps", "array_metrics.site_hits"])
def test_catch_up_scans_unpartitioned_log_once(spark, warehouse, name):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    log = make_source_df(
        spark, "web_events", [make_hit(1, str(january(day))) for day in (1, 2, 4)]
    )
    sources = Sources(
        spark, web_events=log.coalesce(1).mapInArrow(count_scans, log.schema)
    )
    loader = get_loader(name, sources, warehouse)
    loader.seed(january(1))
    assert len(loader.catch_up(january(4))) == 3
    assert scan_count.value == 2


def test_daily_run_prunes_partitions_of_date_partitioned_log(
    spark, awkward, awkward_dir, warehouse, tmp_path
):
    daily.seed_activity(awkward, warehouse, january(30))
    store_events_by_day(awkward["web_events"], Warehouse(spark, str(tmp_path)))
    partitioned_sources = Sources(spark, str(tmp_path), devices=awkward["devices"])
    assert_same_rows(partitioned_sources["web_events"], awkward["web_events"])
    files = tmp_path.glob("web_events.parquet/*/*/*.parquet")
    with unreadable(
        path for path in files if "event_date=2023-01-31" not in path.parts
    ):
        daily.run_day(partitioned_sources, warehouse, january(31))
    summary = daily.summarize_day(warehouse, january(31)).toArrow()
    assert_same_table(summary, run_statement("web_models_daily_run", awkward_dir))


def test_actor_scd_does_not_collect_film_arrays(awkward):
    state_dimension = ACTORS_SCD.on_states_only().dimension
    for df in (
        ACTORS_SCD.versions(ACTORS.feed(awkward), 1976),
        state_dimension.table.checked(state_dimension.snapshot(awkward, 1976)),
    ):
        assert "collect_list" not in get_physical_plan(df)
        assert "votes" not in get_physical_plan(df)


def test_lines_are_deduplicated_before_shuffle_and_unused_measures_are_pruned(
    spark, sample_dir
):
    plan = get_physical_plan(QUERIES["player_availability"](spark, sample_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)
    assert "fgm" not in plan


def test_stints_compute_facts_once(spark, sample_dir):
    plan = get_final_plan(QUERIES["player_team_stints"](spark, sample_dir))
    assert plan.count("game_details.parquet") == 1


def test_device_join_splits_skewed_partition_when_broadcast_is_disabled(spark):
    hits = spark.range(30_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS user_id", "if(id % 3 = 0, 0, id) AS device_id"
    )
    devices = spark.range(30_000).selectExpr(
        "id DIV 2 AS device_id", "'Fox' AS browser_type"
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, NO_BROADCAST | skew_join_conf):
        assert "skew=true" in get_final_plan(events.with_browser(hits, devices))


@pytest.fixture
def bucketed(spark, tmp_path):
    spark.sql(f"CREATE DATABASE {tmp_path.name}")
    return Warehouse(spark, str(tmp_path), Bucketing(tmp_path.name, buckets=3))


@pytest.mark.parametrize(
    "model, period", [(PLAYERS, 2022), (activity.DEVICE_DATELIST, january(3))]
)
def test_bucketed_snapshot_is_not_shuffled(awkward, bucketed, model, period):
    loader = SnapshotLoader(model, awkward, bucketed)
    previous_period = shift_period(period, -1)
    loader.seed(previous_period)
    files_before = list_data_files(loader.table)
    for _ in range(2):
        loader.load(period)
        assert_same_rows(model.snapshot(awkward, period), loader.table.snapshot(period))
    assert files_before < list_data_files(loader.table)
    assert len(list_data_files(loader.table)) <= 2 * 3

    step = model.operator.step(
        loader.table.snapshot(previous_period),
        loader.table.colocate(loader.rows),
        period,
    )
    plan = get_final_plan(model.table.checked(loader.table.colocate(step)))
    plan_above_scan, bucketed_scan, _ = plan.partition("Bucketed: true")
    assert bucketed_scan
    assert "Exchange" not in plan_above_scan


@pytest.mark.parametrize("model", [activity.USER_HITS, activity.PAGE_HITS])
def test_bucketed_month_arrays_are_not_shuffled(awkward, bucketed, model):
    loader = MonthlyLoader(model, awkward, bucketed)
    loader.seed(january(7))
    plan_above_scan, bucketed_scan, _ = capture_load_plan(loader, january(8)).partition(
        "Bucketed: true"
    )
    assert bucketed_scan
    assert "Exchange" not in plan_above_scan
    assert_same_rows(loader.read(), model.arrays(awkward, january(8)))


def test_bucketed_month_arrays_can_be_repaired_rolled_back_and_merged(
    awkward, bucketed
):
    model = activity.USER_HITS
    log = awkward["web_events"]
    is_late = events.is_late()
    MonthlyLoader(
        model, awkward.replacing(web_events=log.where(~is_late)), bucketed
    ).seed(january(30))
    MonthlyLoader(activity.USER_URLS, awkward, bucketed).seed(january(30))
    repair_arrays(model, awkward, bucketed)
    loader = MonthlyLoader(model, awkward, bucketed)
    year_end = shift_period(january(1), -1)
    assert_same_rows(loader.read(), model.arrays(awkward, january(30)))

    loader.roll_back(year_end)
    url_arrays = activity.USER_URLS.arrays(awkward, january(30))
    assert_same_rows(
        loader.table.read(), model.arrays(awkward, year_end).union(url_arrays)
    )
    recent_sources = awkward.replacing(
        web_events=log.where(events.event_day(log) >= year_end)
    )
    MonthlyLoader(model, recent_sources, bucketed).merge(
        [year_end, january(1), january(2)], january(2)
    )
    assert_same_rows(loader.read(), model.arrays(awkward, january(2)))


def test_bucketed_scd_merge_does_not_shuffle(awkward, bucketed):
    loader = HistoryLoader(ACTORS_SCD, awkward, bucketed)
    loader.seed(1975)
    loader.dimension.seed(1976)
    assert "Exchange" not in capture_load_plan(loader, 1976)
    assert_same_rows(
        loader.versions(1976), ACTORS_SCD.versions(ACTORS.feed(awkward), 1976)
    )


def test_bucketed_snapshot_supports_incremental_load_after_repair(awkward, bucketed):
    model = activity.USER_DATELIST
    log = awkward["web_events"]
    is_late = events.is_late()
    SnapshotLoader(
        model, awkward.replacing(web_events=log.where(~is_late)), bucketed
    ).seed(january(30))
    repair_datelists(model, awkward, bucketed, january(30))
    loader = SnapshotLoader(model, awkward, bucketed)
    loader.load(january(31))
    assert_same_rows(
        loader.table.snapshot(january(31)), model.snapshot(awkward, january(31))
    )


@pytest.mark.parametrize(
    "first, second", [(3, 3), (3, 4), (4, 3), (3, None), (None, 3)]
)
def test_loads_are_correct_after_catalog_reset_or_bucketing_change(
    spark, awkward, bucketed, tmp_path, first, second
):
    def recreate_loader(num_buckets):
        spark.sql(f"DROP TABLE IF EXISTS {tmp_path.name}.players")
        bucketing = num_buckets and Bucketing(tmp_path.name, num_buckets)
        return SnapshotLoader(
            PLAYERS, awkward, Warehouse(spark, bucketed.root, bucketing)
        )

    recreate_loader(first).seed(2021)
    loader = recreate_loader(second)
    loader.load(2022)
    assert_same_rows(
        loader.table.read(), PLAYERS.operator.snapshots(loader.rows, 2021, 2022)
    )


def test_rejects_catalog_table_owned_by_another_warehouse(spark, bucketed, tmp_path):
    bucketed.snapshots(PLAYERS.table)
    other_warehouse = Warehouse(
        spark, str(tmp_path / "other"), Bucketing(tmp_path.name, buckets=3)
    )
    with pytest.raises(SchemaMismatch, match="exists"):
        other_warehouse.snapshots(PLAYERS.table)
