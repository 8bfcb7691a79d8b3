import pytest

from tallyhouse.errors import MissingPeriod
from tallyhouse.models.activity import DEVICE_DATELIST, USER_DATELIST, USER_HITS
from tallyhouse.models.events import event_day, is_late
from tallyhouse.plans import daily
from tallyhouse.plans.late import (
    get_affected_events,
    repair_activity,
    repair_arrays,
    repair_datelists,
)
from tallyhouse.plans.monthly import MonthlyLoader
from tallyhouse.plans.snapshots import SnapshotLoader
from tallyhouse.queries.scratch import exclude_late_events
from tests.samples import make_hit, january, make_sources
from tests.support import assert_same_rows, list_data_files, rows

DAY = january(31)


@pytest.mark.parametrize(
    "model", [USER_DATELIST, DEVICE_DATELIST], ids=["users", "devices"]
)
def test_repair_datelists_needs_only_late_events_and_is_idempotent(
    awkward, warehouse, model
):
    loader = SnapshotLoader(model, exclude_late_events(awkward), warehouse)
    loader.seed(DAY)
    late_sources = awkward.replacing(web_events=awkward["web_events"].filter(is_late()))
    for has_changes in (True, False):
        assert (
            repair_datelists(model, late_sources, warehouse, DAY).isEmpty()
            != has_changes
        )
        assert_same_rows(loader.table.snapshot(DAY), model.snapshot(awkward, DAY))


def test_repair_datelists_raises_when_snapshot_is_missing(awkward, warehouse):
    with pytest.raises(MissingPeriod):
        repair_datelists(USER_DATELIST, awkward, warehouse, DAY)


def test_repair_of_recent_days_matches_full_rebuild_for_all_tables(awkward, warehouse):
    since = january(24)
    events_df = awkward["web_events"]
    is_recent_late_event = is_late() & (event_day(events_df) >= since)
    daily.seed_activity(
        awkward.replacing(web_events=events_df.filter(~is_recent_late_event)),
        warehouse,
        DAY,
    )

    repair_counts = dict(rows(repair_activity(awkward, warehouse, DAY, since)))
    assert all(repair_counts[table] > 0 for table in daily.TABLES)
    for model in daily.DATELISTS:
        assert_same_rows(
            warehouse.snapshots(model.table).read(), model.snapshot(awkward, DAY)
        )
    for model in daily.MONTH_ARRAYS:
        assert_same_rows(
            warehouse.table(model.table).read(), model.arrays(awkward, DAY)
        )


def test_affected_events_include_only_keys_and_days_with_late_events(spark):
    affected = [
        make_hit(1, "2023-01-01"),
        make_hit(1, "2023-01-01", received="2023-01-02"),
    ]
    unaffected = [
        make_hit(1, "2023-01-02"),
        make_hit(2, "2023-01-01"),
        make_hit(1, "2023-01-01", url="/other"),
    ]
    events_df = make_sources(spark, web_events=affected + unaffected)["web_events"]
    actual_df = get_affected_events(
        events_df.filter(is_late()), events_df, ["user_id", "url"]
    )
    assert_same_rows(actual_df, make_sources(spark, web_events=affected)["web_events"])


def test_repair_arrays_counts_late_hits_once_and_rewrites_only_affected_months(
    spark, warehouse
):
    sources = make_sources(
        spark,
        web_events=[
            make_hit(1, "2022-12-31"),
            make_hit(1, "2023-01-01"),
            make_hit(1, "2023-01-01", received="2023-01-02"),
            make_hit(2, "2023-01-02", received="2023-01-09"),
            make_hit(3, "2023-01-02"),
            make_hit(3, "2023-01-03", received="2023-01-04"),
        ],
    )
    loader = MonthlyLoader(USER_HITS, exclude_late_events(sources), warehouse)
    loader.seed(january(2))
    december_files = list_data_files(
        loader.table, "metric_name=site_hits/month_start=2022-12-01"
    )

    repairs_df = repair_arrays(USER_HITS, sources, warehouse)
    assert rows(repairs_df, "user_id", "metrics_array", "late_hits", "action") == [
        (1, [2, 0], 1, "updated"),
        (2, [0, 1], 1, "inserted"),
    ]
    repair_arrays(USER_HITS, sources, warehouse, since=january(2))
    assert_same_rows(loader.read(), USER_HITS.arrays(sources, january(2)))
    assert december_files and december_files < list_data_files(loader.table)
