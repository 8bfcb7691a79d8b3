from pathlib import Path
from unittest.mock import patch

import pytest

from tallyhouse.errors import ConstraintViolation, MissingPeriod, SchemaMismatch
from tallyhouse.plans import daily
from tallyhouse.plans.deliveries import load_event_batch, initialize_event_log
from tallyhouse.plans.ingest import EVENTS_BY_DAY, store_events_by_day
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import TableSpec
from tests.samples import make_hit, january, make_source_df, make_sources
from tests.support import assert_same_rows, list_data_files, failing, unreadable

HISTORICAL_EVENTS = [
    make_hit(1, "2022-12-31"),
    make_hit(1, "2023-01-01"),
    make_hit(2, "2023-01-02"),
]
DELIVERY_EVENTS = [
    make_hit(1, "2022-12-31", received="2023-01-04 01:00"),
    make_hit(1, "2022-12-31 09:00", received="2023-01-04 01:00"),
    make_hit(3, "2023-01-02", received="2023-01-04 02:00"),
    make_hit(1, "2023-01-03", received="2023-01-04 02:00"),
    make_hit(2, "2023-01-04 03:00"),
    make_hit(2, "2023-01-05", received="2023-01-04 23:59"),
    make_hit(2, None, received="2023-01-04 12:00"),
]


@pytest.fixture
def events(spark):
    return lambda records: make_source_df(spark, "web_events", records)


def test_batch_with_late_events_is_appended_exactly_once(spark, events, warehouse):
    event_log = warehouse.table(EVENTS_BY_DAY)
    store_events_by_day(events(HISTORICAL_EVENTS), warehouse)
    files_before = list_data_files(event_log)
    for batch in (DELIVERY_EVENTS, [], DELIVERY_EVENTS):
        store_events_by_day(events(batch), warehouse)
    assert files_before < list_data_files(event_log)
    assert_same_rows(event_log.read(), events(HISTORICAL_EVENTS + DELIVERY_EVENTS))

    store_events_by_day(events(HISTORICAL_EVENTS + DELIVERY_EVENTS), warehouse)
    assert_same_rows(
        read_source(spark, warehouse.root, "web_events"),
        events(HISTORICAL_EVENTS + DELIVERY_EVENTS),
    )
    with pytest.raises(ConstraintViolation, match="overlaps"):
        store_events_by_day(events(DELIVERY_EVENTS), warehouse)


def test_partially_written_batch_is_never_read(spark, events, warehouse):
    with failing("move", call=3):
        store_events_by_day(events(DELIVERY_EVENTS), warehouse)
    with pytest.raises(MissingPeriod, match="interrupted"):
        read_source(spark, warehouse.root, "web_events")
    assert_same_rows(warehouse.table(EVENTS_BY_DAY).read(), events(DELIVERY_EVENTS))


@pytest.mark.parametrize(
    "following", [[], [make_hit(4, "2023-01-04 23:59:30")]], ids=["again", "next"]
)
def test_batch_load_prunes_partitions_and_recovers_from_failure(
    spark, events, warehouse, following
):
    all_events = HISTORICAL_EVENTS + DELIVERY_EVENTS + following
    full_sources = make_sources(
        spark, web_events=all_events, devices=[{"device_id": 1}]
    )
    devices_df = full_sources["devices"]
    event_log = warehouse.table(EVENTS_BY_DAY)
    with pytest.raises(MissingPeriod):
        load_event_batch(events(DELIVERY_EVENTS), devices_df, warehouse)
    initialize_event_log(events(HISTORICAL_EVENTS), devices_df, warehouse, january(2))

    paths_before = set(Path(warehouse.root).rglob("*"))
    with pytest.raises(SchemaMismatch, match="host is missing"):
        load_event_batch(events(DELIVERY_EVENTS).drop("host"), devices_df, warehouse)
    assert set(Path(warehouse.root).rglob("*")) == paths_before

    with unreadable(list_data_files(event_log, "event_date=2023-01-01")):
        with failing("move", within="hosts_cumulated/"):
            load_event_batch(events(DELIVERY_EVENTS), devices_df, warehouse)
        load_event_batch(events(following or DELIVERY_EVENTS), devices_df, warehouse)
    for model in daily.DATELISTS:
        snapshot_df = warehouse.snapshots(model.table).snapshot(january(4))
        assert_same_rows(snapshot_df, model.snapshot(full_sources, january(4)))
    for model in daily.MONTH_ARRAYS:
        assert_same_rows(
            warehouse.table(model.table).read(), model.arrays(full_sources, january(4))
        )


def test_batch_load_merges_only_affected_keys_and_copies_unchanged_rows(
    spark, events, warehouse
):
    history = [make_hit(user_id, "2023-01-02") for user_id in range(50)]
    batch = [make_hit(7, "2023-01-03")]
    full_sources = make_sources(
        spark, web_events=history + batch, devices=[{"device_id": 1}]
    )
    initialize_event_log(
        events(history), full_sources["devices"], warehouse, january(2)
    )
    merged_row_counts = {}
    original_checked = TableSpec.checked

    def record_row_count(spec, df):
        merged_row_counts[spec.name] = df.count()
        return original_checked(spec, df)

    with patch.object(TableSpec, "checked", record_row_count):
        load_event_batch(events(batch), full_sources["devices"], warehouse)
    assert [merged_row_counts[name] for name in daily.TABLES] == [1] * 5
    for model in daily.DATELISTS:
        snapshot_df = warehouse.snapshots(model.table).snapshot(january(3))
        assert_same_rows(snapshot_df, model.snapshot(full_sources, january(3)))
    for model in daily.MONTH_ARRAYS:
        assert_same_rows(
            warehouse.table(model.table).read(), model.arrays(full_sources, january(3))
        )
