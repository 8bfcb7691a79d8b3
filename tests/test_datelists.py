from datetime import date

import pytest
from pyspark.sql.functions import col

from tallyhouse.models import activity
from tallyhouse.operators.datelists import DateList
from tallyhouse.periods import shift_period
from tests.samples import make_hit, january, make_sources
from tests.support import assert_same_rows, rows

DATELIST_MODELS = [
    activity.USER_DATELIST,
    activity.DEVICE_DATELIST,
    activity.PAGE_DATELIST,
    activity.HOST_DATELIST,
]


@pytest.mark.parametrize("day", [january(1), january(4)], ids=["busy day", "idle day"])
@pytest.mark.parametrize("model", DATELIST_MODELS, ids=lambda model: model.table.name)
def test_incremental_step_and_backfill_match_snapshot(awkward, model, day):
    datelist = model.operator
    daily_df = model.feed(awkward)
    expected = datelist.snapshot(daily_df, day)
    assert_same_rows(
        datelist.step(
            datelist.snapshot(daily_df, shift_period(day, -1)), daily_df, day
        ),
        expected,
    )
    assert_same_rows(datelist.snapshots(daily_df, day, day), expected)


def test_counts_align_with_dates_and_exclude_duplicates(spark):
    times = [
        "2023-01-01 08:00",
        "2023-01-01 08:00",
        "2023-01-01 09:00",
        "2023-01-03 00:00",
    ]
    sources = make_sources(spark, web_events=[make_hit(1, time) for time in times])
    snapshot = activity.PAGE_DATELIST.snapshot(sources, january(3))
    assert rows(snapshot, "host_activity_datelist", "host_count") == [
        ([january(3), january(1)], [1, 2])
    ]


def test_attributes_use_latest_non_null_value(spark):
    datelist = DateList(keys=("key",), dates="dates", attributes=("browser",))
    daily_df = spark.createDataFrame(
        [(1, january(1), "old"), (1, january(2), "new"), (1, january(3), None)],
        "key int, date date, browser string",
    )
    for snapshot in (
        datelist.snapshot(daily_df, january(3)),
        datelist.snapshots(daily_df, january(3), january(3)),
        datelist.step(datelist.snapshot(daily_df, january(1)), daily_df, january(2)),
        datelist.step(datelist.snapshot(daily_df, january(2)), daily_df, january(3)),
    ):
        assert rows(snapshot, "browser") == [("new",)]


def test_activity_flags_with_and_without_snapshot_day(spark):
    active_days = {"a": [31, 30, 1], "b": [31], "c": [25], "d": [24]}
    snapshot = spark.createDataFrame(
        [
            (user, list(map(january, days)), january(31))
            for user, days in active_days.items()
        ],
        activity.USER_DATELIST.table.columns,
    )
    flags = activity.USER_DATELIST.operator.activity_flags(snapshot, lags=(0, 1))
    assert rows(flags.drop("datelist")) == [
        ("a", 0, 0xC0000002, True, True, True),
        ("a", 1, 0x80000004, True, True, True),
        ("b", 0, 0x80000000, True, True, True),
        ("b", 1, 0x00000000, False, False, False),
        ("c", 0, 0x02000000, True, True, False),
        ("c", 1, 0x04000000, True, True, False),
        ("d", 0, 0x01000000, True, False, False),
        ("d", 1, 0x02000000, True, True, False),
    ]


def test_incremental_bitmap_matches_bit_packed_datelist(awkward):
    day = date(2023, 2, 1)
    bitmap_model = activity.USER_BITMAP
    datelist_model = activity.USER_DATELIST
    bitmap_df = bitmap_model.operator.step(
        bitmap_model.snapshot(awkward, january(31)), bitmap_model.feed(awkward), day
    )
    flags_df = datelist_model.operator.activity_flags(
        datelist_model.snapshot(awkward, day)
    )
    assert_same_rows(
        flags_df, bitmap_df.select(col("user_id").cast("string"), "datelist_int")
    )


def test_corrections_overwrite_counts_and_insert_dates_in_order(spark):
    datelist = DateList(keys=("key",), dates="dates", counts=("hits",))

    def make_datelists(*records):
        daily_rows = [(key, january(day), hits) for key, day, hits in records]
        return datelist.collect(
            spark.createDataFrame(daily_rows, "key string, date date, hits int")
        )

    existing_df = make_datelists(
        ("a", 1, 1), ("a", 3, 3), ("same", 1, 1), ("idle", 1, 1)
    )
    updates_df = make_datelists(("a", 1, 5), ("a", 2, 2), ("same", 1, 1), ("new", 2, 4))
    assert rows(datelist.corrections(existing_df, updates_df)) == [
        ("a", [3, 2, 5], [january(3), january(2), january(1)], [january(2)], False),
        ("new", [4], [january(2)], [january(2)], True),
    ]
