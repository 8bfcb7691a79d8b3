from datetime import date

import pytest

from tallyhouse.errors import ConstraintViolation, MissingPeriod
from tallyhouse.models.activity import HOST_HITS, USER_HITS, USER_URLS
from tallyhouse.operators.constraints import reporting_violations
from tallyhouse.plans.monthly import MonthlyLoader
from tallyhouse.reports.traffic import daily_metric_totals
from tests.samples import make_hit, january, make_sources
from tests.support import assert_same_rows, list_data_files, rows

EVENTS = [
    *[make_hit(1, "2023-01-01")] * 2,
    make_hit(1, "2023-01-03"),
    *[make_hit(2, "2023-01-03")] * 4,
    make_hit(None, "2023-01-03"),
    make_hit(1, "2023-02-02"),
]


@pytest.fixture
def sources(spark):
    return make_sources(spark, web_events=EVENTS)


@pytest.fixture
def load(sources, warehouse):
    return MonthlyLoader(USER_HITS, sources, warehouse)


def arrays(loader):
    return rows(loader.read(), "user_id", "metrics_array")


def test_inactive_days_and_days_before_first_hit_are_zero_filled(load):
    load.seed(date(2022, 12, 31))
    assert load.catch_up(january(4)) == [january(day) for day in (1, 2, 3, 4)]
    assert arrays(load) == [(1, [2, 0, 1, 0]), (2, [0, 0, 4, 0])]
    totals_df = daily_metric_totals(load.read())
    assert rows(totals_df, "index", "value") == [(1, 2), (2, 0), (3, 5), (4, 0)]


def test_daily_load_is_idempotent(load):
    load.seed(january(3))
    load.load(january(3))
    assert arrays(load) == [(1, [2, 0, 1]), (2, [0, 0, 4])]


def test_reloading_earlier_day_overwrites_it_and_preserves_later_days(
    spark, load, warehouse
):
    load.seed(january(3))
    corrected_sources = make_sources(spark, web_events=[make_hit(3, "2023-01-01")])
    MonthlyLoader(USER_HITS, corrected_sources, warehouse).load(january(1))
    assert arrays(load) == [(1, [0, 0, 1]), (2, [0, 0, 4]), (3, [1, 0, 0])]
    assert load.loaded_through() == january(3)


def test_load_raises_when_previous_day_is_missing(load):
    with pytest.raises(MissingPeriod):
        load.load(january(1))
    load.seed(january(1))
    with pytest.raises(MissingPeriod):
        load.load(january(3))


def test_loading_new_month_preserves_other_month_and_metric_partitions(
    sources, load, warehouse
):
    load.seed(january(31))
    MonthlyLoader(USER_URLS, sources, warehouse).seed(date(2023, 2, 2))
    files_before = list_data_files(load.table)
    load.catch_up(date(2023, 2, 2))
    assert files_before < list_data_files(load.table)
    assert_same_rows(load.read(), USER_HITS.arrays(sources, date(2023, 2, 2)))


def test_anonymous_events_count_as_host_hits_but_not_visitors(sources, warehouse):
    loader = MonthlyLoader(HOST_HITS, sources, warehouse)
    loader.seed(january(2))
    loader.load(january(3))
    assert rows(loader.read(), "hit_array", "unique_visitors_array") == [
        ([2, 0, 6], [1, 0, 2])
    ]


def test_daily_metric_totals_rejects_mismatched_array_lengths(spark):
    ragged_df = spark.createDataFrame(
        [(january(1), "site_hits", [1.0]), (january(1), "site_hits", [1.0, 2.0])],
        "month_start date, metric_name string, metrics_array array<float>",
    )
    with pytest.raises(ConstraintViolation, match="lengths"), reporting_violations(
        "arrays"
    ):
        daily_metric_totals(ragged_df).collect()
