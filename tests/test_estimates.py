"""Test that approximate aggregates stay within tolerance, even when the sketches are lossy."""

import math

import pytest

from tallyhouse.queries.engagement import approx_daily_hits_quantiles
from tallyhouse.queries.events import approx_host_rolling_visitors, approx_host_visitors
from tests.samples import make_hit, write_sources
from tests.support import run_statement


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write three days of events whose partly overlapping users far outnumber sketch registers."""
    events = [
        make_hit(user_id, day, host=f"{user_id % 2}.example")
        for offset, day in enumerate(["2023-01-01", "2023-01-05", "2023-02-20"])
        for user_id in range(offset * 10_000, offset * 10_000 + 30_000)
        for _ in range(1 + 40 // (1 + user_id % 200))
    ]
    return write_sources(tmp_path_factory.mktemp("crowded"), {"web_events": events})


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "crowded_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, *key_columns):
    return {
        tuple(row[column] for column in key_columns): row for row in table.to_pylist()
    }


def assert_close(estimated, exact, column):
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        assert abs(estimated[key][column] - row[column]) <= 0.05 * row[column]


def test_monthly_visitors(spark, source_dir):
    key_columns = ("host", "month_start")
    estimated = index_by_key(
        approx_host_visitors(spark, source_dir).toArrow(), *key_columns
    )
    exact = index_by_key(run_statement("exact_host_visitors", source_dir), *key_columns)
    assert_close(estimated, exact, "visitors")
    assert all(estimated[key]["hits"] == row["hits"] for key, row in exact.items())


def test_rolling_visitors(spark, source_dir):
    estimated = index_by_key(
        approx_host_rolling_visitors(spark, source_dir).toArrow(), "host", "date"
    )
    exact = index_by_key(
        run_statement("exact_host_rolling_visitors", source_dir), "host", "date"
    )
    assert_close(estimated, exact, "weekly_visitors")
    assert_close(estimated, exact, "monthly_visitors")


def test_daily_quantiles(spark, source_dir):
    estimated = index_by_key(
        approx_daily_hits_quantiles(spark, source_dir).toArrow(), "date"
    )
    exact = index_by_key(run_statement("sorted_daily_hits", source_dir), "date")
    assert estimated.keys() == exact.keys()
    for day, row in estimated.items():
        sorted_hits = exact[day]["hits"]
        assert (row["active_users"], row["max_hits"]) == (
            len(sorted_hits),
            sorted_hits[-1],
        )
        rank_tolerance = len(sorted_hits) // 1000 + 1
        for percentile in (50, 90, 99):
            index = math.ceil(percentile * len(sorted_hits) / 100) - 1
            assert (
                row[f"p{percentile}"]
                in sorted_hits[
                    max(index - rank_tolerance, 0) : index + rank_tolerance + 1
                ]
            )
