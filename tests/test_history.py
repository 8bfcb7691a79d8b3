from datetime import date, timedelta
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from tallyhouse.errors import ConstraintViolation
from tallyhouse.operators.constraints import reporting_violations
from tallyhouse.operators.history import ScdType2
from tallyhouse.operators.runs import find_consecutive_runs
from tests.support import assert_same_rows, sort_rows, rows

HISTORY = ScdType2(
    keys=("key",), tracked=("value",), period="period", start="start", end="end"
)
VERSION_SCHEMA = "key int, value string, start int, end int"
ABSENT = "absent"

# All possible state sequences for an entity over five periods.
STATE_SEQUENCES = list(product(["x", "y", None, ABSENT], repeat=5))


def compute_expected_versions(as_of: int) -> list[tuple]:
    versions = []
    for key, sequence in enumerate(STATE_SEQUENCES):
        for value, run in groupby(range(as_of + 1), sequence.__getitem__):
            run = list(run)
            if value != ABSENT:
                versions.append((key, value, run[0], run[-1]))
    return sort_rows(versions)


@pytest.fixture(scope="module")
def states(spark):
    state_rows = [
        (key, value, period)
        for key, sequence in enumerate(STATE_SEQUENCES)
        for period, value in enumerate(sequence)
        if value != ABSENT
    ]
    return spark.createDataFrame(state_rows, "key int, value string, period int")


@pytest.mark.parametrize("as_of", [3, 4])
def test_snapshot_matches_expected_versions_for_all_state_sequences(states, as_of):
    assert rows(HISTORY.snapshot(states, as_of)) == compute_expected_versions(as_of)


def test_step_matches_full_rebuild_and_is_idempotent(states):
    merged_df = HISTORY.step(HISTORY.snapshot(states, 3), states, 4)
    assert rows(merged_df) == compute_expected_versions(4)
    assert rows(HISTORY.step(merged_df, states, 4)) == compute_expected_versions(4)


def test_streaks_number_versions_from_zero(states):
    streaks_df = HISTORY.streaks(states)
    bounds_df = streaks_df.groupBy("key", "value", "streak_indicator").agg(
        F.min("period"), F.max("period")
    )
    assert rows(bounds_df.drop("streak_indicator")) == compute_expected_versions(4)
    assert rows(
        streaks_df.groupBy("key").min("streak_indicator").drop("key").distinct()
    ) == [(0,)]


def test_step_supports_date_periods_across_month_boundary(states):
    start_date = date(2020, 2, 26)
    dated_df = states.withColumn("period", date_add(lit(start_date), col("period")))
    merged_df = HISTORY.step(
        HISTORY.snapshot(dated_df, date(2020, 2, 29)), dated_df, date(2020, 3, 1)
    )
    assert rows(merged_df) == sort_rows(
        (key, value, start_date + timedelta(start), start_date + timedelta(end))
        for key, value, start, end in compute_expected_versions(4)
    )


def test_overwritten_column_does_not_create_or_merge_versions(spark):
    versions_df = spark.createDataFrame(
        [(1, "y", 0, 0), (1, "x", 1, 2)], VERSION_SCHEMA
    )
    state_df = spark.createDataFrame([(1, "y", 3)], "key int, value string, period int")
    merged_df = HISTORY.step(versions_df, state_df, 3, overwrite=["value"])
    assert rows(merged_df) == [(1, "y", 0, 0), (1, "y", 1, 3)]


def test_state_at_returns_point_in_time_state_and_keeps_unmatched_rows(spark, states):
    unmatched_df = spark.createDataFrame(
        [(0, None, 9), (None, None, 0), (0, None, None)], states.schema
    )
    expected_df = states.union(unmatched_df)
    actual_df = HISTORY.state_at(
        expected_df.drop("value"), HISTORY.snapshot(states, 4), "period"
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    "start, end, problem", [(2, 4, "overlaps"), (4, 4, "gap"), (3, 2, "ends before")]
)
def test_rejects_invalid_version_ranges(spark, start, end, problem):
    versions_df = spark.createDataFrame(
        [(1, "x", 0, 2), (1, "y", start, end)], VERSION_SCHEMA
    )
    with pytest.raises(ConstraintViolation, match=problem), reporting_violations(
        "history"
    ):
        HISTORY.require_unbroken(versions_df).collect()


def test_consecutive_runs_merge_across_months_for_all_sequences(spark):
    days = [date(2020, 1, 30), date(2020, 1, 31), date(2020, 2, 1), date(2020, 5, 1)]
    team_sequences = product([(), (1,), (2,), (1, 2), (None, 1)], repeat=len(days))
    input_rows = [
        (key, team, day)
        for key, sequence in enumerate(team_sequences)
        for day, teams in zip(days, sequence)
        for team in teams
    ]
    expected = []
    for key, key_rows in groupby(input_rows, lambda row: row[0]):
        for run_number, (team, run) in enumerate(
            groupby(key_rows, lambda row: row[1]), start=1
        ):
            dates = [day for _, _, day in run]
            expected.append((key, run_number, team, dates[0], dates[-1], len(dates)))

    df = spark.createDataFrame(input_rows[::-1], "key int, team int, day date")
    assert rows(find_consecutive_runs(df, ["key"], "team", "day")) == sort_rows(
        expected
    )
