"""Test that period rewrites are atomic: after any failure, readers see all old or all new rows."""

import shutil

import pytest

from tallyhouse.models.activity import USER_DATELIST, USER_HITS
from tallyhouse.models.players import PLAYERS_SCD
from tallyhouse.plans.catalog import get_loader
from tallyhouse.plans.late import repair_datelists
from tallyhouse.sources.warehouse import Warehouse
from tests.samples import make_hit, january, season, make_sources
from tests.support import failing, rows

DAY = january(2)
SEASONS = [season("a", 2020, 1.0), season("b", 2020, 1.0), season("a", 2021, 30.0)]
EVENTS = [
    make_hit(1, "2023-01-01"),
    make_hit(1, "2023-01-02"),
    make_hit(2, "2023-01-02", received="2023-01-05"),
]
# Failure points: (failing operation, call number, whether the write is already committed).
FAILURE_BEFORE_MARKER = ("touch", 1, False)
FAILURES_DURING_SWAP = [
    ("move", 1, False),
    ("move", 2, True),
    ("move", 3, True),
    ("move", 4, True),
]


def repair(load, sources, warehouse):
    repair_datelists(USER_DATELIST, sources, warehouse, DAY)


def restate(load, sources, warehouse):
    load.restate(2021, 2022)


def upsert(load, sources, warehouse):
    load.load(DAY)


@pytest.mark.parametrize(
    "write, name, period, stops",
    [
        (
            repair,
            USER_DATELIST.table.name,
            DAY,
            [FAILURE_BEFORE_MARKER, *FAILURES_DURING_SWAP],
        ),
        (
            restate,
            PLAYERS_SCD.table.name,
            2022,
            [FAILURE_BEFORE_MARKER, *FAILURES_DURING_SWAP],
        ),
        (upsert, USER_HITS.name, DAY, FAILURES_DURING_SWAP),
    ],
)
def test_interrupted_write_is_atomic_and_retryable(
    spark, tmp_path, warehouse, write, name, period, stops
):
    initial_sources = make_sources(
        spark, player_seasons=SEASONS[:2], web_events=EVENTS[:2]
    )
    full_sources = make_sources(spark, player_seasons=SEASONS, web_events=EVENTS)
    expected_rows = {}
    for committed, sources in ((True, full_sources), (False, initial_sources)):
        loader = get_loader(name, sources, warehouse)
        loader.seed(period)
        expected_rows[committed] = rows(loader.table.read())
    assert expected_rows[True] != expected_rows[False]

    for operation, call_number, committed in stops:
        warehouse_copy = Warehouse(
            spark,
            shutil.copytree(warehouse.root, f"{tmp_path}/{operation}{call_number}"),
        )
        loader = get_loader(name, full_sources, warehouse_copy)
        with failing(operation, call_number, within=f"{loader.table.path}/"):
            write(loader, full_sources, warehouse_copy)
        assert (
            loader.is_loaded(period)
            and rows(loader.table.read()) == expected_rows[committed]
        )
        write(loader, full_sources, warehouse_copy)
        assert rows(loader.table.read()) == expected_rows[True]
