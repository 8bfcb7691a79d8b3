import os

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.plans.catalog import get_table
from tallyhouse.streaming.web import LIVE_HOST_ARRAYS
from tests.samples import make_hit, make_source_table
from tests.support import assert_same_table, run_statement


@pytest.fixture
def run(spark, awkward_dir, warehouse):
    path_args = ["--sources", awkward_dir, "--warehouse", warehouse.root]
    return lambda command: main([*command.split(), *path_args], spark)


@pytest.fixture
def run_stored(spark, warehouse):
    return lambda command: main(
        [*command.split(), "--warehouse", warehouse.root], spark
    )


def test_dimension_backfill_catch_up_and_show(
    run, spark, awkward_dir, warehouse, capsys
):
    assert run("backfill actors 1974") == 0
    assert run("seed actors_scd 1974") == 0
    assert run("catch-up actors_scd 1976") == 0
    stored = get_table("actors", warehouse).read().toArrow()
    assert_same_table(stored, run_statement("actors_snapshots_backfill", awkward_dir))

    conditions = ["actor=debut 1973", "as_of=1976"]
    assert (
        main(["show", "actors_scd", *conditions, "--warehouse", warehouse.root], spark)
        == 0
    )
    assert capsys.readouterr().out.count("debut") == 2


def test_rebuild_daily_load_and_repair_workflow(run, run_stored, tmp_path, capsys):
    assert run("rebuild first --season 2001 --film-year 1969 --day 2023-01-30") == 0
    assert run("daily 2023-01-31") == 0
    assert run("load array_metrics.site_hits 2023-01-31") == 0
    assert run("repair 2023-01-31 --since 2023-01-20") == 0
    assert run("restate players_scd 2000 --as-of 2001") == 0
    assert "host_activity_reduced" in capsys.readouterr().out

    pq.write_table(
        make_source_table("web_events", [make_hit(4242, "2023-02-01")]),
        tmp_path / "new.parquet",
    )
    assert run(f"deliver {tmp_path}/new.parquet") == 0
    assert run_stored("report user-flags 2023-02-01") == 0
    assert "4242" in capsys.readouterr().out
    assert run_stored("roll-back 2023-01-31") == 0
    assert run_stored("report user-flags 2023-02-01") == 1
    assert run("repair 2023-01-31 --since 2023-01-20 --from-stream") == 0
    assert run("restate-credits --as-of 1969") == 0
    assert run_stored("lookup players Ann") == 0


def test_missing_previous_snapshot_fails_with_error_message(run, capsys):
    assert run("load players 2022") == 1
    assert "players has no complete snapshot of 2021" in capsys.readouterr().err


def test_unknown_column_fails_with_error_message(spark, warehouse, capsys):
    assert (
        main(["show", "players", "height=2", "--warehouse", warehouse.root], spark) == 1
    )
    assert "`height` cannot be resolved" in capsys.readouterr().err


def test_partition_events_rejects_source_directory_as_output(spark, awkward, tmp_path):
    awkward["web_events"].write.parquet(str(tmp_path / "web_events.parquet"))
    command = ["partition-events", "--sources", str(tmp_path)]
    assert main([*command, str(tmp_path)], spark) == 1
    assert main([*command, str(tmp_path / "by_day")], spark) == 0


@pytest.mark.parametrize(
    "command", ["seed players 2023-01-01", "seed host_arrays 2023"]
)
def test_rejects_wrong_period_type(run, command):
    with pytest.raises(SystemExit):
        run(command)


def test_query_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    name = "audit_enum_domain"
    output = str(tmp_path / "result")
    assert (
        main(["query", name, "--sources", awkward_dir, "--output", output], spark) == 0
    )
    assert_same_table(
        spark.read.parquet(output).toArrow(), run_statement(name, awkward_dir)
    )
