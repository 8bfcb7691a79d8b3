from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, udf

from tallyhouse.errors import ConstraintViolation, MissingPeriod, SchemaMismatch
from tallyhouse.sources.files import shared_folder
from tallyhouse.sources.tables import TableSpec
from tallyhouse.sources.warehouse import Warehouse
from tests.support import list_data_files, failing, rows

SPEC = TableSpec(
    name="things",
    columns="id int, year int, grade string, note string",
    partition_by=("year",),
    key=("id", "year"),
    labels={"grade": ("a", "b")},
)
STORED_ROWS = [(1, 2000, "a", "one"), (1, 2001, "a", None), (2, 2001, None, "two")]


@pytest.fixture
def things(spark):
    return lambda *records: spark.createDataFrame(list(records), SPEC.columns)


@pytest.fixture
def table(warehouse, things):
    table = warehouse.table(SPEC)
    table.replace(things(*STORED_ROWS))
    return table


def test_unwritten_table_returns_empty_dataframe_with_schema(warehouse):
    df = warehouse.table(SPEC).read()
    assert df.isEmpty()
    assert df.schema == SPEC.schema


def test_read_and_replace_are_scoped_to_selected_partition(table, things):
    other_partition_files = list_data_files(table, "year=2000")
    table.replace(things((3, None, "b", "new")), year=2001)
    assert rows(table.read()) == [STORED_ROWS[0], (3, 2001, "b", "new")]
    assert list_data_files(table, "year=2000") == other_partition_files
    assert all("year=2001" in path for path in table.read(year=2001).inputFiles())


@pytest.mark.parametrize(
    "bad_row, problem",
    [
        ((5, 2001, "b", "again"), 'things: repeated key {"id":5,"year":2001'),
        ((None, 2001, "a", ""), 'incomplete key {"id":null'),
        ((6, 2001, "A", ""), "unknown grade"),
    ],
)
@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_constraint_violation_is_reported_and_leaves_table_unchanged(
    table, things, write, bad_row, problem
):
    original_files = list_data_files(table)
    with pytest.raises(ConstraintViolation) as exc_info:
        getattr(table, write)(things((5, 2001, "a", ""), bad_row))
    assert problem in str(exc_info.value)
    assert list_data_files(table) == original_files
    assert rows(table.read()) == STORED_ROWS


def test_replace_rejects_rows_outside_target_partitions(table, things):
    with pytest.raises(ConstraintViolation, match="unknown year"):
        table.replace(things((7, 2000, "a", "stray")), year=[2001, 2002])
    assert rows(table.read()) == STORED_ROWS


def test_rows_dropped_by_join_are_not_validated(spark, table, warehouse):
    filter_df = spark.createDataFrame([("two",)], "note string")
    target_table = warehouse.table(
        replace(SPEC, name="other", key=(), labels={"grade": ("b",)})
    )
    target_table.replace(table.read().join(filter_df, "note"), year=[2001])
    assert rows(target_table.read()) == [STORED_ROWS[2]]


def test_task_retry_during_in_place_rewrite_does_not_lose_or_duplicate_rows(
    spark, warehouse
):
    table = warehouse.table(TableSpec("numbers", "id bigint, year int", ("year",)))
    table.replace(spark.range(50_000, numPartitions=2), year=2000)

    @udf("bigint")
    def flaky_negate(number):
        if number % 25_000 == 24_999 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failure made up for the test")
        return -number

    table.rewrite(lambda df: df.withColumn("id", flaky_negate("id")), year=2000)
    assert sorted(row.id for row in table.read().collect()) == list(range(-49_999, 1))


def test_replace_rejects_missing_columns_and_type_mismatches(table, things):
    with pytest.raises(SchemaMismatch, match="id is bigint.*note is missing"):
        table.replace(things().withColumn("id", col("id").cast("bigint")).drop("note"))


def test_non_validation_error_propagates_and_leaves_table_unchanged(table):
    def divide_by_zero(df):
        return df.withColumn("id", expr("int(id DIV (id - 2))"))

    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.rewrite(divide_by_zero, year=2001)
    assert rows(table.read()) == STORED_ROWS


def test_emptied_partition_is_ignored_until_next_write(table, things):
    table.replace(things(STORED_ROWS[0]))
    assert rows(table.read()) == [STORED_ROWS[0]]
    table.upsert(things((9, 2001, "a", "back")))
    assert rows(table.read()) == [STORED_ROWS[0], (9, 2001, "a", "back")]


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(table, things):
    other_partition_files = list_data_files(table, "year=2000")
    for _ in range(2):
        table.upsert(things((1, 2001, "b", "changed"), (3, 2002, "b", "new")))
        assert rows(table.read()) == [
            STORED_ROWS[0],
            (1, 2001, "b", "changed"),
            STORED_ROWS[2],
            (3, 2002, "b", "new"),
        ]
    assert list_data_files(table, "year=2000") == other_partition_files


def test_partial_upsert_preserves_other_columns_including_nulls(table, things):
    table.upsert(
        things((1, 2001, "b", "ignored"), (3, 2001, "b", "new")), columns=["grade"]
    )
    assert rows(table.read(year=2001)) == [
        (1, 2001, "b", None),
        STORED_ROWS[2],
        (3, 2001, "b", "new"),
    ]


def test_writer_completes_interrupted_partition_swap_before_reading(table, things):
    # Simulate a crash between moving the old partition out and moving the new one in.
    with failing("move", call=3):
        table.replace(things(*STORED_ROWS[1:]), year=2001)
    assert not Path(table.path, "year=2001").exists()

    table.upsert(things((3, 2001, "b", "new")))
    assert rows(table.read()) == [*STORED_ROWS, (3, 2001, "b", "new")]


@pytest.mark.parametrize("call", range(1, 7))
def test_multi_partition_write_is_atomic(table, things, call):
    new_rows = [(8, 2001, "a", "replaced"), (9, 2002, "a", "added")]
    with failing("move", call):
        table.replace(things(*new_rows))
    assert rows(table.read()) == (STORED_ROWS if call == 1 else new_rows)


def test_replaced_files_are_archived(table, things):
    original_filenames = {path.name for path in list_data_files(table)}
    table.replace(things())
    assert {
        path.name for path in Path(table.path, "_replaced").rglob("*.parquet")
    } == original_filenames


def test_rewrite_once_is_idempotent_per_step(table):
    for step in (1, 1, 2):
        table.rewrite_once(step, lambda df: df.withColumn("id", df.id + 10), year=2000)
    assert rows(table.read(year=2000), "id") == [(21,)]


@pytest.mark.parametrize("scope", [{"grade": "a"}, {"year": "*"}, {"year": "../other"}])
def test_read_rejects_invalid_partition_filter(warehouse, scope):
    with pytest.raises(ValueError):
        warehouse.table(SPEC).read(**scope)


def test_partially_written_snapshot_is_treated_as_missing(warehouse, things):
    snapshots = warehouse.snapshots(SPEC)
    snapshots.publish(things(STORED_ROWS[0]), 2000)
    things(STORED_ROWS[1]).drop("year").write.parquet(f"{snapshots.path}/year=2001")

    assert snapshots.loaded_periods() == [2000]
    assert rows(snapshots.read()) == [STORED_ROWS[0]]
    with pytest.raises(MissingPeriod):
        snapshots.snapshot(2001)
    with pytest.raises(MissingPeriod):
        snapshots.upsert(things(STORED_ROWS[2]))


def test_empty_snapshot_is_treated_as_loaded(warehouse, things):
    snapshots = warehouse.snapshots(SPEC)
    snapshots.publish(things(STORED_ROWS[0]), 2000)
    snapshots.publish(things(), [2000, 2001])
    assert snapshots.loaded_periods() == [2000, 2001]
    assert snapshots.read().isEmpty()


def test_progress_entries_preserve_insertion_order(warehouse):
    for entry in ("z_first", "a_second"):
        warehouse.progress("log").record(entry)
    assert warehouse.progress("log").entries() == ["z_first", "a_second"]


def test_scratch_warehouses_have_unique_roots_under_shared_folder(spark):
    roots = {Warehouse.scratch(spark).root for _ in range(2)}
    assert len(roots) == 2
    assert all(root.startswith(shared_folder(spark)) for root in roots)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    checkpoint_conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        shared_folder(
            SimpleNamespace(sparkContext=cluster_context, conf=checkpoint_conf)
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
