"""Test helpers for comparing results against each other and against DuckDB."""

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.queries.statements import load_statement
from tallyhouse.sources.files import Files
from tallyhouse.sources.raw import SCHEMAS
from tallyhouse.sources.tables import Table


def run_statement(name: str, source_dir: str) -> pa.Table:
    """Run the named library SQL statement in DuckDB against the sources in `source_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_statement(name)).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, in any row order. Doubles may differ due to summation order."""
    assert _schema_string(actual) == _schema_string(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as tuples in a deterministic order, selecting `columns` if given."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(values: Iterable[tuple]) -> list[tuple]:
    """Sort `values` in the null-safe order used by `rows`."""
    return sorted(values, key=repr)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that the rows match on the columns of `expected`, ignoring row order."""
    assert rows(actual, *expected.columns) == rows(expected)


def list_data_files(table: Table, partition: str = "") -> set[Path]:
    """List the current Parquet files of a table or partition. Every write uses new file names."""
    return set(Path(table.path).glob(f"{partition or '*=*'}/**/*.parquet"))


@contextmanager
def failing(operation: str, call: int = 1, within: str = "") -> Iterator[None]:
    """Fail the nth `operation` call on a path containing `within` and expect the block to raise."""
    original = getattr(Files, operation)
    call_counter = count(1)

    def inject_failure(fs: Files, path: str, *args: str) -> None:
        if within in path and next(call_counter) == call:
            raise OSError("failure made up for the test")
        original(fs, path, *args)

    with patch.object(Files, operation, inject_failure), pytest.raises(
        OSError, match="made up"
    ):
        yield


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files so that reading any of them fails."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(b"?" * len(content))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` without truncating metadata."""
    untruncated_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with settings(df.sparkSession, untruncated_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan")[0]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    doubles_last = sorted(
        table.columns, key=lambda column: pa.types.is_float64(column.type)
    )
    return sort_rows(zip(*(column.to_pylist() for column in doubles_last)))


def _values_match(got: object, wanted: object) -> bool:
    if (
        isinstance(got, float)
        and isinstance(wanted, float)
        and math.isclose(got, wanted)
    ):
        return True
    return repr(got) == repr(wanted)
