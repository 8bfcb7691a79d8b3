"""Warehouse tables: plain partitioned Parquet with a declared schema, validated on every write.

Each write stages its partitions and marker files in a separate directory. It can therefore read
the partitions it overwrites, failed tasks can be retried, and a validation failure leaves existing
data unchanged. A single rename commits the write, then the old and new directories are swapped.
Any reader or writer that finds an interrupted swap completes it first, so writes are atomic. A
table must have only one writer at a time.

Nothing is deleted. Overwritten partitions are archived under `_replaced` by write timestamp.
"""

import posixpath
import re
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from tallyhouse import periods
from tallyhouse.errors import MissingPeriod
from tallyhouse.operators.constraints import (
    enforce_constraints,
    build_key_rules,
    build_label_rules,
    reporting_violations,
)
from tallyhouse.operators.joins import upsert
from tallyhouse.operators.schema import require_types
from tallyhouse.periods import Period
from tallyhouse.sources.files import Files

# Maps partition columns to a value or a list of values. Omitted columns are not filtered.
PartitionScope = Mapping[str, object]

_LOADED_MARKER = "_LOADED"
_WRITING = "_writing"
_COMMITTED = "_committed"
_REPLACED = "_replaced"
_SWAP_LOCK = threading.Lock()


@dataclass(frozen=True)
class TableSpec:
    """A table's name, `columns` as DDL, layout and constraints.

    `key` must be unique and non-null; a table without one may contain duplicates. `labels` lists
    the allowed values of categorical columns. `bucket_by` applies if the warehouse uses bucketing.

    Set `rebalance` when a write spreads few rows over many partitions. It costs a shuffle, but the
    file count then scales with data size instead of tasks times partitions.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...]
    key: tuple[str, ...] = ()
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    bucket_by: tuple[str, ...] = ()
    rebalance: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self.columns)

    def checked(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns, validating types eagerly and the key and labels lazily."""
        # Put partition columns first so that the writer can reuse the validation's sort order.
        key = sorted(self.key, key=lambda column: column not in self.partition_by)
        rules = {
            **(build_key_rules(key) if key else {}),
            **build_label_rules(self.labels),
        }
        return enforce_constraints(
            require_types(rows, self.schema), rules, [*self.key, *self.labels]
        )


class Table:
    """A table stored at `path`, read and overwritten by partition."""

    def __init__(self, spark: SparkSession, fs: Files, path: str, spec: TableSpec):
        self.spec = spec
        self.path = path
        self._spark = spark
        self._files = fs

    def read(self, **scope: object) -> DataFrame:
        """Read the partitions in `scope` (all by default) without listing other directories."""
        return require_types(self._scan(self._current_folders(scope)), self.spec.schema)

    def values(self, column: str, **scope: object) -> list[str]:
        """Return a partition column's values within `scope`, as they appear in directory names."""
        index = self.spec.partition_by.index(column) - len(self.spec.partition_by)
        names = (folder.split("/")[index] for folder in self._current_folders(scope))
        return sorted({name.partition("=")[2] for name in names})

    def colocate(self, rows: DataFrame) -> DataFrame:
        """Co-partition `rows` with the stored data. This is a no-op for unbucketed tables."""
        return rows

    def replace(
        self, rows: DataFrame, kept: DataFrame | None = None, /, **scope: object
    ) -> None:
        """Validate `rows` and overwrite the partitions in `scope` (all by default) with them.

        If `scope` gives a single value for a partition column, the column is set to that value. If
        it gives a list, rows with any other value fail validation.

        `kept` holds existing rows to retain, which must share no key with `rows`. Their keys were
        validated when first written, so they are copied without a shuffle or a sort.
        """
        self._commit(self._prepared(rows, scope, kept), scope)

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], **scope: object
    ) -> None:
        """Overwrite the partitions in `scope` with the result of applying `transform` to them."""
        self.replace(transform(self._read_to_replace(scope)), **scope)

    def rewrite_once(
        self, step_id: int, transform: Callable[[DataFrame], DataFrame], **scope: object
    ) -> None:
        """Rewrite idempotently: skip the write if `step_id` last wrote these partitions."""
        marker = f"_STEP_{step_id}"
        if not self._folders(scope, marker):
            staging_dir = self._prepared(transform(self._read_to_replace(scope)), scope)
            for folder in self._files.glob(f"{staging_dir}/new/{self._pattern({})}"):
                self._files.touch(f"{folder}/{marker}")
            self._commit(staging_dir, scope)

    def upsert(self, updates: DataFrame, columns: Sequence[str] | None = None) -> None:
        """Insert new keys and update existing ones, limiting updates to `columns` if given.

        Only partitions with updates are read and rewritten. Duplicate keys raise an error.
        """
        self.rewrite(
            lambda existing: upsert(
                existing, self.colocate(updates), self.spec.key, columns
            ),
            **get_partition_scope(updates, self.spec.partition_by),
        )

    def _read_to_replace(self, scope: PartitionScope) -> DataFrame:
        return self.read(**scope)

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self.spec.schema).limit(0)
        reader = self._spark.read.schema(self.spec.columns).option(
            "basePath", self.path
        )
        return reader.parquet(*folders)

    def _write(self, rows: DataFrame, folder: str) -> None:
        self._writer(rows).parquet(folder)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Snapshots repeat full histories, which zstd compresses far better than the default codec.
        return rows.write.option("compression", "zstd").partitionBy(
            *self.spec.partition_by
        )

    def _prepared(
        self, rows: DataFrame, scope: PartitionScope, kept: DataFrame | None = None
    ) -> str:
        """Validate and stage `rows`. Return the staging directory, with partitions under `new`."""
        static_values = {
            name: lit(value)
            for name, value in scope.items()
            if not isinstance(value, list)
        }
        allowed_values = {
            name: list(map(str, scope[name]))
            for name in scope
            if name not in static_values
        }
        validated = self.spec.checked(self.colocate(rows).withColumns(static_values))
        if kept is not None:
            kept = self.colocate(kept).withColumns(static_values)
            validated = require_types(kept, self.spec.schema).union(validated)
        validated = enforce_constraints(
            validated, build_label_rules(allowed_values), self.spec.partition_by
        )
        if self.spec.rebalance:
            validated = validated.hint("rebalance", *self.spec.partition_by)
        staging_dir = self._work_folder()
        with reporting_violations(self.spec.name):
            self._write(validated, f"{staging_dir}/new")
        return staging_dir

    def _work_folder(self) -> str:
        return self._files.temporary_folder(f"{self.path}/{_WRITING}")

    def _commit(self, staging_dir: str, scope: PartitionScope) -> None:
        """Replace all partitions in `scope` with those in `staging_dir`."""
        # An empty staged directory marks a partition that no longer has any rows.
        for folder in self._folders(scope):
            self._files.make_folder(f"{staging_dir}/new/{self._partition_of(folder)}")
        self._files.move(staging_dir, f"{self.path}/{_COMMITTED}")
        self._swap()

    def _swap(self) -> None:
        """Apply the pending commit, if any. The swap can be resumed after any step."""
        fs = self._files
        commit_dir = f"{self.path}/{_COMMITTED}"
        with _SWAP_LOCK:
            if not fs.exists(commit_dir):
                return
            for new_dir in fs.glob(f"{commit_dir}/new/{self._pattern({})}"):
                partition = self._partition_of(new_dir)
                current_dir = f"{self.path}/{partition}"
                if fs.exists(current_dir) and fs.exists(new_dir):
                    fs.move(current_dir, f"{commit_dir}/old/{partition}")
                if not fs.is_empty(new_dir):
                    fs.move(new_dir, current_dir)
            fs.move(
                commit_dir,
                f"{self.path}/{_REPLACED}/{datetime.now(UTC):%Y-%m-%dT%H%M%S.%f}",
            )

    def _current_folders(self, scope: PartitionScope) -> list[str]:
        return self._folders(scope)

    def _folders(self, scope: PartitionScope, marker: str | None = None) -> list[str]:
        self._swap()
        if [] in scope.values():
            return []
        pattern = f"{self.path}/{self._pattern(scope)}"
        if marker is None:
            return self._files.glob(pattern)
        return [
            posixpath.dirname(path) for path in self._files.glob(f"{pattern}/{marker}")
        ]

    def _partition_of(self, folder: str) -> str:
        return "/".join(folder.split("/")[-len(self.spec.partition_by) :])

    def _pattern(self, scope: PartitionScope) -> str:
        if unknown := set(scope) - set(self.spec.partition_by):
            raise ValueError(
                f"{self.spec.name} is not partitioned by {', '.join(sorted(unknown))}"
            )
        return "/".join(
            f"{column}={_partition_glob(scope[column]) if column in scope else '*'}"
            for column in self.spec.partition_by
        )


class SnapshotTable(Table):
    """A table with one partition per period, each visible only once it is marked as loaded.

    The marker file is stored in the partition directory and committed with it. Directories created
    any other way have no marker, and an empty snapshot is still recognised as complete.
    """

    def loaded_periods(self, after: Period | None = None) -> list[Period]:
        """Return the loaded periods, oldest first, optionally only those later than `after`."""
        loaded = sorted(map(period_of, self._current_folders({})))
        return [period for period in loaded if after is None or period > after]

    def is_loaded(self, period: Period) -> bool:
        """Return whether the snapshot for `period` is complete."""
        return bool(self._current_folders({self._period_column: period}))

    def snapshot(self, period: Period) -> DataFrame:
        """Read the snapshot for `period`. Raise `MissingPeriod` if it is not fully loaded."""
        self._require_loaded(period)
        return self.read(**{self._period_column: period})

    def publish(
        self,
        rows: DataFrame,
        period: Period | list[Period],
        withdraw: Sequence[Period] = (),
        kept: DataFrame | None = None,
    ) -> None:
        """Validate `rows` and write them as the snapshots for one or more periods.

        The same commit removes the snapshots for the periods in `withdraw`. `kept` holds existing
        rows with other keys, as in `replace`.
        """
        staging_dir = self._prepared(rows, {self._period_column: period}, kept)
        self._commit(
            staging_dir, {self._period_column: sorted({*_as_list(period), *withdraw})}
        )

    def withdraw(self, periods_to_remove: Sequence[Period]) -> None:
        """Remove snapshots from the table so that their periods no longer count as loaded."""
        if periods_to_remove:
            self._commit(
                self._work_folder(), {self._period_column: list(periods_to_remove)}
            )

    @property
    def _period_column(self) -> str:
        (column,) = self.spec.partition_by
        return column

    def _require_loaded(self, period: Period) -> None:
        if not self.is_loaded(period):
            raise MissingPeriod(
                f"{self.spec.name} has no complete snapshot of {period}"
            )

    def _mark_loaded(self, folder: str) -> None:
        self._files.touch(f"{folder}/{_LOADED_MARKER}")

    def _read_to_replace(self, scope: PartitionScope) -> DataFrame:
        for period in _as_list(scope[self._period_column]):
            self._require_loaded(period)
        return self.read(**scope)

    def _prepared(
        self, rows: DataFrame, scope: PartitionScope, kept: DataFrame | None = None
    ) -> str:
        staging_dir = super()._prepared(rows, scope, kept)
        for period in _as_list(scope[self._period_column]):
            self._mark_loaded(f"{staging_dir}/new/{self._period_column}={period}")
        return staging_dir

    def _current_folders(self, scope: PartitionScope) -> list[str]:
        return self._folders(scope, _LOADED_MARKER)


def require_no_pending_commit(fs: Files, path: str) -> None:
    """Raise if a partially applied commit makes the table unsafe to read as plain files."""
    if fs.exists(f"{path}/{_COMMITTED}"):
        raise MissingPeriod(f"a write to {path} was interrupted; repeat it first")


def period_of(folder: str) -> Period:
    """Parse the period from a snapshot's partition path."""
    return periods.parse(folder.rpartition("=")[2])


def get_partition_scope(rows: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Return the distinct values in `rows` for each of the partition `columns`."""
    return (
        rows.agg(*(collect_set(name).alias(name) for name in columns)).first().asDict()
    )


def _as_list(value: object) -> list:
    return value if isinstance(value, list) else [value]


def _partition_glob(value: object) -> str:
    names = [str(item) for item in _as_list(value)]
    for name in names:
        if not re.fullmatch(r"[\w.+-]+", name, re.ASCII):
            raise ValueError(f"{name!r} cannot name a partition")
    return names[0] if len(names) == 1 else "{" + ",".join(names) + "}"
