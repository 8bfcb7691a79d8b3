"""File operations missing from Spark's Python API, for any Hadoop-compatible file system.

Deleting an arbitrary path is deliberately unsupported.
"""

import posixpath
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Files:
    """A wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified `path`, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match `pattern`, sorted."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def is_empty(self, folder: str) -> bool:
        """Return whether `folder` is empty."""
        return not self._system.listStatusIterator(self._path(folder)).hasNext()

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file and its parent folders if they do not exist."""
        self._system.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist yet."""
        self.make_folder(posixpath.dirname(target))
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def temporary_folder(self, parent: str) -> str:
        """Create a temporary folder under `parent` that is deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/tallyhouse-{uuid4().hex}"
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def working_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary folder under `parent` that is deleted when the context exits."""
        folder = self.temporary_folder(parent)
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)


class ProgressLog:
    """A log of a job's completed work. Each entry is an empty marker file, so writes are atomic."""

    def __init__(self, files: Files, folder: str):
        self._files = files
        self._folder = folder

    def entries(self) -> list[str]:
        """Return the recorded entries, oldest first."""
        names = map(posixpath.basename, self._files.glob(f"{self._folder}/[0-9]*"))
        return [name.split("_", 1)[1] for name in names]

    def record(self, entry: object) -> None:
        """Append an entry. Its string form must be a valid file name."""
        self._files.touch(f"{self._folder}/{len(self.entries()):08d}_{entry}")


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors can reach: `spark.checkpoint.dir`.

    Only a session that runs in one process may leave that unset; it then uses the temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    parent = shared_folder(spark)
    return Files(spark, parent).temporary_folder(parent)


def staged(rows: DataFrame, by: str | None = None) -> DataFrame:
    """Materialize `rows` in a scratch folder, optionally partitioned by `by`, and read them back.

    Unlike caching, this survives executor loss, truncates the lineage and gives the planner
    accurate size statistics.
    """
    return _materialize_to_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows", by
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `staged` whose files are deleted when the context exits."""
    parent = shared_folder(spark)
    with Files(spark, parent).working_folder(parent) as folder:
        yield lambda rows: _materialize_to_parquet(rows, f"{folder}/{uuid4().hex}")


def _materialize_to_parquet(
    rows: DataFrame, folder: str, by: str | None = None
) -> DataFrame:
    (rows.hint("rebalance", by) if by else rows).write.parquet(folder, partitionBy=by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
