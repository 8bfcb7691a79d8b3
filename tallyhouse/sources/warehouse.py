"""A warehouse is a directory with one subdirectory per table."""

from pyspark.sql import SparkSession

from tallyhouse.sources.bucketed import BucketedSnapshotTable, BucketedTable, Bucketing
from tallyhouse.sources.files import Files, ProgressLog, create_scratch_folder
from tallyhouse.sources.tables import SnapshotTable, Table, TableSpec


class Warehouse:
    """The tables under `root`. All state is stored in that directory, not in this object.

    If `bucketing` is set, tables that declare `bucket_by` are written as bucketed tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, bucketing: Bucketing | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark, root)
        self._bucketing = bucketing

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared cluster storage, kept until the application ends."""
        return cls(spark, create_scratch_folder(spark))

    def path(self, name: str) -> str:
        """Return the path of a table or other item in the warehouse."""
        return f"{self.root}/{name}"

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by `spec`. It reads as empty until the first write."""
        path = self.path(spec.name)
        if self._bucketing and spec.bucket_by:
            return BucketedTable(self.spark, self.files, path, spec, self._bucketing)
        return Table(self.spark, self.files, path, spec)

    def snapshots(self, spec: TableSpec) -> SnapshotTable:
        """Return the snapshot table defined by `spec`, with one partition per period."""
        path = self.path(spec.name)
        if self._bucketing and spec.bucket_by:
            return BucketedSnapshotTable(
                self.spark, self.files, path, spec, self._bucketing
            )
        return SnapshotTable(self.spark, self.files, path, spec)

    def progress(self, name: str) -> ProgressLog:
        """Return the progress log stored in the directory `name`."""
        return ProgressLog(self.files, self.path(name))
