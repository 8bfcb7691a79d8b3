"""Tables bucketed by entity key, so that incremental loads never shuffle the stored rows.

A snapshot, history or month of arrays holds every entity seen so far and is much larger than one
period's increment. With bucketing, only the increment is shuffled. Spark reads bucketing metadata
only from a catalog, so these tables are also registered there as external tables over their usual
folders.
"""

from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.errors import SchemaMismatch
from tallyhouse.functions.sql import format_column_list, literal, quoted
from tallyhouse.sources.files import Files
from tallyhouse.sources.tables import SnapshotTable, Table, TableSpec


@dataclass(frozen=True)
class Bucketing:
    """A warehouse's bucketing config: its existing catalog `database` and number of `buckets`.

    A load runs one task per bucket, so aim for about a gigabyte per bucket in each partition.
    """

    database: str
    buckets: int


class BucketedTable(Table):
    """A table whose files are bucketed and sorted by the `spec.bucket_by` columns.

    Each partition records its bucket count in a marker file. Partitions with a different count or
    no marker are read as unbucketed files, so a table's layout can change between loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Files,
        path: str,
        spec: TableSpec,
        bucketing: Bucketing,
    ):
        super().__init__(spark, files, path, spec)
        self._database = bucketing.database
        self._buckets = bucketing.buckets
        self._bucket_marker = f"_BUCKETS_{bucketing.buckets}"
        self._name = f"`{bucketing.database}`.`{spec.name}`"
        bucket_keys = format_column_list(spec.bucket_by)
        location = files.qualified(path)
        table_comment = f"table in {location} with {self._buckets} buckets"
        files.make_folder(path)
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self._name} ({spec.columns})
            USING parquet
            PARTITIONED BY ({format_column_list(spec.partition_by)})
            CLUSTERED BY ({bucket_keys}) SORTED BY ({bucket_keys}) INTO {self._buckets} BUCKETS
            LOCATION {literal(location)}
            COMMENT {literal(table_comment)}
        """)
        if spark.catalog.getTable(self._name).description != table_comment:
            raise SchemaMismatch(f"{self._name} exists, but is not the {table_comment}")

    def colocate(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` to match the table's buckets. No shuffle occurs if they already do."""
        return rows.repartition(self._buckets, *self.spec.bucket_by)

    def _scan(self, folders: list[str]) -> DataFrame:
        has_marker = [
            self._files.exists(f"{folder}/{self._bucket_marker}") for folder in folders
        ]
        if not (folders and all(has_marker)):
            return super()._scan(folders)
        # The partition folders are the source of truth and may predate the catalog.
        partitions = list(map(self._values_of, folders))
        clauses = " ".join(map(_partition_clause, partitions))
        self._spark.sql(f"ALTER TABLE {self._name} ADD IF NOT EXISTS {clauses}")
        self._spark.catalog.refreshTable(self._name)
        df = self._spark.table(self._name)
        for name in self.spec.partition_by:
            data_type, values = self.spec.schema[name].dataType, {
                p[name] for p in partitions
            }
            df = df.filter(
                col(name).isin([lit(value).cast(data_type) for value in values])
            )
        # A union preserves its inputs' partitioning only if their columns have no table qualifier.
        return df.toDF(*df.columns)

    def _write(self, rows: DataFrame, folder: str) -> None:
        # Bucketed writes require a named table. Dropping an external table keeps its files.
        temp_table = f"`{self._database}`.`writing_{uuid4().hex}`"
        bucket_keys = self.spec.bucket_by
        writer = self._writer(rows).bucketBy(self._buckets, *bucket_keys)
        writer.sortBy(*bucket_keys).saveAsTable(
            temp_table, "parquet", path=self._files.qualified(folder)
        )
        self._spark.sql(f"DROP TABLE {temp_table}")
        for partition in self._files.glob(f"{folder}/{self._pattern({})}"):
            self._files.touch(f"{partition}/{self._bucket_marker}")

    def _values_of(self, folder: str) -> dict[str, str]:
        parts = (part.partition("=") for part in self._partition_of(folder).split("/"))
        return {name: unquote(value) for name, _, value in parts}


class BucketedSnapshotTable(BucketedTable, SnapshotTable):
    """A bucketed table with one snapshot partition per period."""


def _partition_clause(values: dict[str, str]) -> str:
    pairs = (f"{quoted(name)} = {literal(value)}" for name, value in values.items())
    return f"PARTITION ({', '.join(pairs)})"
