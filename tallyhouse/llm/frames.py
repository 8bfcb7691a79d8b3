"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import quoted

BLOCK_BYTES = 2 << 20
# A join key with more rows than this is salted if it is among the MAX_SALTED_KEYS most frequent.
LANE_ROWS = 1000
MAX_SALTED_KEYS = 1024
_TASK_NUMBER_PATTERN = r"(?<=/part-)(\d+)[^/]*$"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col(quoted(name))


def make_unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def sha256(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a UTF-8 encoded string."""
    return unhex(sha2(value, 256))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def blocks(batches: Iterable[pa.RecordBatch], *texts: str) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of about `BLOCK_BYTES` in the `texts` columns."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in texts
        )
        block_ids = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
        starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
        # Workers are reused, so Arrow would otherwise retain its peak memory in later stages.
        pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    text: str,
    func: Callable[[pa.StringArray], Sequence],
    result_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `func` to the `text` column and append its results to the `keep` columns (default: all).

    `func` receives a block of whole texts, with nulls as empty strings, and returns one array per
    column in `result_ddl`. Result columns replace input columns of the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_types = to_arrow_schema(result_schema).types
    requested_cols = docs.columns if keep is None else keep
    passthrough_cols = [
        name for name in requested_cols if name.lower() not in result_schema.names
    ]
    input_cols = (
        [*passthrough_cols, text] if text not in passthrough_cols else passthrough_cols
    )
    positional_names = [str(i) for i in range(len(input_cols) + len(result_types))]
    text_col = positional_names[input_cols.index(text)]
    num_passthrough = len(passthrough_cols)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_col):
            results = func(block[text_col].cast(pa.string()).fill_null(""))
            arrays = [
                *block.columns[:num_passthrough],
                *map(pa.array, results, result_types),
            ]
            yield pa.RecordBatch.from_arrays(arrays, positional_names[: len(arrays)])

    rows = docs.select(*map(column, input_cols)).toDF(
        *positional_names[: len(input_cols)]
    )
    rows = rows.withColumn(text_col, column(text_col).cast("string"))
    schema = StructType([*rows.schema.fields[:num_passthrough], *result_schema.fields])
    return rows.mapInArrow(map_batches, schema).toDF(
        *passthrough_cols, *result_schema.names
    )


class HotKeys:
    """Identifies a table's most frequent join keys so that joins on them can be salted.

    `sizes` has the columns `key` and `count`. At most `MAX_SALTED_KEYS` keys are collected and
    broadcast. Any key beyond that limit has under 1 / `MAX_SALTED_KEYS` of the rows and is left to
    adaptive query execution (AQE).
    """

    def __init__(self, sizes: DataFrame, key: str):
        num_buckets = least(
            ceil(col("count") / LANE_ROWS), lit(4 * get_shuffle_partitions(sizes))
        )
        skewed_keys = sizes.where(col("count") > LANE_ROWS).orderBy(desc("count"))
        self._key = key
        self._lanes = (
            skewed_keys.limit(MAX_SALTED_KEYS)
            .select(key, num_buckets.alias("lanes"))
            .toArrow()
        )

    @property
    def keys(self) -> pa.Table:
        """The skewed keys as a single-column table."""
        return self._lanes.select([self._key])

    def join(
        self, rows: DataFrame, other: DataFrame, salt_col: str, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner, left or semi join that spreads each skewed key across tasks.

        Rows with a skewed key are bucketed by a hash of `salt_col`, and the matching rows of
        `other` are replicated to each bucket.
        """
        if not self._lanes:
            return rows.join(other, self._key, how)
        skewed_keys = broadcast(rows.sparkSession.createDataFrame(self._lanes))
        num_buckets = coalesce("lanes", lit(1))

        def add_salt(df: DataFrame, bucket: Column) -> DataFrame:
            return (
                df.join(skewed_keys, self._key, "left")
                .withColumn("lane", bucket)
                .drop("lanes")
            )

        salted = add_salt(rows, pmod(xxhash64(salt_col), num_buckets))
        replicated = add_salt(other, explode(sequence(lit(0), num_buckets - 1)))
        return salted.join(replicated, [self._key, "lane"], how).drop("lane")

    def with_aggregate(
        self, rows: DataFrame, aggregated: DataFrame, salt_col: str
    ) -> DataFrame:
        """Run a salted inner `join` with a DataFrame that was just aggregated by the join key.

        Rebalancing that DataFrame lets AQE split skewed keys that are not salted.
        """
        return self.join(rows, aggregated.hint("rebalance"), salt_col)


def add_file_order_index(rows: DataFrame, name: str) -> DataFrame:
    """Add a zero-based index column `name`, ordered by file name and position within the file.

    This recovers the order of a sorted table, which a scan does not preserve. Only one row per file
    is broadcast, and the query plan already holds that file list. Rows not read directly from files
    get monotonically increasing ids in their current order.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return rows.withColumn(name, monotonically_increasing_id())
    file_col = make_unique_column_name(rows, "file")
    offset_col = make_unique_column_name(rows, "first")
    with_metadata = rows.withColumns(
        {file_col: metadata["file_path"], name: metadata["row_index"]}
    )
    file_row_counts = with_metadata.groupBy(file_col).agg(
        (F.max(column(name)) + 1).alias("rows")
    )
    # Spark pads the task number in a file name to only five digits, so sort it numerically.
    task_number = regexp_extract(file_col, _TASK_NUMBER_PATTERN, 1).try_cast("long")
    file_window = Window.orderBy(
        regexp_replace(file_col, _TASK_NUMBER_PATTERN, ""), task_number, file_col
    )
    row_offset = F.sum("rows").over(file_window) - col("rows")
    with_offsets = with_metadata.join(
        broadcast(file_row_counts.select(file_col, row_offset.alias(offset_col))),
        file_col,
    )
    return with_offsets.withColumn(name, column(name) + col(offset_col)).drop(
        file_col, offset_col
    )
