"""Shared streaming utilities: a checkpointed writer and tables partitioned by batch ID."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.joins import bloom_filter_rows
from tallyhouse.session import cached, run_together
from tallyhouse.sources.tables import Table, TableSpec, get_partition_scope
from tallyhouse.sources.warehouse import Warehouse

BatchAction = Callable[[DataFrame, int], None]

# Compaction fan-in: the number of consecutive batch partitions merged into one at each tier.
FOLD_EVERY = 8
# Maximum size of the Bloom filter over a batch's keys, in 64-bit words.
FILTER_WORDS = 2_000_000


def for_each_batch(
    stream: DataFrame, warehouse: Warehouse, name: str, *actions: BatchAction
) -> DataStreamWriter:
    """Return a writer that runs independent `actions` concurrently on each batch and its ID.

    The checkpoint is stored in the warehouse because the tables' batch IDs are tied to it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_together(
            batch_df.sparkSession,
            [partial(action, batch_df, batch_id) for action in actions],
        )

    checkpoint = warehouse.path(f"_checkpoints/{name}")
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def batch_table_spec(
    name: str, columns: str, *partition_by: str, rebalance: bool = False
) -> TableSpec:
    """Define a table where each batch writes its own partitions and overwrites them on replay."""
    partition_columns = (*partition_by, "batch_id")
    return TableSpec(
        name, f"{columns}, batch_id int", partition_columns, rebalance=rebalance
    )


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Write a batch to a `batch_table_spec` table and compact the partitions of earlier batches.

    Compaction is tiered, so both the partition count and the number of times a row is rewritten
    grow logarithmically with the number of batches. Earlier batches are never replayed.
    """
    table.replace(rows, batch_id=batch_id)
    span = 1
    while batch_id and batch_id % (span * FOLD_EVERY) == 0:
        span *= FOLD_EVERY
    if span > 1:
        first_id = batch_id - span
        ids_to_compact = [
            n for n in map(int, table.values("batch_id")) if first_id < n < batch_id
        ]
        if ids_to_compact:
            target_partition = {"batch_id": lit(first_id)}
            table.rewrite(
                lambda df: df.withColumns(target_partition),
                batch_id=[first_id, *ids_to_compact],
            )


def append_deduplicated(
    table: Table, rows: DataFrame, batch_id: int, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """Append and return the distinct `rows` that are not already in `table`.

    The table must be defined by `batch_table_spec` and partitioned by `date`. Only the batch's
    dates are read, and only existing rows that pass a Bloom filter of the batch are shuffled.
    Duplicates are detected however late they arrive, and a replay returns the same rows.
    """
    keys = [name for name in table.spec.schema.names if name != "batch_id"]
    with cached(rows.select(*keys).distinct()) as incoming:
        existing = table.read(**get_partition_scope(incoming, ["date"]))
        first_seen = (
            bloom_filter_rows(existing, incoming, keys, filter_words)
            .unionByName(incoming.withColumn("batch_id", lit(batch_id)))
            .groupBy(*keys)
            .agg(F.min("batch_id").alias("batch_id"))
        )
        append_batch(table, first_seen.filter(col("batch_id") == batch_id), batch_id)
    return table.read(batch_id=batch_id)
