"""Aggregations and joins over large numbers of tiny rows, each a binary `key` and some integers.

Per-row shuffle overhead far exceeds the payload of such rows. Each task therefore hash-partitions
its buffered rows into buckets by key, and Spark shuffles packed batches: one compressed row per
bucket. Full keys are shuffled, so the hash only determines the bucket and collisions are harmless.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.llm.arrays import (
    ByteStringIndex,
    to_binary_array,
    get_byte_buffers,
    hash_whole,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    sum_segments,
)
from tallyhouse.llm.frames import BLOCK_BYTES, blocks
from tallyhouse.session import configured
from tallyhouse.sources.files import staged

# A task flushes its buffer to the shuffle once it holds this many rows.
TARGET_BATCH_ROWS = 1_000_000
_PACKED_BATCH_SCHEMA = (
    "bucket long, rows long, key_bytes long, keys binary, numbers binary"
)
# Record kinds in a join bucket, in read order: build side, probe side, per-text initial sums.
_TABLE, _ASKED, _TEXT = range(3)
# A retried task may assign different row ids, so all downstream tasks must then be retried too.
_CONSISTENT_RETRY_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def pre_aggregate_counts(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Compute partial sums of `count` by `key` within a task, using bounded memory."""
    return map(_totals, _rebatch_tables(tables))


def find_frequent_keys(
    texts: DataFrame,
    count: Callable[[pa.StringArray], pa.Table],
    least: int,
    buckets: int,
) -> DataFrame:
    """Return each `key` whose total `count` over the `text` column is at least `least`.

    A task holds one bucket in memory at a time, so `buckets` must scale with the input size.
    """

    def pack_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in pre_aggregate_counts(
            count(block["text"]) for block in blocks(batches, "text")
        ):
            yield pa.record_batch(_pack_by_bucket(table, buckets))

    def merge_counts(packed_batches: pa.Table) -> pa.Table:
        keys, (counts,) = _unpack_batches(packed_batches, 1)
        return _totals(pa.table({"key": keys, "count": counts}), least)

    by_bucket = texts.mapInArrow(pack_counts, _PACKED_BATCH_SCHEMA).groupBy("bucket")
    return by_bucket.applyInArrow(merge_counts, "key binary, count long")


def join_and_sum(
    texts: DataFrame,
    extract_keys: Callable[[pa.StringArray], tuple[Sequence[np.ndarray], pa.Table]],
    sum_cols: Sequence[str],
    table: DataFrame,
    buckets: int,
) -> DataFrame:
    """Join each text's keys to `table` and return its `id` and `sum_cols` as a staged DataFrame.

    `extract_keys` takes a block of the `text` column. It returns the initial value of each sum and
    a table of `key`, `text` (the index in the block) and `times` (the key's count in that text).
    `table` has unique keys, and its value columns are added to the sums with the same names. A task
    holds one bucket of `table` in memory at a time and streams the probe side. Ids may be null or
    duplicated.
    """
    value_cols = [name for name in table.columns if name != "key"]
    long_fields = (StructField(name, LongType()) for name in ("row", *sum_cols))
    partial_schema = StructType(
        [StructField("id", texts.schema["id"].dataType), *long_fields]
    )
    union_schema = StructType(
        [*StructType.fromDDL(f"kind long, {_PACKED_BATCH_SCHEMA}"), *partial_schema]
    )
    arrow_partial_schema = to_arrow_schema(partial_schema)
    arrow_union_schema = to_arrow_schema(union_schema)

    def pack_build_side(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_tables(map(pa.table, batches)):
            yield pa.record_batch(_pack_by_bucket(chunk, buckets))

    def pack_probe_side(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []

        def flush() -> pa.RecordBatch:
            packed = _pack_by_bucket(pa.concat_tables(buffer), buckets)
            buffer.clear()
            return _to_record_batch(
                {**packed, "kind": np.full(len(packed["bucket"]), _ASKED)},
                arrow_union_schema,
            )

        for block in blocks(batches, "text"):
            initial_sums, probes = extract_keys(block["text"].cast(pa.string()))
            row_ids = block["row"].to_numpy()
            metadata = {
                "bucket": row_ids % buckets,
                "kind": np.full(len(row_ids), _TEXT),
                "id": block["id"],
            }
            yield _to_record_batch(
                {**metadata, "row": row_ids, **dict(zip(sum_cols, initial_sums))},
                arrow_union_schema,
            )
            probe_row_ids = row_ids[probes["text"].to_numpy()]
            buffer.append(
                pa.table(
                    {
                        "key": probes["key"],
                        "row": probe_row_ids,
                        "times": probes["times"],
                    }
                )
            )
            if sum(map(len, buffer)) >= TARGET_BATCH_ROWS:
                yield flush()
        if buffer:
            yield flush()

    def join_bucket(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_index = None
        for kind, group in groupby(chunks, lambda chunk: chunk["kind"][0].as_py()):
            if kind == _TABLE:
                keys, columns = _unpack_batches(
                    pa.Table.from_batches(group), len(value_cols)
                )
                key_index = ByteStringIndex(keys)
            elif kind == _TEXT:
                yield from (chunk.select(partial_schema.names) for chunk in group)
            elif key_index:
                for keys, (row_ids, counts) in (
                    _unpack_batches(chunk, 2) for chunk in group
                ):
                    build_idx = key_index.find(keys)
                    hits = np.flatnonzero(build_idx >= 0)
                    row_ids, counts, build_idx = (
                        arr.take(hits) for arr in (row_ids, counts, build_idx)
                    )
                    offsets = find_run_offsets(row_ids)
                    sums = (
                        sum_segments(column.take(build_idx) * counts, offsets)
                        for column in columns
                    )
                    partial_sums = {
                        "row": row_ids[offsets[:-1]],
                        **dict(zip(value_cols, sums)),
                    }
                    yield _to_record_batch(partial_sums, arrow_partial_schema)

    def join_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(
            _pieces(batches), lambda chunk: chunk["bucket"][0].as_py()
        ):
            yield from (
                batch.cast(arrow_partial_schema) for batch in join_bucket(chunks)
            )

    indexed_texts = texts.select(
        "id", "text", monotonically_increasing_id().alias("row")
    )
    build_side = table.select("key", *value_cols).mapInArrow(
        pack_build_side, _PACKED_BATCH_SCHEMA
    )
    combined = indexed_texts.mapInArrow(pack_probe_side, union_schema).unionByName(
        build_side.withColumn("kind", lit(_TABLE)), allowMissingColumns=True
    )
    partitioned = combined.repartitionById(buckets, col("bucket").cast("int"))
    ordered = partitioned.sortWithinPartitions("bucket", "kind")
    by_text = ordered.mapInArrow(join_partition, partial_schema).groupBy("row")
    totals = (F.sum(name).alias(name) for name in sum_cols)
    with configured(texts.sparkSession, _CONSISTENT_RETRY_CONF):
        return staged(
            by_text.agg(first("id", ignorenulls=True).alias("id"), *totals).drop("row")
        )


def _rebatch_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate `tables` into batches of about `TARGET_BATCH_ROWS` rows."""
    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) >= TARGET_BATCH_ROWS:
            yield pa.concat_tables(buffer)
            buffer.clear()
    if buffer:
        yield pa.concat_tables(buffer)


def _totals(table: pa.Table, least: int = 0) -> pa.Table:
    """Sum `count` by `key`, dropping keys whose total is below `least`."""
    keys = table["key"].combine_chunks()
    # Sorting hashes with the row index in their low bits is faster than a hash table of this size.
    mask = np.uint64((1 << len(keys).bit_length()) - 1)
    sort_keys = np.sort(
        hash_whole(keys) & ~mask | np.arange(len(keys), dtype=np.uint64)
    )
    order = (sort_keys & mask).view(np.int64)
    bounds = find_run_offsets(sort_keys | mask)
    counts = table["count"].to_numpy()[order]
    totals = sum_segments(counts, bounds)
    frequent = np.flatnonzero(totals >= least)
    starts = bounds[frequent]
    sizes = np.diff(bounds)[frequent]
    totals = totals[frequent]
    first_keys = keys.take(order[starts])
    rest_idx = concat_ranges(starts + 1, sizes - 1)
    run_ids = np.repeat(np.arange(len(starts)), sizes - 1)

    # Resolve hash collisions: keys that differ from their run's first key are summed separately.
    collisions = pc.indices_nonzero(
        pc.not_equal(keys.take(order[rest_idx]), first_keys.take(run_ids))
    ).to_numpy()
    np.subtract.at(totals, run_ids[collisions], counts[rest_idx[collisions]])
    collision_totals = table.take(order[rest_idx[collisions]]).group_by(
        "key", use_threads=False
    )
    collision_totals = collision_totals.aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "count"}
    )
    combined = pa.concat_tables(
        [pa.table({"key": first_keys, "count": totals}), collision_totals]
    )
    return combined.filter(pc.greater_equal(combined["count"], least))


def _pack_by_bucket(table: pa.Table, buckets: int) -> dict[str, ArrayLike]:
    """Return columns with one packed batch per non-empty bucket, preserving row order in each."""
    keys, codec = table["key"].combine_chunks(), pa.Codec("zstd")
    bucket_ids = ((hash_whole(keys) >> 32) * buckets >> 32).astype(
        np.min_scalar_type(buckets)
    )
    columns = [column.to_numpy() for column in table.columns[1:]]
    if np.any(bucket_ids[1:] < bucket_ids[:-1]):
        order = np.argsort(bucket_ids, kind="stable")
        keys, bucket_ids, *columns = (
            arr.take(order) for arr in (keys, bucket_ids, *columns)
        )
    bounds, (data, offsets) = find_run_offsets(bucket_ids), get_byte_buffers(keys)
    int_columns = [np.diff(offsets), *columns]

    def to_byte_planes(start: int, end: int) -> np.ndarray:
        # Group bytes of the same significance: most are equal, so they compress well.
        return np.stack(
            [arr[start:end].view(np.uint8).reshape(-1, 8).T for arr in int_columns]
        )

    def compress_chunks(chunks: Iterable[np.ndarray]) -> pa.BinaryArray:
        compressed = [codec.compress(chunk.ravel(), asbytes=True) for chunk in chunks]
        return pa.array(compressed, pa.binary())

    return {
        "bucket": bucket_ids[bounds[:-1]].astype(np.int64),
        "rows": np.diff(bounds),
        "key_bytes": np.diff(offsets[bounds]),
        "keys": compress_chunks(
            data[start:end] for start, end in pairwise(offsets[bounds])
        ),
        "numbers": compress_chunks(
            to_byte_planes(start, end) for start, end in pairwise(bounds)
        ),
    }


def _unpack_batches(
    packed_batches: pa.Table | pa.RecordBatch, width: int
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Decompress packed batches into their keys and `width` integer columns."""
    codec = pa.Codec("zstd")
    bounds = lengths_to_offsets(packed_batches["rows"].to_numpy())
    int_bytes = np.empty((width + 1, bounds[-1], 8), np.uint8)
    for (start, end), blob in zip(pairwise(bounds), packed_batches["numbers"]):
        byte_planes = codec.decompress(
            blob.as_buffer(), 8 * (width + 1) * (end - start)
        )
        byte_planes = np.frombuffer(byte_planes, np.uint8).reshape(width + 1, 8, -1)
        int_bytes[:, start:end] = byte_planes.swapaxes(1, 2)
    key_blobs = zip(packed_batches["keys"], packed_batches["key_bytes"].to_pylist())
    data = b"".join(
        codec.decompress(blob.as_buffer(), size) for blob, size in key_blobs
    )
    columns = int_bytes.view(np.int64)[:, :, 0]
    return (
        to_binary_array(np.frombuffer(data, np.uint8), lengths_to_offsets(columns[0])),
        columns[1:],
    )


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with a single bucket and kind, and about `BLOCK_BYTES` of keys."""
    for batch in batches:
        sizes = pc.add(batch["key_bytes"], batch["rows"]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
        bounds = find_run_offsets(
            batch["bucket"].to_numpy(), batch["kind"].to_numpy(), chunk_ids
        )
        yield from (batch.slice(start, end - start) for start, end in pairwise(bounds))


def _to_record_batch(
    columns: Mapping[str, ArrayLike], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch from `columns`, filling missing `schema` fields with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
