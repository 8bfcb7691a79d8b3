"""Exact deduplication by merging sorted runs of digests up a binomial tree.

Each partition sorts the 64-bit digests of its texts into a run. Every round merges `fan_in`
adjacent runs, aggregating identical texts into one entry with their count and the id to retain.
The digest only identifies candidates: entries are combined only if their `proof` values, the
SHA-256 hashes of the texts, also match.

A plain tree merge would end with all entries in one task. To avoid this, every round also splits
the digest range into `fan_in` times as many slices and merges each independently. A task then holds
about one partition's entries at every level, and a text with billions of duplicates takes only one
entry per run.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from tallyhouse.llm.arrays import to_list_array
from tallyhouse.llm.frames import HotKeys, column, sha256, text_or_empty
from tallyhouse.llm.survivors import filter_retained_docs
from tallyhouse.sources.files import staged

# Runs are shuffled in chunks of at most this many entries, one chunk per row.
_ENTRIES_PER_CHUNK = 50_000
_CHUNK_SCHEMA = """
    run long, slice long, entries array<struct<digest long, proof binary, rank long, count long>>
"""


def group_exact_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    keep_largest: bool = False,
    compare_texts: bool = False,
    fan_in: int = 4,
    digest: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Group documents with identical text and choose the one to retain from each group.

    Returns one row per input row, with its integer `key`, `keep_id`, `group_size`, `kept` and
    `text_sha256`. The smallest id is retained, or the largest with `keep_largest`. Texts are read
    once and never shuffled, unless `compare_texts` is set to compare them along with their hashes.

    Null text is treated as empty. Duplicate rows are each counted and get the same result. Null ids
    rank last, so `keep_id` is null only if every id in the group is null. Other columns are
    ignored, and empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    apply_order = bitwise_not if keep_largest else col
    content = text_or_empty(text)
    dedup_key = (
        concat(sha256(content), content.cast("binary"))
        if compare_texts
        else sha256(content)
    )
    fingerprints = staged(
        docs.select(
            monotonically_increasing_id().alias("row"),
            column(key).cast("long").alias("id"),
            digest(content).cast("long").bitwiseAND(2**63 - 1).alias("digest"),
            dedup_key.alias("proof"),
        )
    )
    entries = _tree_merge_fingerprints(
        fingerprints.select("digest", "proof", apply_order("id").alias("rank")), fan_in
    )
    duplicate_groups = staged(entries.filter("count > 1").drop("digest"))

    keep_id = coalesce(apply_order("rank"), "id")
    joined = HotKeys(duplicate_groups, "proof").join(
        fingerprints, duplicate_groups, "row", "left"
    )
    return joined.select(
        col("id").alias(key),
        keep_id.alias("keep_id"),
        coalesce("count", lit(1)).alias("group_size"),
        col("id").eqNullSafe(keep_id).alias("kept"),
        lower(F.hex(substring("proof", 1, 32))).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options: object
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per distinct text, even if entire rows are duplicated.

    `options` are passed to `group_exact_duplicates`, which selects the row to retain. All columns
    are unchanged.
    """
    projected = docs.select(column(key).alias("id"), column(text).alias("text"))
    assignments = group_exact_duplicates(projected, key="id", **options)
    return filter_retained_docs(
        docs, assignments.withColumn("content", unhex("text_sha256")), key, text
    )


def _tree_merge_fingerprints(fingerprints: DataFrame, fan_in: int) -> DataFrame:
    """Aggregate to one entry per distinct `proof`, with its `digest`, minimum `rank` and `count`."""
    num_runs = max(fingerprints.rdd.getNumPartitions(), 1)
    sorted_runs = fingerprints.sortWithinPartitions("digest").withColumns(
        {"count": lit(1).cast("long"), "run": spark_partition_id() % num_runs}
    )
    chunks = sorted_runs.mapInArrow(
        _MergeLevel(fan_in, 1).from_partition, _CHUNK_SCHEMA
    )
    num_levels = next(level for level in count(1) if fan_in**level >= num_runs)
    for level in range(1, num_levels + 1):
        chunks = _MergeLevel(fan_in, level + 1).from_exchange(chunks)
    return chunks.select(inline("entries"))


@dataclass(frozen=True)
class _MergeLevel:
    """Produces the input chunks for level `number` of the merge tree."""

    fan_in: int
    number: int

    @property
    def slices(self) -> int:
        return self.fan_in**self.number

    def from_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield self._send(
                _merge_sorted_runs(batch.drop_columns("run")), batch["run"][0].as_py()
            )

    def from_exchange(self, chunks: DataFrame) -> DataFrame:
        def merge(group: pa.Table) -> pa.Table:
            entries = pa.RecordBatch.from_struct_array(
                group["entries"].combine_chunks().flatten()
            )
            return pa.table(
                self._send(_merge_sorted_runs(entries), group["run"][0].as_py())
            )

        return chunks.groupBy("run", "slice").applyInArrow(merge, _CHUNK_SCHEMA)

    def _send(self, entries: pa.RecordBatch, run_id: int) -> pa.RecordBatch:
        slice_ids = entries["digest"].to_numpy() // (2**63 // self.slices + 1)
        slice_boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
        starts = np.union1d(
            slice_boundaries, np.arange(0, len(entries), _ENTRIES_PER_CHUNK)
        )
        chunks = to_list_array(
            entries.to_struct_array(), np.append(starts, len(entries))
        )
        parent_ids = np.full(len(starts), run_id // self.fan_in)
        return pa.record_batch(
            {"run": parent_ids, "slice": slice_ids[starts], "entries": chunks}
        )


def _merge_sorted_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Merge concatenated sorted runs into a single run with one entry per `proof`."""
    # The stable sort acts as a k-way merge here: it detects the sorted runs and only merges them.
    entries = runs.take(np.argsort(runs["digest"].to_numpy(), kind="stable"))
    starts = _find_run_starts(entries["proof"])
    if len(starts) > len(_find_run_starts(entries["digest"])):
        # Hash collision: different texts share a digest, so their entries may be interleaved.
        entries = entries.sort_by([("digest", "ascending"), ("proof", "ascending")])
        starts = _find_run_starts(entries["proof"])

    min_ranks = np.minimum.reduceat(
        entries["rank"].fill_null(2**63 - 1).to_numpy(), starts
    )
    null_mask = np.logical_and.reduceat(np.asarray(entries["rank"].is_null()), starts)
    return pa.record_batch(
        {
            "digest": entries["digest"].take(starts),
            "proof": entries["proof"].take(starts),
            "rank": pa.array(min_ranks, mask=null_mask),
            "count": np.add.reduceat(entries["count"].to_numpy(), starts),
        }
    )


def _find_run_starts(values: pa.Array) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, pc.not_equal(values[1:], values[:-1])))
