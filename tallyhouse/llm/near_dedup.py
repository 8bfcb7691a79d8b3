"""Near-duplicate detection using MinHash LSH, with candidates verified on full shingle sets.

Exact duplicates are first collapsed into one vertex. Within each LSH bucket, one hub is compared
with every other member (a star graph), so the number of comparisons is linear in the bucket size.
The hub is the member with the most bucket collisions across all bands, which in a cluster of edited
copies is close to the original.

A star misses edges between two members that are both dissimilar to the hub. When a bucket still
spans several connected components, its documents go through filters with no false negatives, and
the few remaining pairs are verified too. Any two similar documents that share a bucket therefore
end up in the same component.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import to_list_array
from tallyhouse.llm.bloom import BloomFilter
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.frames import (
    HotKeys,
    blocks,
    column,
    map_texts,
    sha256,
    text_or_empty,
)
from tallyhouse.llm.shingles import (
    ShingleSets,
    compute_lsh_buckets,
    compute_parity_sketches,
)
from tallyhouse.llm.survivors import filter_retained_docs
from tallyhouse.sources.files import staged

_PARITY_WORDS = 16


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Match documents whose `width`-word shingle sets have at least `percent` Jaccard similarity.

    A pair with similarity s shares no bucket with probability (1 - s ** band_bins) ** bands. By
    default that is 0.00006 at 80 percent, and 0.0000003 at 85.

    Texts that are null or have no words never match, even as exact duplicates. Documents are
    identified by their integer `key`: duplicate rows get the same result, and different texts with
    the same key share their matches. A row with a null key only matches exact duplicates, and its
    component is null if none of them has a key. Empty input produces empty output.
    """

    width: int = 5
    percent: int = 80
    bands: int = 32
    band_bins: int = 6
    key: str = "doc_id"
    text: str = "text"

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the key, `n_shingles`, `component_id` and `kept` for each row of `docs`.

        The component id is the smallest key in the connected component, and that document is kept.
        Other columns are ignored.
        """
        return self._placed(docs).select(
            col("id").alias(self.key),
            col("size").alias("n_shingles"),
            col("component").alias("component_id"),
            col("id").eqNullSafe(col("component")).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Filter `docs` to the rows that `groups` marks as kept, deduplicated by key and text."""
        flagged = self._placed(docs).withColumn("kept", expr("id <=> component"))
        return filter_retained_docs(docs, flagged, self.key, self.text)

    def _placed(self, docs: DataFrame) -> DataFrame:
        """Return the `id`, `content` digest, shingle set `size` and `component` of each row."""
        key = column(self.key).cast("long")
        texts = docs.select(key.alias("id"), text_or_empty(self.text).alias("text"))
        sketches = staged(self._sketched(texts))
        non_empty = sketches.filter("size > 0")
        vertices = non_empty.groupBy("content", "size", "buckets")
        vertices = staged(
            vertices.agg(F.min("id").alias("vertex"), count("*").alias("count"))
        )

        labels = self._labels(
            vertices.dropna(), texts.withColumnRenamed("id", "vertex")
        )
        components = _join_component_labels(vertices.dropna(), labels).select(
            "content", "component"
        )
        labelled = HotKeys(vertices, "content").join(
            non_empty, components, "row", "left"
        )
        singletons = sketches.filter("size = 0").withColumn("component", col("id"))
        return labelled.unionByName(singletons).select(
            "id", "content", "size", "component"
        )

    def _sketched(self, texts: DataFrame) -> DataFrame:
        width = self.width
        bands = self.bands
        bins = self.bands * self.band_bins

        def compute_sketches(block: pa.StringArray) -> list:
            sets = ShingleSets(block, width)
            buckets = compute_lsh_buckets(sets.signatures(bins), bands)
            return [
                sets.sizes,
                to_list_array(buckets.ravel(), np.arange(len(block) + 1) * bands),
            ]

        hashed = texts.withColumn("content", sha256(col("text")))
        result_schema = "size long, buckets array<long>"
        sketches = map_texts(
            hashed, "text", compute_sketches, result_schema, keep=["id", "content"]
        )
        return sketches.withColumn("row", monotonically_increasing_id())

    def _labels(self, vertices: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the `component` of each `vertex` that is connected to one with a smaller id."""
        members = vertices.select("vertex", "size", explode("buckets").alias("bucket"))
        shared_buckets = staged(members.groupBy("bucket").count().filter("count > 1"))
        skewed_keys = HotKeys(shared_buckets, "bucket")
        collisions = F.sum("count").over(Window.partitionBy("vertex"))
        members = staged(
            skewed_keys.join(members, shared_buckets, "vertex").withColumn(
                "mates", collisions
            )
        )

        # Prefilter to avoid shuffling the texts of documents that share no bucket.
        bloom_filter = BloomFilter.build(members.select("vertex").distinct())
        texts = staged(
            texts.dropna().filter(bloom_filter.may_hold(col("vertex"))).distinct()
        )

        edges = staged(self._confirmed(self._stars(members, skewed_keys), texts))
        labels = connected_components(edges)
        unresolved = staged(_find_unresolved_members(members, labels, skewed_keys))
        if unresolved.isEmpty():
            return labels
        new_edges = staged(
            self._confirmed(self._leftovers(unresolved.join(texts, "vertex")), texts)
        )
        return (
            labels
            if new_edges.isEmpty()
            else connected_components(labels.union(new_edges))
        )

    def _stars(self, members: DataFrame, skewed_keys: HotKeys) -> DataFrame:
        """Return the distinct (bucket hub, member) candidate pairs that pass the size filter."""
        top_member = F.max(struct("mates", "vertex", "size"))
        hubs = members.groupBy("bucket").agg(top_member.alias("hub"))
        pairs = skewed_keys.with_aggregate(members, hubs, "vertex")
        size, hub_size = col("size"), col("hub.size")
        can_match = self._enough(least(size, hub_size), size, hub_size)
        pairs = pairs.filter(can_match & (col("vertex") != col("hub.vertex")))
        return pairs.select(col("hub.vertex").alias("hub"), "vertex").distinct()

    def _leftovers(self, unresolved: DataFrame) -> DataFrame:
        """Return the cross-component candidate pairs that pass every overlap bound.

        Uses prefix filtering. Each set's shingles are ranked by descending frequency, excluding
        those found in no other component. If the rarest shingle shared by two sets has ranks i and
        j, their overlap is at most min(i, j). Only a set's last few shingles can therefore generate
        candidates, and a set with a lot of unique text generates none.
        """
        sets = staged(self._described(unresolved))
        entries = sets.select(
            "vertex", "component", "size", explode("shingles").alias("shingle")
        )
        shingle_stats = entries.groupBy("shingle").agg(
            count("*").alias("count"),
            F.min("size").alias("smallest"),
            (F.min("component") != F.max("component")).alias("crosses"),
        )
        shingle_stats = staged(shingle_stats.filter("crosses"))
        skewed_keys = HotKeys(shingle_stats, "shingle")

        frequency_window = Window.partitionBy("vertex").orderBy(
            desc("count"), "shingle"
        )
        entries = skewed_keys.join(
            entries.select("vertex", "shingle"), shingle_stats, "vertex"
        )
        entries = entries.withColumn("reach", row_number().over(frequency_window))
        entries = entries.join(sets.drop("shingles"), "vertex")
        rank, size = col("reach"), col("size")
        entries = entries.filter(self._enough(rank, size, greatest("smallest", rank)))
        return self._meetings(
            staged(entries.drop(*shingle_stats.columns[1:])), skewed_keys
        )

    def _described(self, texts: DataFrame) -> DataFrame:
        width = self.width

        def compute_features(block: pa.StringArray) -> list:
            sets = ShingleSets(block, width)
            hashes = sets.hashes()
            parity = compute_parity_sketches(
                hashes, sets.offsets, _PARITY_WORDS
            ).ravel()
            parity = to_list_array(parity, np.arange(len(block) + 1) * _PARITY_WORDS)
            return [
                sets.sizes,
                to_list_array(hashes.view(np.int64), sets.offsets),
                parity,
            ]

        result_schema = "size long, shingles array<long>, parity array<long>"
        return map_texts(
            texts, "text", compute_features, result_schema, keep=["vertex", "component"]
        )

    def _meetings(self, entries: DataFrame, skewed_keys: HotKeys) -> DataFrame:
        """Return the pairs that share a `shingle` and pass the `reach`, `size` and `parity` bounds.

        Members of a shingle's largest component are never hubs, so they are never paired with each
        other. Hubs are first joined to the shingle's distinct (`size`, `reach`) combinations, which
        prunes members that fail those bounds before any pairs are generated.
        """
        component_counts = (
            entries.groupBy("shingle", "component").count().groupBy("shingle")
        )
        largest = component_counts.agg(
            F.max(struct("count", "component")).alias("largest")
        )
        hubs = skewed_keys.with_aggregate(entries, largest, "vertex")
        hubs = hubs.filter("component != largest.component")
        hubs = hubs.select("shingle", struct(entries.columns).alias("hub"))

        size, hub_size = col("size"), col("hub.size")
        members = entries.withColumn("shape", xxhash64("shingle", "size", "reach"))
        member_groups = members.groupBy("shape", "shingle", "size", "reach").count()
        can_match = self._enough(least("reach", "hub.reach"), size, hub_size)
        hubs = (
            skewed_keys.join(hubs, member_groups, "hub")
            .filter(can_match)
            .select("shape", "hub")
        )

        bit_diffs = (
            expr(f"bit_count(parity[{i}] ^ hub.parity[{i}])")
            for i in range(_PARITY_WORDS)
        )
        passes_parity = self._enough(
            (size + hub_size - sum(bit_diffs)) / 2, size, hub_size
        )
        pairs = HotKeys(member_groups, "shape").join(members, hubs, "vertex")
        pairs = pairs.filter(passes_parity & (col("component") != col("hub.component")))
        return pairs.select(col("hub.vertex").alias("hub"), "vertex").distinct()

    def _confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the (`hub`, `vertex`) pairs whose exact Jaccard similarity meets the threshold."""
        width, percent = self.width, self.percent

        def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, "text", "hub_text"):
                encoded = pa.concat_arrays(
                    [block["text"], block["hub_text"]]
                ).dictionary_encode()
                vertex_idx, hub_idx = encoded.indices.to_numpy().reshape(2, -1)
                sets = ShingleSets(encoded.dictionary, width)
                overlaps = sets.overlaps(vertex_idx, hub_idx)
                unions = sets.sizes[vertex_idx] + sets.sizes[hub_idx] - overlaps
                yield block.select(["hub", "vertex"]).filter(
                    100 * overlaps >= percent * unions
                )

        pairs = staged(pairs)
        skewed_keys = HotKeys(pairs.groupBy("hub").count(), "hub")
        text_pairs = skewed_keys.join(
            pairs.join(texts, "vertex"), texts.toDF("hub", "hub_text"), "vertex"
        )
        return text_pairs.mapInArrow(verify_pairs, "hub long, vertex long")

    def _enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes sharing `overlap` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def _join_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    component = coalesce("component", "vertex")
    return rows.join(labels, "vertex", "left").withColumn("component", component)


def _find_unresolved_members(
    members: DataFrame, labels: DataFrame, skewed_keys: HotKeys
) -> DataFrame:
    """Return each `vertex` and its `component` from buckets where hub pairs may miss an edge."""
    labelled = _join_component_labels(members.filter("count > 2"), labels)
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("mixed")
    )
    labelled = skewed_keys.with_aggregate(
        labelled, bucket_flags.filter("mixed"), "vertex"
    )
    return labelled.select("vertex", "component").distinct()
