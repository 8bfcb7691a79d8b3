"""Bounded, deterministic stratified sampling of labelled texts for classifier training."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.frames import column, text_or_empty
from tallyhouse.sources.files import staged

MAX_LABELS = 1000
_RANDOM_RANGE = 2**53


def sample_by_label(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    *,
    rows_per_label: int,
    bytes_per_label: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return a stratified sample of untruncated texts as `id`, `label`, `weight` and `text`.

    Sampling for a label stops at `rows_per_label` texts, or after the text that reaches
    `bytes_per_label`. `weight` is the number of labelled rows that a sampled text represents. The
    sampling order depends only on the ids. Rows with a null id or label are dropped, and ids are
    deduplicated per label, keeping the lexicographically smallest text.

    Raises ValueError for more than `MAX_LABELS` labels, which bounds the broadcast of sampled ids.
    """
    valid_labels = labels.select(
        column(key).alias("id"), column(label).alias("label")
    ).dropna()
    label_counts = valid_labels.groupBy("label").count().limit(MAX_LABELS + 1).toArrow()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label} has more than {MAX_LABELS} values")

    # Pre-filter each label to about twice the required number of ids before aggregating.
    draw = (pmod(xxhash64("id"), lit(_RANDOM_RANGE)) / _RANDOM_RANGE).alias("draw")
    with_counts = valid_labels.join(
        broadcast(docs.sparkSession.createDataFrame(label_counts)), "label"
    )
    candidates = with_counts.where(draw * col("count") < 2 * rows_per_label).groupBy(
        "label", "count"
    )
    first_ids = F.slice(sort_array(collect_set(struct(draw, "id"))), 1, rows_per_label)
    sampled_ids = candidates.agg(first_ids.alias("ids")).select(
        "label", "count", inline("ids")
    )

    texts = docs.select(column(key).alias("id"), text_or_empty(text).alias("text"))
    texts = texts.join(broadcast(sampled_ids), "id").groupBy(*sampled_ids.columns)
    texts = staged(texts.agg(F.min("text").alias("text")))

    sizes = texts.select(
        "label", "count", "draw", octet_length("text").alias("bytes")
    ).toArrow()
    cutoffs = docs.sparkSession.createDataFrame(
        _compute_sample_cutoffs(sizes, bytes_per_label)
    )
    sample = texts.join(broadcast(cutoffs), "label").where("draw <= last")
    return sample.select("id", "label", "weight", "text")


def _compute_sample_cutoffs(text_sizes: pa.Table, bytes_per_label: int) -> pa.Table:
    """Compute each label's byte-budget cutoff on `draw` (`last`) and its sample `weight`."""
    rows = text_sizes.to_pandas().astype({"bytes": "int64"}).sort_values("draw")
    rows = rows[
        rows.groupby("label")["bytes"].cumsum() - rows["bytes"] < bytes_per_label
    ]
    stats = rows.groupby(["label", "count"])["draw"].agg(["max", "size"]).reset_index()
    labels = pa.array(stats["label"], text_sizes["label"].type)
    return pa.table(
        {
            "label": labels,
            "last": stats["max"],
            "weight": stats["count"] / stats["size"],
        }
    )
