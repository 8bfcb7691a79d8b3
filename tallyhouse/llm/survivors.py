"""Apply deduplication decisions to documents while minimizing the amount of text shuffled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, struct

from tallyhouse.llm.bloom import MAX_BYTES, BloomFilter
from tallyhouse.llm.frames import column, sha256, text_or_empty, make_unique_column_name
from tallyhouse.sources.files import staged

# At four bits per key, the largest Bloom filter still rejects two thirds of non-member keys.
FILTER_KEYS = 2 * MAX_BYTES


def filter_retained_docs(
    docs: DataFrame, decisions: DataFrame, key: str, text: str
) -> DataFrame:
    """Return the retained rows of `docs` unchanged, deduplicated by id and text.

    `decisions` has one row per row of `docs`: its `id`, its text's SHA-256 as `content`, and a
    `kept` flag. Id matching is null-safe. Among duplicates, the row whose other columns sort first
    as a string is retained.

    Most documents are retained and unique. A Bloom filter of the dropped or duplicated ids lets
    them bypass the shuffle, so only possible matches go through the exact join. With more than
    `FILTER_KEYS` such ids the filter is not selective enough, and all rows are joined.
    """
    decision_counts = decisions.groupBy("id", "content", "kept").count()
    flagged = staged(decision_counts.filter("not kept or count > 1"))
    dropped = flagged.filter("not kept")
    if flagged.count() > FILTER_KEYS:
        return _exclude_and_deduplicate(docs, dropped, key, text)
    is_candidate = BloomFilter.build(flagged.select("id")).may_hold(
        column(key).cast("long")
    )
    return docs.filter(~is_candidate).union(
        _exclude_and_deduplicate(docs.filter(is_candidate), dropped, key, text)
    )


def _exclude_and_deduplicate(
    docs: DataFrame, dropped: DataFrame, key: str, text: str
) -> DataFrame:
    """Return one row per id and text not in `dropped`, pruning duplicates before the only shuffle."""
    join_col = make_unique_column_name(docs, "identity")
    row_number_col = make_unique_column_name(docs, "place")
    dedup_key = struct(
        column(key).cast("long").alias("id"),
        sha256(text_or_empty(text)).alias("content"),
    )
    tiebreaker = struct(
        column(text).isNull(), *(column(name) for name in docs.columns if name != text)
    )
    window = Window.partitionBy(join_col).orderBy(tiebreaker.cast("string"))
    ranked = docs.withColumn(join_col, dedup_key).withColumn(
        row_number_col, row_number().over(window)
    )
    dropped_keys = dropped.select(struct("id", "content").alias(join_col))
    return (
        ranked.filter(col(row_number_col) == 1)
        .join(dropped_keys, join_col, "anti")
        .drop(join_col, row_number_col)
    )
