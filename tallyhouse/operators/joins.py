"""Join and merge operators. Broadcasts are either bounded in size or left to Spark's size check."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    when,
)

from tallyhouse.functions.sql import format_column_list, quoted

# Default maximum Bloom filter size, in 64-bit words.
FILTER_WORDS = 1 << 20


def join_old_and_new(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    latest_by: str | None = None,
) -> DataFrame:
    """Return each key with its existing and incoming rows as nullable structs `old` and `new`.

    This is a full outer join of two sides with unique keys, so there is no key skew. It is
    implemented as a union and one sort because Spark loses the output partitioning of a full
    join, which would make the key check before a write shuffle every row again. Duplicate keys
    on either side are preserved so that the check can detect them.

    If a key has several existing rows by design, such as SCD versions, the `latest_by` column
    orders them. The latest is matched with the incoming row, and the rest are returned unmatched.
    """
    key_cols = list(map(quoted, keys))

    def pack_values(rows: DataFrame, name: str, side: int) -> DataFrame:
        value_cols = format_column_list(
            column for column in rows.columns if column not in keys
        )
        return rows.selectExpr(
            *key_cols, f"struct({value_cols}) AS {name}", f"{side} AS _side"
        )

    old_df = pack_values(existing_df, "old", 0)
    new_df = pack_values(incoming_df, "new", 1)
    order_by = f"_side, old.{quoted(latest_by)}" if latest_by else "_side"
    over_clause = f"OVER (PARTITION BY {format_column_list(keys)} ORDER BY {order_by})"
    joined_df = old_df.unionByName(new_df, allowMissingColumns=True).selectExpr(
        *key_cols,
        "old",
        f"coalesce(new, lead(new) {over_clause}) AS new",
        f"lag(_side) {over_clause} < _side AS _taken",
    )
    return joined_df.filter("_taken IS NOT TRUE").drop("_taken")


def old(column: str) -> Column:
    """Return a column from the existing side of `join_old_and_new`; null for a new key."""
    return expr(f"old.{quoted(column)}")


def new(column: str) -> Column:
    """Return a column from the incoming side of `join_old_and_new`; null if unmatched."""
    return expr(f"new.{quoted(column)}")


def upsert(
    existing_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Insert new keys and update existing ones, restricting updates to `columns` if given.

    Duplicate keys in `updates_df` remain duplicated in the result.
    """

    def merge_column(name: str) -> Column:
        use_update = (
            isnotnull("new") if columns is None or name in columns else isnull("old")
        )
        return when(use_update, new(name)).otherwise(old(name)).alias(name)

    merged_cols = (
        name if name in keys else merge_column(name) for name in existing_df.columns
    )
    return join_old_and_new(
        existing_df, updates_df.select(*existing_df.columns), keys
    ).select(*merged_cols)


def diff_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that differ, with `change` set to `added`, `removed` or `changed`.

    The comparison is null-safe. Removed rows have their old values; all others have the new ones.
    """
    change = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    changed_df = join_old_and_new(before, after.select(*before.columns), keys).filter(
        "NOT old <=> new"
    )
    diff_df = changed_df.withColumn("_row", coalesce("new", "old"))
    return diff_df.select(*keys, "_row.*", change.alias("change"))


def bloom_filter_rows(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], words: int | None = None
) -> DataFrame:
    """Keep the `rows` whose keys, including nulls, are in `keys_df`, plus a few false positives.

    `rows` is not shuffled. Regardless of its size, `keys_df` is broadcast as a Bloom filter of at
    most `words` 64-bit words. With up to four keys per word, the false positive rate is about 1%.
    """
    return split_by_bloom_filter(rows, keys_df, keys, words)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], words: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in `keys_df` and definite non-matches.

    Key types must match on both sides. All rows with the same key go to the same output.
    See `bloom_filter_rows` for filter sizing.
    """
    key_hash = f"xxhash64({format_column_list(keys)})"
    word_index = expr(
        f"pmod({key_hash} >> 18, {FILTER_WORDS if words is None else max(words, 1)})"
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return tuple(
        rows.join(broadcast(bloom_df), might_contain, how) for how in ("semi", "anti")
    )


def bloom_anti_join(
    rows: DataFrame, exclude_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an exact anti join on wide rows, shuffling only those that pass two Bloom filters."""
    candidates_df, unmatched_df = split_by_bloom_filter(rows, exclude_df, keys)
    false_positive_keys = (
        candidates_df.select(*keys).distinct().join(exclude_df, list(keys), "anti")
    )
    false_positives_df = bloom_filter_rows(
        candidates_df, false_positive_keys, keys
    ).join(exclude_df, list(keys), "anti")
    return unmatched_df.unionByName(false_positives_df)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Column, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a computed lookup table of any size.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which is not true of a lookup that was just aggregated by the join key. Rebalancing fixes that
    and gives Spark the lookup's actual size: a small lookup is broadcast, and a large one is
    joined with hot keys split across several tasks.
    """
    return rows.join(lookup_df.hint("rebalance"), on, how)
