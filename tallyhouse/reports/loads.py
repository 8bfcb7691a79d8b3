"""Control totals of stored tables, used to verify loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, count_if, lit, size, zeroifnull

from tallyhouse.operators.history import ScdType2
from tallyhouse.operators.joins import new, old, join_old_and_new


def player_snapshot_totals(snapshots: DataFrame) -> DataFrame:
    """Count total, active, new and star players, and history entries, per season snapshot."""
    entry_count = size("season_stats.season")
    is_active = col("is_active")
    return snapshots.groupBy("current_season").agg(
        count("*").alias("players"),
        count_if(is_active).alias("active_players"),
        count_if(is_active & (entry_count == 1)).alias("new_players"),
        count_if(col("scoring_class") == "star").alias("star_players"),
        F.sum(entry_count).alias("history_entries"),
    )


def history_totals(
    history_df: DataFrame, scd: ScdType2, first: int, last: int
) -> DataFrame:
    """Count versions and per-entity merge outcomes for each `as_of` from `first` to `last`.

    Entities count as `new`, `changed` or `unchanged`. A period without versions shows zeros.
    """
    as_of = col("as_of")
    earliest = col("earliest")
    latest = col("latest")
    entities = (
        history_df.filter(as_of.between(first, last))
        .groupBy("as_of", *scd.keys)
        .agg(
            F.min(scd.start).alias("earliest"),
            F.max(scd.start).alias("latest"),
            count("*").alias("versions"),
        )
    )
    periods = history_df.sparkSession.range(first, last + 1).selectExpr(
        "int(id) AS as_of"
    )
    return (
        entities.unionByName(periods, allowMissingColumns=True)
        .groupBy("as_of")
        .agg(
            count_if(earliest == as_of).alias("new"),
            count_if((earliest < as_of) & (latest == as_of)).alias("changed"),
            count_if(latest < as_of).alias("unchanged"),
            zeroifnull(F.sum("versions")).alias("versions"),
        )
    )


def compare_period_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two summaries by table and period. A removed period's new count and total are 0."""
    join_keys = ["table_name", "period"]
    return join_old_and_new(before, after, join_keys).select(
        *join_keys,
        zeroifnull(old("row_count")).alias("rows_before"),
        zeroifnull(new("row_count")).alias("rows_after"),
        zeroifnull(old("total")).alias("total_before"),
        zeroifnull(new("total")).alias("total_after"),
        new("slots").alias("slots_after"),
    )


def control_total(df: DataFrame, amount: Column) -> DataFrame:
    """Return one row with the `row_count` and the `total` of `amount`, both 0 for empty input."""
    return df.agg(
        count("*").alias("row_count"), zeroifnull(F.sum(amount)).alias("total")
    )


def sum_count_array(array_column: str) -> Column:
    """Sum a variable-length array of counts as a bigint."""
    zero = lit(0).cast("bigint")
    return aggregate(array_column, zero, lambda acc, x: acc + x.cast("bigint"))
