"""Segment users by their monthly pattern of active days using k-means."""

import calendar
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, count, lit

from tallyhouse.functions.bitmaps import BITMAP_WIDTH
from tallyhouse.functions.slots import build_month_array
from tallyhouse.operators.bitmaps import RollingBitmap
from tallyhouse.session import cached
from tallyhouse.sources.tables import TableSpec
from tallyhouse.sources.warehouse import Warehouse

USER_SEGMENTS = TableSpec(
    name="user_segments",
    columns="month_start date, user_id decimal(38,0), pattern bigint, segment int",
    partition_by=("month_start",),
    key=("month_start", "user_id"),
)

SEGMENT_PROFILES = TableSpec(
    name="user_segment_profiles",
    columns="month_start date, segment int, users bigint, mean_pattern array<double>",
    partition_by=("month_start",),
    key=("month_start", "segment"),
)


def segment_users(
    hits_df: DataFrame,
    warehouse: Warehouse,
    month: date,
    num_segments: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Cluster the users active in `month` and return their `active_days` and `segment`.

    Writes the assignments and each segment's size and mean pattern. Users with identical patterns
    are aggregated into one weighted point to reduce the rows processed per k-means iteration.
    """
    month_start = month.replace(day=1)
    days_in_month = calendar.monthrange(month.year, month.month)[1]
    features = _build_activity_vector(days_in_month).alias("features")
    assignments_table = warehouse.table(USER_SEGMENTS)

    rolling_bitmap = RollingBitmap(("user_id",), "pattern")
    users_df = rolling_bitmap.snapshot(
        hits_df.filter(col("date") >= month_start), month.replace(day=days_in_month)
    )
    with cached(users_df):
        patterns_df = users_df.groupBy("pattern").count()
        num_clusters = min(num_segments, patterns_df.count())
        if num_clusters < 2:
            segmented_df = users_df.withColumn("segment", lit(0))
        else:
            kmeans = KMeans(
                k=num_clusters, seed=seed, maxIter=50, tol=0.005, weightCol="count"
            )
            model = kmeans.fit(patterns_df.select(features, "count"))
            segmented_df = model.setPredictionCol("segment").transform(
                users_df.select("*", features)
            )
        assignments_table.replace(segmented_df, month_start=month_start)

    assignments_df = assignments_table.read(month_start=month_start)
    mean_pattern = build_month_array(
        lambda day: f"avg({_day_flag_sql(day, days_in_month)})", lit(days_in_month)
    )
    profiles_df = assignments_df.groupBy("segment").agg(
        count("*").alias("users"), mean_pattern.alias("mean_pattern")
    )
    warehouse.table(SEGMENT_PROFILES).replace(profiles_df, month_start=month_start)
    return assignments_df.select(
        "user_id", bit_count("pattern").alias("active_days"), "segment"
    )


def _build_activity_vector(days_in_month: int) -> Column:
    flags = build_month_array(
        lambda day: _day_flag_sql(day, days_in_month), lit(days_in_month)
    )
    return array_to_vector(flags.cast("array<double>"))


def _day_flag_sql(day: int, days_in_month: int) -> str:
    """Return SQL that extracts a day's 0/1 activity flag from the month-end `pattern` bitmap."""
    return f"getbit(pattern, {BITMAP_WIDTH - 1 - (days_in_month - day)})"
