"""Data quality reports that profile the sources and count the rows that loads will drop."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    isnull,
    lit,
    to_date,
    when,
)

from tallyhouse.models.events import filter_valid_hits
from tallyhouse.models.games import with_game_headers
from tallyhouse.operators.audits import (
    union_with_table_name,
    first_violation,
    profile_columns,
)
from tallyhouse.sources.raw import Sources

# Period and ID columns whose ranges show what data is available to load.
PROFILED_COLUMNS = {
    "player_seasons": ("season",),
    "actor_films": ("film_year",),
    "games": ("game_date_est",),
    "game_details": ("game_id",),
    "devices": ("device_id",),
    "web_events": ("user_id", "event_time"),
}


def source_profile(sources: Sources) -> DataFrame:
    """Profile each source's row count, and the nulls and ranges of its period and ID columns."""
    return union_with_table_name(
        {
            name: profile_columns(sources[name], columns)
            for name, columns in PROFILED_COLUMNS.items()
        }
    )


def row_validation_counts(sources: Sources) -> DataFrame:
    """Count events and box-score rows by validation outcome: `usable` or the rejection reason.

    Events are validated with the device load's rules, box-score rows with the fact load's.
    """
    box_scores = with_game_headers(sources["game_details"], sources["games"])
    reasons_by_table = {
        "web_events": _count_events_by_reason(
            sources["web_events"], sources["devices"]
        ),
        "game_details": box_scores.select("reason", lit(1).alias("count")),
    }
    table_row_count = F.sum("row_count").over(Window.partitionBy("table_name"))
    return (
        union_with_table_name(reasons_by_table)
        .groupBy("table_name", coalesce("reason", lit("usable")).alias("outcome"))
        .agg(F.sum("count").alias("row_count"))
        .withColumn("share", col("row_count") / table_row_count)
    )


def arrival_delays(web_events: DataFrame) -> DataFrame:
    """Count rows per event date and arrival delay in days, with the cumulative share received.

    This shows how complete a day is at load time, and the lookback needed to reprocess late data.
    Rows received before their event date count as on time.
    """
    delay = greatest(datediff(to_date("received_at"), "date"), lit(0))
    window = Window.partitionBy("date")
    total = F.sum("row_count")
    return (
        filter_valid_hits(web_events)
        .groupBy("date", delay.alias("delay_days"))
        .agg(count("*").alias("row_count"))
        .withColumn(
            "share_arrived",
            total.over(window.orderBy("delay_days")) / total.over(window),
        )
    )


def _count_events_by_reason(web_events: DataFrame, devices: DataFrame) -> DataFrame:
    """Count events by rejection reason, pre-aggregating per device to keep the lookup small."""
    required = {"no_time": "event_time", "no_user": "user_id", "no_device": "device_id"}
    null_reason = first_violation(
        {reason: isnull(column) for reason, column in required.items()}
    )
    known_devices = (
        devices.select("device_id").distinct().withColumn("listed", lit(True))
    )
    unmatched_reason = when(isnull("listed"), "unknown_device")
    return (
        web_events.groupBy("device_id", null_reason.alias("incomplete"))
        .count()
        .join(known_devices, "device_id", "left")
        .select(coalesce("incomplete", unmatched_reason).alias("reason"), "count")
    )
