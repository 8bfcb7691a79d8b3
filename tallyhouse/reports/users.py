"""User engagement reports built from `user_days`, with one row per `user_id` and active `date`.

To avoid generating a row per user and calendar day, the reports treat each active day as an
interval lasting until the user's next active day, and aggregate those intervals.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.bitmaps import (
    MAX_DAYS_PER_MONTH,
    DAYS_PER_WEEK,
    is_active_within,
)
from tallyhouse.models.events import UNKNOWN_BROWSER, with_browser
from tallyhouse.operators.history import ScdType2
from tallyhouse.operators.monthly import explode_to_daily
from tallyhouse.operators.spans import (
    sum_span_weights_by_day,
    fill_missing_days,
    split_by_age,
    valid_until,
)

# Inclusive range of days since a user's last activity for each engagement level.
ACTIVITY_LEVELS = {
    "daily": (0, 0),
    "weekly": (1, DAYS_PER_WEEK - 1),
    "monthly": (DAYS_PER_WEEK, MAX_DAYS_PER_MONTH - 1),
    "dormant": (MAX_DAYS_PER_MONTH, None),
}

_ACTIVE_USERS = {
    "daily_active": (0, 0),
    "weekly_active": (0, DAYS_PER_WEEK - 1),
    "monthly_active": (0, MAX_DAYS_PER_MONTH - 1),
    "known_users": (0, None),
}
_GROWTH_STATES = {"active": (0, 0), "churned": (1, 1), "stale": (2, None)}
_SPAN_COLUMNS = ("label", "start", "end")


def active_users(user_days: DataFrame, through: date | Column) -> DataFrame:
    """Compute exact counts of daily, weekly and monthly active users and known users per date."""
    intervals = (
        _build_activity_intervals(user_days, through)
        .groupBy("date", "until")
        .agg(_count_as_weight())
    )
    spans = split_by_age(intervals, "date", "until", _ACTIVE_USERS, _SPAN_COLUMNS)
    return sum_span_weights_by_day(spans, list(_ACTIVE_USERS), through)


def growth_accounting(user_days: DataFrame, through: date | Column) -> DataFrame:
    """Count known users per date by state: new, retained, resurrected, churned or stale."""
    gap = datediff(
        "date", lag("date").over(Window.partitionBy("user_id").orderBy("date"))
    )
    active_state = (
        when(gap > 1, "resurrected").when(gap == 1, "retained").otherwise("new_users")
    )
    intervals = (
        _build_activity_intervals(user_days, through)
        .withColumn("arrival", active_state)
        .groupBy("date", "until", "arrival")
        .agg(_count_as_weight())
    )
    label = col("label")
    spans = split_by_age(
        intervals, "date", "until", _GROWTH_STATES, _SPAN_COLUMNS
    ).withColumn("label", when(label == "active", col("arrival")).otherwise(label))
    states = ["new_users", "retained", "resurrected", "churned", "stale"]
    return sum_span_weights_by_day(spans, states, through)


def retention_cohorts(user_days: DataFrame, through: date | Column) -> DataFrame:
    """Compute daily retention for each cohort of users first seen on the same date."""
    cohort_activity = (
        user_days.withColumn(
            "cohort_date", F.min("date").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date", "date")
        .agg(count("*").alias("users"))
    )
    # Every user in a cohort is active on its first day, so the maximum count is the cohort size.
    cohort_size = F.max("users").over(Window.partitionBy("cohort_date"))
    active_count = zeroifnull("users")
    return fill_missing_days(cohort_activity, ["cohort_date"], through).select(
        "cohort_date",
        datediff("date", "cohort_date").alias("days_since"),
        cohort_size.alias("cohort_size"),
        active_count.alias("active_users"),
        (active_count / cohort_size).alias("retention"),
    )


def activity_level_history(user_days: DataFrame, through: date | Column) -> DataFrame:
    """Build a date-based SCD Type 2 history of each user's engagement level."""
    scd = ScdType2(("user_id",), ("activity_level",), "date", "start_date", "end_date")
    span_columns = ("activity_level", scd.start, scd.end)
    spans = split_by_age(
        _build_activity_intervals(user_days, through),
        "date",
        "until",
        ACTIVITY_LEVELS,
        span_columns,
    )
    return scd.from_spans(spans).withColumn("is_current", col(scd.end) == lit(through))


def activity_streaks(user_days: DataFrame, through: date | Column) -> DataFrame:
    """Summarize each user's streaks of consecutive active days: count, longest and current.

    `longest_pause` is the most inactive days between two streaks. `current_streak` is 0 for a user
    who is inactive on the `through` date.
    """
    scd = ScdType2(("user_id",), (), "date", "first_day", "last_day")
    last_day = col("last_day")
    previous_last_day = lag(last_day).over(
        Window.partitionBy("user_id").orderBy("first_day")
    )
    streaks = scd.snapshot(user_days, through).select(
        "user_id",
        (datediff(last_day, "first_day") + 1).alias("days"),
        (datediff("first_day", previous_last_day) - 1).alias("pause"),
        (last_day == lit(through)).alias("is_current"),
    )
    return streaks.groupBy("user_id").agg(
        F.sum("days").alias("active_days"),
        count("*").alias("streaks"),
        F.max("days").alias("longest_streak"),
        F.max(when(col("is_current"), col("days")).otherwise(0)).alias(
            "current_streak"
        ),
        zeroifnull(F.max("pause")).alias("longest_pause"),
    )


def hits_by_level(
    users: DataFrame, devices: DataFrame, hit_arrays: DataFrame, day: date
) -> DataFrame:
    """Return user counts, user-device counts and daily hits for each activity level as of `day`.

    `users` and `devices` hold the `last_active` date per user and per user-device pair, and
    `hit_arrays` holds the users' hits by month. Every level gets a row for every day slot of a
    stored month.
    """
    days_inactive = datediff(lit(day), "last_active")
    ranges = reversed(ACTIVITY_LEVELS.items())
    level_expr = coalesce(
        *(when(days_inactive >= min_days, name) for name, (min_days, _) in ranges)
    )
    users, devices = (
        df.withColumn("activity_level", level_expr) for df in (users, devices)
    )

    user_levels = users.select(col("user_id").cast("decimal(38,0)"), "activity_level")
    daily_hits = explode_to_daily(
        hit_arrays.join(user_levels, "user_id"), ["activity_level"], "metrics_array"
    )
    level = col("activity_level")
    hits = col("value").cast("bigint")
    level_metrics = (
        struct(
            lit(name).alias("activity_level"),
            F.sum(when(level == name, hits).otherwise(0)).alias("hits"),
            count_if((level == name) & (hits > 0)).alias("active_users"),
        )
        for name in ACTIVITY_LEVELS
    )

    def count_at_level(df: DataFrame) -> Column:
        counts = array(*(count_if(level == name) for name in ACTIVITY_LEVELS))
        return df.agg(map_from_arrays(lit(list(ACTIVITY_LEVELS)), counts)).scalar()[
            level
        ]

    daily_metrics = daily_hits.groupBy("date").agg(
        array(*level_metrics).alias("figures")
    )
    return daily_metrics.select("date", inline("figures")).select(
        "activity_level",
        col("date").alias("daily_date"),
        count_at_level(users).alias("users"),
        count_at_level(devices).alias("device_pairs"),
        "hits",
        "active_users",
    )


def active_days_by_browser(device_bitmaps: DataFrame, devices: DataFrame) -> DataFrame:
    """Count total and weekly active users by browser and number of active days in the bitmaps.

    `device_bitmaps` has a `datelist_int` per user and device; these are ORed per user and browser.
    """
    bitmap = col("bits")
    return (
        with_browser(device_bitmaps, devices, UNKNOWN_BROWSER)
        .groupBy("user_id", "browser_type")
        .agg(bit_or("datelist_int").alias("bits"))
        .groupBy("browser_type", bit_count(bitmap).alias("active_days"))
        .agg(
            count("*").alias("users"),
            count_if(is_active_within(bitmap, DAYS_PER_WEEK)).alias("weekly_users"),
        )
    )


def daily_hit_quantiles(hits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the approximate p50, p90 and p99, and the maximum, of hits per active user by date.

    A percentile's rank error is at most the day's user count divided by `accuracy`.
    """
    percentiles = (50, 90, 99)
    estimates = percentile_approx("hits", [p / 100 for p in percentiles], accuracy)
    return (
        hits.groupBy("date", "user_id")
        .agg(count("*").alias("hits"))
        .groupBy("date")
        .agg(
            count("*").alias("active_users"),
            *(estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
            F.max("hits").alias("max_hits"),
        )
    )


def _build_activity_intervals(
    user_days: DataFrame, through: date | Column
) -> DataFrame:
    days_in_range = user_days.filter(col("date") <= lit(through))
    return days_in_range.withColumn("until", valid_until(["user_id"], "date", through))


def _count_as_weight() -> Column:
    return count("*").alias("weight")
