WITH days AS (
    SELECT
        *,
        date - coalesce(max(date) FILTER (idle_days > 0) OVER so_far, first_day - 1) AS streak,
        max(date) FILTER (idle_days = 0) OVER (PARTITION BY user_id) AS last_active
    FROM $user_calendar
    WINDOW so_far AS (PARTITION BY user_id ORDER BY date)
)
SELECT
    user_id,
    count(*) FILTER (idle_days = 0) AS active_days,
    count(*) FILTER (streak = 1) AS streaks,
    max(streak)::INT AS longest_streak,
    arg_max(streak, date)::INT AS current_streak,
    (max(idle_days) FILTER (date <= last_active))::INT AS longest_pause
FROM days
GROUP BY user_id
