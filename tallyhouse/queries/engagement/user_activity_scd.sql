WITH levels AS (
    SELECT
        *,
        CASE WHEN idle_days = 0 THEN 'daily' WHEN idle_days <= 6 THEN 'weekly'
            WHEN idle_days <= 30 THEN 'monthly' ELSE 'dormant' END AS activity_level
    FROM $user_calendar
)
SELECT
    user_id,
    activity_level,
    min(date) AS start_date,
    max(date) AS end_date,
    max(date) = max(max(date)) OVER () AS is_current
FROM (
    SELECT *, date - (rank() OVER same_level)::INT AS island
    FROM levels
    WINDOW same_level AS (PARTITION BY user_id, activity_level ORDER BY date)
)
GROUP BY user_id, activity_level, island
