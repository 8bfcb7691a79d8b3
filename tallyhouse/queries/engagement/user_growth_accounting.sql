SELECT
    date,
    count(*) FILTER (date = first_day) AS new_users,
    count(*) FILTER (idle_days = 0 AND idle_before = 0) AS retained,
    count(*) FILTER (idle_days = 0 AND idle_before > 0) AS resurrected,
    count(*) FILTER (idle_days = 1) AS churned,
    count(*) FILTER (idle_days > 1) AS stale
FROM (
    SELECT *, lag(idle_days) OVER (PARTITION BY user_id ORDER BY date) AS idle_before
    FROM $user_calendar
)
GROUP BY date
