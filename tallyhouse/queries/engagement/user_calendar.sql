-- One row per user and date from their first active day to the end of the log.
WITH active AS $user_days,
calendar AS (
    SELECT
        user_id,
        min(date) AS first_day,
        min(date) + unnest(range((SELECT max(date) FROM active) - min(date) + 1))::INT AS date
    FROM active
    GROUP BY user_id
)
SELECT calendar.*, calendar.date - active.date AS idle_days
FROM calendar
ASOF JOIN active ON calendar.user_id = active.user_id AND calendar.date >= active.date
