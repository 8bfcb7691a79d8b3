-- One row for every calendar day of each month in which a user was active.
WITH days AS (
    SELECT
        user_id, month_start, date,
        count(*) AS hits,
        count(*) FILTER (is_late) AS late_hits,
        count(DISTINCT url) AS urls
    FROM $user_hits
    GROUP BY ALL
),
slots AS (
    SELECT
        user_id,
        month_start,
        min(days.date) AS first_hit,
        month_start + unnest(range(day(last_day(month_start))))::INT AS date
    FROM days
    GROUP BY user_id, month_start
)
SELECT
    slots.*,
    coalesce(hits, 0)::FLOAT AS hits,
    coalesce(late_hits, 0) AS late_hits,
    coalesce(urls, 0)::FLOAT AS urls
FROM slots
LEFT JOIN days USING (user_id, date)
