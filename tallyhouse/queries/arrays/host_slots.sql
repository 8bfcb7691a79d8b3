-- One row for every calendar day of each month in which a host was active.
WITH days AS (
    SELECT host, month_start, date, count(*) AS hits, count(DISTINCT user_id) AS visitors
    FROM $host_hits
    GROUP BY ALL
),
slots AS (
    SELECT
        host,
        month_start,
        min(days.date) AS first_hit,
        month_start + unnest(range(day(last_day(month_start))))::INT AS date
    FROM days
    GROUP BY host, month_start
)
SELECT slots.*, coalesce(hits, 0)::INT AS hits, coalesce(visitors, 0)::INT AS visitors
FROM slots
LEFT JOIN days USING (host, date)
