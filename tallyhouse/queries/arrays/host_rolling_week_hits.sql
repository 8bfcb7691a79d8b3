WITH days AS (SELECT host, date, count(*) AS n FROM $host_hits GROUP BY ALL),
calendar AS (
    SELECT
        host,
        min(date) + unnest(range((SELECT max(date) FROM days) - min(date) + 1))::INT AS date
    FROM days
    GROUP BY host
)
SELECT
    calendar.host,
    calendar.date,
    sum(if(calendar.date = days.date, n, 0))::BIGINT AS hits,
    sum(if(calendar.date - days.date < 7, n, 0))::BIGINT AS week_hits,
    sum(if(calendar.date - days.date >= 7, n, 0))::BIGINT AS previous_week_hits,
    week_hits / nullif(previous_week_hits, 0) AS growth
FROM calendar
LEFT JOIN days ON days.host = calendar.host AND calendar.date - days.date BETWEEN 0 AND 13
GROUP BY calendar.host, calendar.date
