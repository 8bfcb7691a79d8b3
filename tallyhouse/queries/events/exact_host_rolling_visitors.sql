-- What the rolling visitor estimates approximate.
WITH visits AS (SELECT DISTINCT host, date, user_id FROM $host_hits WHERE user_id IS NOT NULL),
calendar AS (
    SELECT
        host,
        min(date) + unnest(range((SELECT max(date) FROM visits) - min(date) + 1))::INT AS date
    FROM visits
    GROUP BY host
)
SELECT
    calendar.host,
    calendar.date,
    count(DISTINCT user_id) FILTER (calendar.date - visits.date < 7) AS weekly_visitors,
    count(DISTINCT user_id) AS monthly_visitors
FROM calendar
LEFT JOIN visits ON visits.host = calendar.host AND calendar.date - visits.date BETWEEN 0 AND 30
GROUP BY ALL
