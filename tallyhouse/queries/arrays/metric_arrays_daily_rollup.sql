SELECT
    'site_hits' AS metric_name,
    month_start,
    date AS daily_date,
    sum(hits) AS value,
    day(date)::INT AS index
FROM $user_slots
WHERE date <= (SELECT max(date) FROM $user_hits)
GROUP BY month_start, date
