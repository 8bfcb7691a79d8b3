SELECT
    user_id,
    month_start,
    unnest(['site_hits', 'distinct_urls']) AS metric_name,
    unnest([list(hits ORDER BY date), list(urls ORDER BY date)]) AS metrics_array
FROM $user_slots
WHERE date <= '2023-01-31'
GROUP BY user_id, month_start
