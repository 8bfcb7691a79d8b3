SELECT
    user_id, host, url,
    list(hits ORDER BY day DESC) AS host_count,
    list(day ORDER BY day DESC) AS host_activity_datelist,
    DATE '2023-01-03' AS date
FROM $page_day_counts
WHERE day <= '2023-01-03'
GROUP BY user_id, host, url
