SELECT
    user_id, host, url,
    list(hits ORDER BY day DESC) AS host_count,
    list(day ORDER BY day DESC) AS host_activity_datelist,
    max(max(day)) OVER () AS date
FROM $page_day_counts
GROUP BY user_id, host, url
