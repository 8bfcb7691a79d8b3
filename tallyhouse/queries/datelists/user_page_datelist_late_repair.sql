SELECT
    user_id, host, url,
    list(hits::INT ORDER BY date DESC) AS host_count,
    list(date ORDER BY date DESC) AS host_activity_datelist,
    coalesce(list(date ORDER BY date DESC) FILTER (on_time = 0), []) AS added_dates,
    sum(on_time) = 0 AS is_new
FROM (
    SELECT
        user_id, host, url, date,
        count(DISTINCT event_time) AS hits,
        count(DISTINCT event_time) FILTER (NOT is_late) AS on_time
    FROM $page_hits
    WHERE date <= '2023-01-31'
    GROUP BY ALL
)
GROUP BY user_id, host, url
HAVING sum(hits) > sum(on_time)
