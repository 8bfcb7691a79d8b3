WITH runs AS (
    SELECT DISTINCT received_at::DATE AS delivery_date
    FROM web_events
    WHERE received_at::DATE > DATE '2023-01-31'
),
logs AS (
    SELECT
        *,
        event_time::DATE AS date,
        user_id IS NOT NULL AND date <= delivery_date AS counts,
        counts AND host IS NOT NULL AND url IS NOT NULL AS on_page,
        counts AND device_id IN (SELECT device_id FROM devices) AS on_device
    FROM runs
    JOIN web_events ON received_at::DATE <= delivery_date
)
SELECT
    delivery_date,
    date,
    count(*) FILTER (received_at::DATE = delivery_date) AS new_rows,
    count(*) AS log_rows,
    count(*) FILTER (counts) AS site_hits,
    count(DISTINCT user_id) FILTER (counts) AS active_users,
    count(DISTINCT (user_id, device_id)) FILTER (on_device) AS device_pairs,
    count(*) FILTER (on_page) AS page_hits,
    count(DISTINCT (user_id, host, url, event_time)) FILTER (on_page) AS distinct_hits
FROM logs
GROUP BY delivery_date, date
