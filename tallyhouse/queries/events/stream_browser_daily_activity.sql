SELECT
    date,
    coalesce(browser_type, 'unknown') AS browser_type,
    count(*) FILTER (NOT is_late) AS hits,
    count(DISTINCT user_id) FILTER (NOT is_late) AS active_users,
    count(*) FILTER (is_late) AS late_hits
FROM $device_hits
GROUP BY ALL
