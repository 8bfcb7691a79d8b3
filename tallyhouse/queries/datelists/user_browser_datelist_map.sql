SELECT
    user_id,
    coalesce(browser_type, 'unknown') AS browser_type,
    list(DISTINCT hit.date ORDER BY hit.date DESC) AS device_activity_datelist,
    DATE '2023-02-01' AS date
FROM $device_hits AS hit
WHERE hit.date <= '2023-02-01'
GROUP BY ALL
