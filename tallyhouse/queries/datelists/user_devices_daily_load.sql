SELECT
    device_id,
    user_id,
    browser_type,
    list(DISTINCT hit.date ORDER BY hit.date DESC) AS device_activity_datelists,
    DATE '2023-02-01' AS date
FROM $device_hits AS hit
WHERE hit.date <= '2023-02-01'
GROUP BY device_id, user_id, browser_type
