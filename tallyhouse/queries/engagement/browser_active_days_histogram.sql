SELECT
    browser_type,
    active_days,
    count(*) AS users,
    count(*) FILTER (latest >= '2023-01-25') AS weekly_users
FROM (
    SELECT
        user_id,
        coalesce(browser_type, 'unknown') AS browser_type,
        (count(DISTINCT date) FILTER (date >= '2023-01-01'))::INT AS active_days,
        max(date) AS latest
    FROM $device_hits
    WHERE date <= '2023-01-31'
    GROUP BY ALL
)
GROUP BY ALL
