WITH users AS (SELECT * FROM $user_hits WHERE date <= '2023-01-31'),
pages AS (SELECT * FROM users WHERE host IS NOT NULL AND url IS NOT NULL)
SELECT
    'user_cumulated' AS table_name,
    count(DISTINCT user_id) AS row_count,
    count(DISTINCT (user_id, date)) AS total
FROM users
UNION ALL
SELECT 'user_devices_cumulated',
    count(DISTINCT (user_id, device_id)), count(DISTINCT (user_id, device_id, date))
FROM users SEMI JOIN devices USING (device_id)
UNION ALL
SELECT 'hosts_cumulated',
    count(DISTINCT (user_id, host, url)), count(DISTINCT (user_id, host, url, event_time))
FROM pages
UNION ALL
SELECT 'array_metrics', count(DISTINCT user_id), count(*) FROM users WHERE date >= '2023-01-01'
UNION ALL
SELECT 'host_activity_reduced', count(DISTINCT (user_id, host, url)), count(*)
FROM pages
WHERE date >= '2023-01-01'
