WITH counted AS (
    SELECT DISTINCT 'user_cumulated' AS table_name, [user_id::TEXT] AS key, date, NULL AS detail
    FROM $user_hits
    UNION ALL
    SELECT DISTINCT 'user_devices_cumulated', [user_id::TEXT, device_id::TEXT], date, NULL
    FROM $device_hits
    UNION ALL
    SELECT DISTINCT 'hosts_cumulated', [user_id::TEXT, host, url], date, event_time FROM $page_hits
    UNION ALL
    SELECT 'array_metrics', [user_id::TEXT], date, NULL FROM $user_hits
    UNION ALL
    SELECT 'host_activity_reduced', [user_id::TEXT, host, url], date, NULL FROM $page_hits
),
placed AS (
    SELECT table_name, key, period, period = DATE '2023-01-30' AS stays, NULL AS slots
    FROM counted
    JOIN (SELECT DATE '2023-01-30' + unnest([0, 1, 2]) AS period) ON date <= period
    WHERE table_name LIKE '%cumulated'
    UNION ALL
    SELECT
        table_name,
        key,
        date_trunc('month', date)::DATE,
        date <= DATE '2023-01-30',
        day(least(last_day(date), DATE '2023-01-30'))
    FROM counted
    WHERE table_name NOT LIKE '%cumulated' AND date <= DATE '2023-02-01'
)
SELECT
    table_name,
    period,
    count(DISTINCT key) AS rows_before,
    count(DISTINCT key) FILTER (stays) AS rows_after,
    count(*) AS total_before,
    count(*) FILTER (stays) AS total_after,
    (max(slots) FILTER (stays))::INT AS slots_after
FROM placed
GROUP BY table_name, period
