SELECT
    user_id,
    month_start,
    'site_hits' AS metric_name,
    list(hits ORDER BY date) AS metrics_array,
    sum(late_hits)::BIGINT AS late_hits,
    CASE sum(late_hits) WHEN 0 THEN 'untouched' WHEN sum(hits) THEN 'inserted'
        ELSE 'updated' END AS action
FROM $user_slots
WHERE date <= '2023-01-31'
GROUP BY user_id, month_start
