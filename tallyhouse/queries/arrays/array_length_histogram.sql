SELECT table_name, array_length::INT AS array_length, count(*) AS row_count
FROM (
    SELECT 'array_metrics' AS table_name, len(metrics_array) AS array_length
    FROM $user_metric_arrays_backfill
    UNION ALL
    SELECT 'user_cumulated', count(*) FROM $user_days GROUP BY user_id
)
GROUP BY ALL
