SELECT user_id, month_start, 'site_hits' AS metric_name, list(hits ORDER BY date) AS metrics_array
FROM $user_slots
WHERE greatest(date, first_hit) <= '2023-01-03'
GROUP BY ALL
