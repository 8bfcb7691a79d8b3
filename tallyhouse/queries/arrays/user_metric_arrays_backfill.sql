SELECT user_id, month_start, 'site_hits' AS metric_name, list(hits ORDER BY date) AS metrics_array
FROM $user_slots
WHERE date <= (SELECT max(date) FROM $user_hits)
GROUP BY ALL
