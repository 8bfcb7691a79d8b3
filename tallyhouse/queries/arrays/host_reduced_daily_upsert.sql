SELECT
    host,
    month_start,
    list(hits ORDER BY date) AS hit_array,
    list(visitors ORDER BY date) AS unique_visitors_array
FROM $host_slots
WHERE greatest(date, first_hit) <= '2023-01-08'
GROUP BY ALL
