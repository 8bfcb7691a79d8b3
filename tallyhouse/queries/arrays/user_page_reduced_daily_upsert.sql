WITH months AS (
    SELECT
        user_id, host, url, month_start,
        histogram(day(date)) AS hits,
        range(1, day(least(last_day(month_start), DATE '2023-01-08')) + 1) AS days
    FROM $page_hits
    WHERE date <= '2023-01-08'
    GROUP BY user_id, host, url, month_start
)
SELECT
    user_id, host, url, month_start,
    'site_hits' AS metric_name,
    [coalesce(hits[slot], 0)::INT FOR slot IN days] AS hit_array,
    [map_contains(hits, slot)::INT FOR slot IN days] AS unique_visitors_array
FROM months
