SELECT
    host,
    list(DISTINCT hit.date ORDER BY hit.date DESC) AS host_activity_datelist,
    DATE '2023-01-03' AS date
FROM $host_hits AS hit
WHERE hit.date <= '2023-01-03'
GROUP BY host
