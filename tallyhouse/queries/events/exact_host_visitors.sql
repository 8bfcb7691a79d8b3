-- What the monthly visitor estimates approximate.
SELECT host, month_start, count(*) AS hits, count(DISTINCT user_id) AS visitors
FROM $host_hits
WHERE user_id IS NOT NULL
GROUP BY month_start, ROLLUP (host)
