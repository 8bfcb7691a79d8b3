SELECT
    host,
    url,
    date,
    count(*) AS hits,
    count(*) - count(user_id) AS anonymous_hits,
    count(DISTINCT user_id) AS unique_visitors
FROM $host_hits
WHERE url IS NOT NULL
GROUP BY ALL
