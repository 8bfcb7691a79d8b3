SELECT
    host,
    date,
    count(*) AS host_hits,
    count(*) FILTER (attributed) AS page_hits,
    count(DISTINCT (user_id, url, event_time)) FILTER (attributed) AS distinct_hits,
    host_hits - page_hits AS unattributed_hits,
    page_hits - distinct_hits AS repeated_hits
FROM (SELECT *, user_id IS NOT NULL AND url IS NOT NULL AS attributed FROM $host_hits)
GROUP BY host, date
