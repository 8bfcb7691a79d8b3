SELECT
    host,
    month_start,
    (rank() OVER (PARTITION BY host, month_start ORDER BY count(*) DESC, url))::INT AS page_rank,
    url,
    count(*) AS hits,
    count(DISTINCT user_id) AS visitors,
    count(DISTINCT date)::INT AS active_days
FROM $page_hits
GROUP BY host, month_start, url
QUALIFY page_rank <= 10
