SELECT user_id, host, url, date AS day, count(DISTINCT event_time)::INT AS hits
FROM $page_hits
GROUP BY ALL
