SELECT event_time::DATE AS event_date, count(*) AS row_count FROM web_events GROUP BY ALL
