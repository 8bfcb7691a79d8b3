SELECT user_id, host, url, event_time, count(*) AS copies FROM $user_hits GROUP BY ALL
