SELECT DISTINCT user_id, host, url, event_time, date FROM $user_hits
