SELECT DISTINCT user_id, device_id, event_time, browser_type FROM $device_hits
