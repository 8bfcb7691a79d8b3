SELECT DISTINCT user_id, date FROM $user_hits
