SELECT * FROM $dated_hits WHERE user_id IS NOT NULL
