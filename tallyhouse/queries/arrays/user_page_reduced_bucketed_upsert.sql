SELECT * FROM $user_page_reduced_daily_upsert
