SELECT * FROM $user_page_datelist_daily_load
