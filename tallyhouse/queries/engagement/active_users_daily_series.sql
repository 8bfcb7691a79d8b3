SELECT
    date,
    count(*) FILTER (idle_days = 0) AS daily_active,
    count(*) FILTER (idle_days < 7) AS weekly_active,
    count(*) FILTER (idle_days < 31) AS monthly_active,
    count(*) AS known_users
FROM $user_calendar
GROUP BY date
