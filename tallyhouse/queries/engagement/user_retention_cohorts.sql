SELECT
    first_day AS cohort_date,
    (date - first_day)::INT AS days_since,
    count(*) AS cohort_size,
    count(*) FILTER (idle_days = 0) AS active_users,
    active_users / cohort_size AS retention
FROM $user_calendar
GROUP BY first_day, date
