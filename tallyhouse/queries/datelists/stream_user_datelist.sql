SELECT
    user_id::VARCHAR AS user_id,
    list(date ORDER BY date DESC) AS dates_active,
    max(date) AS last_active,
    sum(if(age <= 30, 2147483648 >> age, 0))::BIGINT AS datelist_int
FROM (SELECT *, max(date) OVER (PARTITION BY user_id) - date AS age FROM $user_days) AS days
GROUP BY days.user_id
