SELECT
    user_id,
    DATE '2023-02-01' AS date,
    sum(if(age <= 30, 2147483648 >> age, 0))::BIGINT AS datelist_int,
    (count(*) FILTER (age <= 30))::INT AS active_days
FROM (SELECT user_id, DATE '2023-02-01' - date AS age FROM $user_days)
WHERE age >= 0
GROUP BY user_id
