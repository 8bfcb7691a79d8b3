SELECT
    user_id::VARCHAR AS user_id,
    list(active.date ORDER BY active.date DESC) AS dates_active,
    january.date
FROM (SELECT DATE '2023-01-01' + unnest(range(31))::INT AS date) AS january
JOIN $user_days AS active ON active.date <= january.date
GROUP BY active.user_id, january.date
