SELECT
    user_id::VARCHAR AS user_id,
    list(DISTINCT hit.date ORDER BY hit.date DESC) AS dates_active,
    DATE '2023-02-01' AS date
FROM $user_hits AS hit
WHERE hit.date <= '2023-02-01'
GROUP BY hit.user_id
