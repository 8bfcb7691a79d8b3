WITH users AS (
    SELECT user_id::VARCHAR AS user_id, list(DISTINCT DATE '2023-01-31' - date) AS ages
    FROM $user_hits
    WHERE date <= '2023-01-31'
    GROUP BY ALL
)
SELECT
    user_id,
    lag_days,
    ('0b' || digits)::BIGINT AS datelist_int,
    digits AS datelist,
    digits LIKE '%1%' AS dim_monthly_active,
    digits[:7] LIKE '%1%' AS dim_weekly_active,
    digits LIKE '1%' AS dim_daily_active
FROM users, $activity_digits
