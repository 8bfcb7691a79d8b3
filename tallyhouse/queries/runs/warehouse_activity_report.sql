WITH levels (activity_level, least_idle, most_idle) AS (
    VALUES ('daily', 0, 0), ('weekly', 1, 6), ('monthly', 7, 30), ('dormant', 31, 9999999)
),
hits AS (
    SELECT *, DATE '2023-01-31' - max(date) OVER (PARTITION BY user_id) AS idle
    FROM $user_hits
    WHERE date <= DATE '2023-01-31'
),
pairs AS (
    SELECT DATE '2023-01-31' - max(date) AS idle
    FROM $device_hits
    WHERE date <= DATE '2023-01-31'
    GROUP BY user_id, device_id
),
members AS (
    SELECT
        *,
        (SELECT count(DISTINCT user_id) FROM hits WHERE idle BETWEEN least_idle AND most_idle) users,
        (SELECT count(*) FROM pairs WHERE idle BETWEEN least_idle AND most_idle) device_pairs
    FROM levels
),
days AS (
    SELECT month_start + unnest(range(day(last_day(month_start))))::INT AS daily_date
    FROM (SELECT DISTINCT month_start FROM hits)
)
SELECT
    activity_level,
    daily_date,
    users,
    device_pairs,
    count(user_id) AS hits,
    count(DISTINCT user_id) AS active_users
FROM members
CROSS JOIN days
LEFT JOIN hits ON date = daily_date AND idle BETWEEN least_idle AND most_idle
GROUP BY ALL
