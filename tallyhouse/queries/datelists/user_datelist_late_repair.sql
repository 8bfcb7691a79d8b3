SELECT
    user_id::VARCHAR AS user_id,
    list(date ORDER BY date DESC) AS dates_active,
    list(date ORDER BY date DESC) FILTER (only_late) AS added_dates,
    bool_and(only_late) AS is_new_user
FROM (
    SELECT user_id, date, bool_and(is_late) AS only_late
    FROM $user_hits
    WHERE date <= '2023-01-31'
    GROUP BY ALL
) AS days
GROUP BY days.user_id
HAVING bool_or(only_late)
