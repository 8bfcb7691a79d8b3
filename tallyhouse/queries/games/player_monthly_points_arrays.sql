WITH days AS (
    SELECT player_id, game_date_est AS date, sum(pts)::BIGINT AS pts, count(*) AS games
    FROM $winning_lines
    GROUP BY player_id, date
),
slots AS (
    SELECT *, month_start + unnest(range(day(last_day(month_start))))::INT AS date
    FROM (SELECT DISTINCT player_id, date_trunc('month', date)::DATE AS month_start FROM days)
)
SELECT
    player_id,
    month_start,
    list(coalesce(pts, 0) ORDER BY date) AS pts_array,
    list(coalesce(games, 0) ORDER BY date) AS games_array
FROM slots
LEFT JOIN days USING (player_id, date)
GROUP BY player_id, month_start
