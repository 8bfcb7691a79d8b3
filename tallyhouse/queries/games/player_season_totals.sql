SELECT
    * EXCLUDE (made, attempted),
    pts / nullif(games_played, 0) AS pts_per_game,
    made / nullif(attempted, 0) AS fg_pct
FROM (
    SELECT
        player_id,
        season,
        count(*) AS games_listed,
        count(*) FILTER (minutes > 0) AS games_played,
        sum(coalesce(minutes, 0)) AS minutes,
        sum(coalesce(pts, 0))::BIGINT AS pts,
        sum(coalesce(reb, 0))::BIGINT AS reb,
        sum(coalesce(ast, 0))::BIGINT AS ast,
        sum(coalesce(fgm, 0)) AS made,
        sum(coalesce(fga, 0)) AS attempted
    FROM $winning_lines
    GROUP BY player_id, season
)
