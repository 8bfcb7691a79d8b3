WITH numbered AS (
    SELECT
        *,
        rank() OVER (PARTITION BY player_id ORDER BY game_date_est, team_id) AS overall,
        rank() OVER (PARTITION BY player_id, team_id ORDER BY game_date_est) AS with_team
    FROM $winning_lines
)
SELECT
    player_id,
    (rank() OVER (PARTITION BY player_id ORDER BY min(overall)))::INT AS stint,
    team_id,
    min(game_date_est) AS start_date,
    max(game_date_est) AS end_date,
    count(*) AS games
FROM numbered
GROUP BY player_id, team_id, overall - with_team
