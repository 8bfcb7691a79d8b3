SELECT
    kept.game_id, team_id, player_id, game_date_est, season, home_team_id,
    kept.* EXCLUDE (game_id, team_id, player_id)
FROM (
    SELECT unnest(min(line)), count(*) AS copies, count(DISTINCT line) AS variants
    FROM game_details AS line
    GROUP BY game_id, team_id, player_id
) AS kept
JOIN games ON games.game_id = kept.game_id
