-- The smallest line of each game date, team and player, with its header and minutes.
SELECT
    line.*,
    game_date_est,
    season,
    home_team_id,
    CASE WHEN regexp_full_match(min_played, '[0-9]+(\.[0-9]+)?(:[0-9]+(\.[0-9]+)?)?')
        THEN string_split(min_played, ':')[1]::DOUBLE
            + string_split(min_played || ':0', ':')[2]::DOUBLE / 60
    END AS minutes
FROM game_details AS line
JOIN games ON games.game_id = line.game_id
WHERE game_date_est IS NOT NULL AND team_id IS NOT NULL AND player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_date_est, team_id, player_id ORDER BY line) = 1
