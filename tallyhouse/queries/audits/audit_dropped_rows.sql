WITH outcomes AS (
    SELECT
        'web_events' AS table_name,
        CASE
            WHEN event_time IS NULL THEN 'no_time'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN device_id IS NULL THEN 'no_device'
            WHEN device_id NOT IN (SELECT device_id FROM devices) THEN 'unknown_device'
            ELSE 'usable'
        END AS outcome
    FROM web_events
    UNION ALL
    SELECT
        'game_details',
        CASE
            WHEN game_id NOT IN (SELECT game_id FROM games) THEN 'unknown_game'
            WHEN game_id IN (SELECT game_id FROM games WHERE game_date_est IS NULL) THEN 'no_date'
            WHEN team_id IS NULL THEN 'no_team'
            WHEN player_id IS NULL THEN 'no_player'
            ELSE 'usable'
        END
    FROM game_details
)
SELECT
    table_name,
    outcome,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM outcomes
GROUP BY table_name, outcome
