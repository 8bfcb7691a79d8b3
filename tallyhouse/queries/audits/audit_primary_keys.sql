WITH keys (table_name, parts) AS (
    SELECT 'player_seasons', [player_name, season::VARCHAR] FROM player_seasons
    UNION ALL SELECT 'actor_films', [actor, filmid] FROM actor_films
    UNION ALL SELECT 'games', [game_id::VARCHAR] FROM games
    UNION ALL SELECT 'game_details', [game_id, team_id, player_id]::VARCHAR[] FROM game_details
    UNION ALL SELECT 'devices', [device_id::VARCHAR] FROM devices
    UNION ALL
    SELECT 'web_events', [user_id::VARCHAR, host, url, event_time::VARCHAR] FROM web_events
    UNION ALL
    SELECT 'fct_game_details', [game_date_est::VARCHAR, team_id::VARCHAR, player_id::VARCHAR]
    FROM (SELECT DISTINCT game_id, team_id, player_id FROM game_details)
    JOIN games USING (game_id)
),
copies AS (
    SELECT table_name, list_count(parts) < len(parts) AS has_null, count(*) AS n
    FROM keys
    GROUP BY table_name, parts
)
SELECT
    table_name,
    sum(coalesce(n, 0))::BIGINT AS row_count,
    sum(if(has_null, n, 0))::BIGINT AS null_key_rows,
    count(*) FILTER (NOT has_null AND n > 1) AS repeated_keys,
    sum(if(NOT has_null, n - 1, 0))::BIGINT AS surplus_rows
FROM unnest([
    'player_seasons', 'actor_films', 'games', 'game_details', 'devices', 'web_events',
    'fct_game_details'
]) AS audited (table_name)
LEFT JOIN copies USING (table_name)
GROUP BY table_name
