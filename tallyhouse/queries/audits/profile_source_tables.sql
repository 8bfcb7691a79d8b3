SELECT
    'player_seasons' AS table_name,
    'season' AS column_name,
    count(*) AS row_count,
    count(*) - count(season) AS null_count,
    min(season)::VARCHAR AS min_value,
    max(season)::VARCHAR AS max_value
FROM player_seasons
UNION ALL
SELECT 'actor_films', 'film_year', count(*), count(*) - count(film_year),
    min(film_year)::VARCHAR, max(film_year)::VARCHAR
FROM actor_films
UNION ALL
SELECT 'games', 'game_date_est', count(*), count(*) - count(game_date_est),
    min(game_date_est)::VARCHAR, max(game_date_est)::VARCHAR
FROM games
UNION ALL
SELECT 'game_details', 'game_id', count(*), count(*) - count(game_id),
    min(game_id)::VARCHAR, max(game_id)::VARCHAR
FROM game_details
UNION ALL
SELECT 'devices', 'device_id', count(*), count(*) - count(device_id),
    min(device_id)::VARCHAR, max(device_id)::VARCHAR
FROM devices
UNION ALL
SELECT 'web_events', 'user_id', count(*), count(*) - count(user_id),
    min(user_id)::VARCHAR, max(user_id)::VARCHAR
FROM web_events
UNION ALL
SELECT 'web_events', 'event_time', count(*), count(*) - count(event_time),
    strftime(min(event_time), '%Y-%m-%d %H:%M:%S.%f'),
    strftime(max(event_time), '%Y-%m-%d %H:%M:%S.%f')
FROM web_events
