SELECT start_position, count(*) AS row_count, min(game_id) AS first_game_id
FROM game_details
WHERE start_position NOT IN ('F', 'C', 'G')
GROUP BY start_position
