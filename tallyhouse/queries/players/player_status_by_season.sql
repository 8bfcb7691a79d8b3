WITH states AS $player_states
SELECT
    now.season,
    CASE (earlier.is_active::INT * 2 + now.is_active::INT)
        WHEN 3 THEN 'continuing' WHEN 2 THEN 'retired' WHEN 1 THEN 'returned'
        WHEN 0 THEN 'stayed_retired' ELSE 'new' END AS status,
    count(*) AS players
FROM states AS now
LEFT JOIN states AS earlier
    ON earlier.player_name = now.player_name AND earlier.season = now.season - 1
GROUP BY ALL
