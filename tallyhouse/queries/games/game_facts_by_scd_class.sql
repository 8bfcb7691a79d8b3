SELECT
    season,
    coalesce(scoring_class, 'unknown') AS scoring_class,
    is_active,
    count(*) AS lines,
    count(DISTINCT player_id) AS players,
    sum(coalesce(pts, 0))::BIGINT AS pts
FROM $winning_lines AS facts
LEFT JOIN $player_states AS states USING (player_name, season)
GROUP BY ALL
