SELECT
    player_name, entry.season, gp, pts, reb, ast, scoring_class,
    idle_seasons AS years_since_last_season,
    state.season AS current_season
FROM player_seasons AS entry
JOIN $player_states AS state USING (player_name)
WHERE state.season = 2022 AND entry.season <= 2022
