SELECT
    state.player_name,
    arg_min(college, seen.season) AS college,
    arg_min(country, seen.season) AS country,
    arg_min(draft_year, seen.season) AS draft_year,
    list(struct_pack(seen.season, gp, pts, reb, ast) ORDER BY seen.season) AS season_stats,
    scoring_class,
    idle_seasons AS years_since_last_season,
    state.season AS current_season,
    is_active
FROM $player_states AS state
JOIN player_seasons AS seen ON seen.player_name = state.player_name AND seen.season <= state.season
GROUP BY ALL
