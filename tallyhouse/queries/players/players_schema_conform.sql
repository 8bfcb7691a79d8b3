SELECT
    player_name,
    season,
    struct_pack(college, country) AS origin,
    if(is_number, try_cast(trim(draft_year, ' ') AS INT), NULL) AS draft_year,
    [struct_pack(season, gp, pts, reb, ast)] AS season_stats,
    is_number IS FALSE AS cast_failed
FROM (SELECT *, regexp_full_match(draft_year, ' *[0-9]{1,9} *') AS is_number FROM player_seasons)
