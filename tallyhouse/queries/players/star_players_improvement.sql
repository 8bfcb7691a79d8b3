SELECT player_name, latest::DOUBLE / if(earliest = 0, 1, earliest::DOUBLE) AS improved_player
FROM (
    SELECT player_name, arg_min_null(pts, season) AS earliest, arg_max_null(pts, season) AS latest
    FROM player_seasons
    WHERE season <= 2001
    GROUP BY player_name
)
WHERE latest > 20
ORDER BY improved_player DESC NULLS FIRST
