SELECT
    player_name,
    max(season) AS latest_season,
    max(max(season)) OVER () - max(season) AS seasons_behind
FROM player_seasons
GROUP BY player_name
