SELECT
    player_name, college, country, draft_year,
    min(season) AS start_season,
    max(season) AS end_season
FROM (
    SELECT *, season - rank() OVER same_values AS island
    FROM player_seasons
    WHERE season <= 2022
    WINDOW same_values AS (PARTITION BY player_name, college, country, draft_year ORDER BY season)
)
GROUP BY player_name, college, country, draft_year, island
