-- Each player's class and activity in every season from their first through 2022.
WITH careers AS (
    SELECT player_name, unnest(range(min(season), 2023))::INT AS season
    FROM player_seasons
    GROUP BY player_name
)
SELECT
    careers.player_name,
    careers.season,
    CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average'
        ELSE 'bad' END AS scoring_class,
    careers.season = latest.season AS is_active,
    careers.season - latest.season AS idle_seasons
FROM careers
ASOF JOIN player_seasons AS latest
    ON careers.player_name = latest.player_name AND careers.season >= latest.season
