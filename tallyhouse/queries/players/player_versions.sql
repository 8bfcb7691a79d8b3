-- The maximal runs of equal state through 2022. Within a run, season minus rank is constant.
SELECT player_name, scoring_class, is_active, min(season) AS start_season, max(season) AS end_season
FROM (
    SELECT *, season - rank() OVER same_state AS island
    FROM $player_states
    WINDOW same_state AS (PARTITION BY player_name, scoring_class, is_active ORDER BY season)
)
GROUP BY player_name, scoring_class, is_active, island
