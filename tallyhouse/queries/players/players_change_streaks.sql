WITH states AS $player_states,
versions AS (
    SELECT *, rank() OVER (PARTITION BY player_name ORDER BY start_season) - 1 AS versions_before
    FROM $player_versions
)
SELECT
    now.player_name,
    now.season AS current_season,
    now.scoring_class,
    earlier.scoring_class AS previous_scoring_class,
    now.is_active,
    earlier.is_active AS previous_is_active,
    (now.season = start_season AND versions_before > 0)::INT AS change_indicator,
    versions_before AS streak_indicator
FROM states AS now
JOIN versions
    ON versions.player_name = now.player_name AND now.season BETWEEN start_season AND end_season
LEFT JOIN states AS earlier
    ON earlier.player_name = now.player_name AND earlier.season = now.season - 1
