WITH rebuilt AS $player_versions,
merged AS (
    SELECT player_name, scoring_class, is_active, start_season, end_season
    FROM $players_scd_incremental
)
SELECT *, 'removed' AS change FROM (FROM merged EXCEPT FROM rebuilt)
UNION ALL
SELECT *, 'added' AS change FROM (FROM rebuilt EXCEPT FROM merged)
