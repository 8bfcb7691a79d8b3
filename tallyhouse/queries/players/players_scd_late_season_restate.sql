WITH complete AS $player_versions,
without_2015 AS (
    WITH player_seasons AS (SELECT * FROM player_seasons WHERE season <> 2015)
    SELECT * FROM $player_versions
)
SELECT *, 'removed' AS change FROM (FROM without_2015 EXCEPT FROM complete)
UNION ALL
SELECT *, 'added' AS change FROM (FROM complete EXCEPT FROM without_2015)
