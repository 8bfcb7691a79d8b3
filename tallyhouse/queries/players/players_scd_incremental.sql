WITH stored AS $players_scd_backfill,
open_in_2022 AS (
    SELECT
        now.player_name,
        now.scoring_class,
        coalesce(stored.start_season, 2022) AS start_season,
        2022 AS end_season,
        2022 AS current_season,
        now.is_active
    FROM $player_states AS now
    LEFT JOIN stored
        ON stored.player_name = now.player_name
        AND stored.is_active = now.is_active
        AND stored.end_season = 2021
    WHERE now.season = 2022
)
SELECT * FROM open_in_2022
UNION ALL
SELECT * REPLACE (2022 AS current_season)
FROM stored ANTI JOIN open_in_2022 USING (player_name, start_season)
