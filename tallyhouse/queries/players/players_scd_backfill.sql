SELECT
    player_name, scoring_class, start_season,
    least(end_season, 2021) AS end_season,
    2021 AS current_season,
    is_active
FROM $player_versions
WHERE start_season <= 2021
