SELECT player_name, scoring_class, start_season, end_season, 2022 AS current_season, is_active
FROM $player_versions
