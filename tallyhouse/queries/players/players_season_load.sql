SELECT * FROM $players_snapshots_backfill WHERE current_season = 2022
