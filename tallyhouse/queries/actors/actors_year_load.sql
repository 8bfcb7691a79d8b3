SELECT * FROM $actors_snapshots_backfill WHERE current_year = 1976
