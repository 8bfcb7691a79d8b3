SELECT * REPLACE (1976 AS current_year) FROM $actors_scd_backfill
