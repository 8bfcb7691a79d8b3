-- Every snapshot row with the bounds of the version around it.
SELECT snapshot.*, start_date, end_date
FROM $actors_snapshots_backfill AS snapshot
JOIN $actors_scd_backfill AS version
    ON version.actor = snapshot.actor AND snapshot.current_year BETWEEN start_date AND end_date
