-- Every closed inactive version ends in a comeback.
SELECT
    pause.actor,
    start_date - 1 AS last_year,
    year AS comeback_year,
    end_date - start_date + 1 AS idle_years,
    pause.quality_class AS class_before,
    back.quality_class AS class_after,
    latest_films AS comeback_films
FROM $actors_scd_backfill AS pause
JOIN $actor_states AS back ON back.actor = pause.actor AND year = end_date + 1
WHERE NOT pause.is_active
