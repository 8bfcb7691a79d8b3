WITH versions AS (
    SELECT *, start_date = min(start_date) OVER (PARTITION BY actor) AS is_first
    FROM $actors_scd_backfill
)
SELECT
    year::INT AS current_year,
    count(*) FILTER (start_date = year AND is_first) AS new_actors,
    count(*) FILTER (start_date = year AND NOT is_first) AS changed_actors,
    count(*) FILTER (start_date < year AND end_date >= year) AS unchanged_actors,
    count(actor) AS versions
FROM range(1971, 1977) AS years (year)
LEFT JOIN versions ON start_date <= year
GROUP BY year
