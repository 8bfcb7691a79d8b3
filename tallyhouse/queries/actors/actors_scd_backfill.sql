-- Within a run of equal state, year minus rank is constant.
SELECT
    actor, quality_class, is_active,
    min(year) AS start_date,
    max(year) AS end_date,
    end_date AS current_year
FROM (
    SELECT *, year - rank() OVER same_state AS island
    FROM $actor_states
    WINDOW same_state AS (PARTITION BY actor, quality_class, is_active ORDER BY year)
)
GROUP BY actor, quality_class, is_active, island
