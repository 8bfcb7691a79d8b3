-- Each actor's class and activity in every year from their first through 1976.
WITH film_years AS (
    SELECT actor, film_year, avg(rating::DOUBLE) AS mean, count(*) AS films
    FROM (SELECT DISTINCT * FROM actor_films WHERE film_year <= 1976)
    GROUP BY ALL
),
careers AS (
    SELECT actor, unnest(range(min(film_year), 1977))::INT AS year FROM film_years GROUP BY actor
)
SELECT
    careers.actor,
    year,
    CASE WHEN mean > 8 THEN 'star' WHEN mean > 7 THEN 'good' WHEN mean > 6 THEN 'average'
        ELSE 'bad' END AS quality_class,
    year = film_year AS is_active,
    films AS latest_films
FROM careers
ASOF JOIN film_years ON careers.actor = film_years.actor AND year >= film_year
