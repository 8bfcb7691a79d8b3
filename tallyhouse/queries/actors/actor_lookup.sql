SELECT *
FROM actor_films
WHERE actor = (
    SELECT actor FROM actor_films GROUP BY actor ORDER BY count(DISTINCT filmid) DESC, actor LIMIT 1
)
