SELECT
    state.actor,
    year AS current_year,
    list(struct_pack(film, votes, rating, filmid) ORDER BY film_year, filmid) AS films,
    quality_class,
    is_active
FROM $actor_states AS state
JOIN (SELECT DISTINCT * FROM actor_films) AS seen ON seen.actor = state.actor AND film_year <= year
GROUP BY ALL
