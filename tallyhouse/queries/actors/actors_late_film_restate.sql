WITH newest AS (
    SELECT actor, film_year, film, votes, rating, filmid
    FROM actor_film_updates
    QUALIFY row_number() OVER (
        PARTITION BY actor, filmid ORDER BY received_at DESC, update_id DESC
    ) = 1
),
credits AS MATERIALIZED (
    SELECT * FROM actor_films ANTI JOIN newest USING (actor, filmid)
    UNION ALL BY NAME
    SELECT * FROM newest
),
before AS MATERIALIZED (SELECT * FROM $actor_years),
after AS MATERIALIZED (WITH actor_films AS (SELECT * FROM credits) SELECT * FROM $actor_years)
SELECT *, 'removed' AS change FROM before ANTI JOIN after USING (actor, current_year)
UNION ALL
SELECT *, 'added' FROM after ANTI JOIN before USING (actor, current_year)
UNION ALL
SELECT *, 'changed'
FROM (SELECT * FROM after EXCEPT SELECT * FROM before) SEMI JOIN before USING (actor, current_year)
