SELECT
    'players' AS table_name,
    player_name AS entity,
    current_season AS period,
    season_stats,
    NULL AS films,
    scoring_class AS class_label,
    is_active
FROM $players_snapshots_backfill
WHERE player_name = (
    SELECT player_name FROM player_seasons WHERE season <= 2022
    GROUP BY player_name ORDER BY count(*) DESC, player_name LIMIT 1
)
UNION ALL
SELECT 'actors', actor, current_year, NULL, films, quality_class, is_active
FROM $actors_snapshots_backfill
WHERE actor = (
    SELECT actor FROM actor_films WHERE film_year <= 1976
    GROUP BY actor ORDER BY count(DISTINCT filmid) DESC, actor LIMIT 1
)
