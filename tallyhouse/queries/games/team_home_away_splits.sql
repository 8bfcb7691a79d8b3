SELECT
    team_id,
    season,
    venue,
    count(DISTINCT game_id) AS games,
    sum(coalesce(pts, 0))::BIGINT AS pts,
    sum(coalesce(pts, 0)) / count(DISTINCT game_id) AS pts_per_game
FROM (
    SELECT
        *,
        unnest([
            'all', if(home_team_id IS NULL, 'unknown', if(team_id = home_team_id, 'home', 'away'))
        ]) AS venue
    FROM $winning_lines
)
GROUP BY team_id, season, venue
