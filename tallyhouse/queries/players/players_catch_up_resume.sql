SELECT
    current_season,
    count(*) AS players,
    count(*) FILTER (is_active) AS active_players,
    count(*) FILTER (season_stats[1].season = current_season) AS new_players,
    count(*) FILTER (season_stats[-1].pts > 20) AS star_players,
    sum(len(season_stats))::BIGINT AS history_entries
FROM $players_snapshots_backfill
GROUP BY current_season
