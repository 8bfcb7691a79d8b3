WITH states AS $player_states,
moves AS (
    SELECT
        now.season,
        earlier.scoring_class AS from_class,
        now.scoring_class AS to_class,
        count(*) AS players
    FROM states AS now
    JOIN states AS earlier
        ON earlier.player_name = now.player_name AND earlier.season = now.season - 1
    WHERE now.is_active
    GROUP BY ALL
)
SELECT *, players / sum(players) OVER (PARTITION BY season, from_class) AS share FROM moves
