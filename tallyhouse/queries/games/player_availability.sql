SELECT
    player_id,
    count(*) AS games_listed,
    count(*) FILTER (comment_text LIKE '%DNP%') AS did_not_play,
    count(*) FILTER (comment_text LIKE '%DND%') AS did_not_dress,
    count(*) FILTER (comment_text LIKE '%NWT%') AS not_with_team,
    count(*) FILTER (regexp_matches(comment_text, 'DNP|DND|NWT')) / count(*) AS missed_share
FROM $winning_lines
GROUP BY player_id
