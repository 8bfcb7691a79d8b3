-- Each day's hits per active user in ascending order, from which the quantiles are estimated.
SELECT date, list(hits ORDER BY hits) AS hits
FROM (SELECT date, user_id, count(*) AS hits FROM $user_hits GROUP BY ALL)
GROUP BY date
