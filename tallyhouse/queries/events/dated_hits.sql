-- The rows that have an event time, with their day and month and whether they arrived late.
SELECT
    *,
    event_time::DATE AS date,
    date_trunc('month', event_time)::DATE AS month_start,
    received_at::DATE > event_time::DATE AS is_late
FROM web_events
WHERE event_time IS NOT NULL
