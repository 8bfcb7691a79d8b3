-- For an outer row with the `ages` of its active days: the 32 digits at lag 0 and at lag 1.
SELECT
    lag_days,
    array_to_string(
        [(age <= 30 AND age IN ages)::INT FOR age IN range(lag_days, lag_days + 32)], ''
    ) AS digits
FROM (VALUES (0), (1)) AS lags (lag_days)
