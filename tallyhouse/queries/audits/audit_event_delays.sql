WITH arrivals AS (
    SELECT date, greatest(received_at::DATE - date, 0)::INT AS delay_days, count(*) AS row_count
    FROM $dated_hits
    GROUP BY ALL
)
SELECT
    this.*,
    sum(other.row_count) FILTER (other.delay_days <= this.delay_days) / sum(other.row_count)
        AS share_arrived
FROM arrivals AS this
JOIN arrivals AS other ON other.date = this.date
GROUP BY ALL
