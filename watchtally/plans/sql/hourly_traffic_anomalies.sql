WITH hours AS (
    SELECT CAST(h AS DATE) AS metric_date, CAST(hour(h) AS INT) AS hour_of_day, count(user_id) AS records
    FROM range(TIMESTAMP '2025-02-10', TIMESTAMP '2025-04-07', INTERVAL 1 HOUR) AS all_hours(h)
    LEFT JOIN raw_events ON date_trunc('hour', epoch_ms(timestamp_ms)) = h
    GROUP BY h
), compared AS (
    SELECT *, quantile_disc(records, 0.5) OVER (
        PARTITION BY hour_of_day ORDER BY metric_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
    FROM hours
)
SELECT *, CASE WHEN records < 10 AND baseline < 10 THEN 'quiet' WHEN records < baseline / 2 THEN 'drop'
    WHEN records > baseline * 2 THEN 'spike' ELSE 'normal' END AS verdict
FROM compared
WHERE metric_date >= DATE '2025-02-17'
