WITH arrivals AS (
    SELECT * EXCLUDE (stored_at), min(stored_at) AS arrival FROM raw_events GROUP BY ALL
), delays AS (
    SELECT CAST(arrival AS DATE) AS stored_day,
        CAST(floor(epoch_us(arrival) / 1000) AS BIGINT) - timestamp_ms AS delay,
        timestamp_ms > 0 AND delay >= 0 AS is_timed
    FROM arrivals
), days AS (
    SELECT stored_day, count(*) FILTER (NOT is_timed) AS bad_clock,
        count(*) FILTER (is_timed) AS measured,
        count(*) FILTER (is_timed AND delay <= 5000) AS on_time,
        list(delay ORDER BY delay) FILTER (is_timed) AS sorted
    FROM delays GROUP BY ALL
)
SELECT stored_day, bad_clock, measured, on_time, on_time / nullif(measured, 0) AS on_time_share,
    sorted[(measured * 50 + 99) // 100] AS p50_ms,
    sorted[(measured * 95 + 99) // 100] AS p95_ms,
    sorted[(measured * 99 + 99) // 100] AS p99_ms
FROM days
