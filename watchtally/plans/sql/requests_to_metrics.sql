WITH raw_events AS (
    SELECT * FROM {judged_requests}
    WHERE reason IS NULL AND progress_seconds BETWEEN -2147483648 AND 2147483647
        AND timestamp_ms <= 253402300799999
)
SELECT * FROM {metrics_published}
