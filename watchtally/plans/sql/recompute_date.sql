WITH fresh AS (
    SELECT * FROM {calendar_metrics} WHERE metric_date = DATE '2025-03-12'
    QUALIFY max(length(metric_name)) OVER () <= 128
)
SELECT * FROM {upserted_metrics}
