SELECT metric_date, metric_name, s.metric_value AS stored_value, f.metric_value AS fresh_value,
    CAST(CAST(f.metric_value AS DECIMAL(19, 6)) - s.metric_value AS DECIMAL(19, 6)) AS difference,
    CASE WHEN s.metric_name IS NULL THEN 'missing' WHEN f.metric_name IS NULL THEN 'stale'
        WHEN s.metric_value = f.metric_value THEN 'same' ELSE 'changed' END AS verdict
FROM stored_metric_values AS s
FULL JOIN {named_metrics} AS f USING (metric_date, metric_name)
