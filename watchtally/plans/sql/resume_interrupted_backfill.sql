WITH pairs AS (
    SELECT metric_date, metric_name, s.metric_name IS NOT NULL AS is_old,
        f.metric_name IS NOT NULL AS is_new, s.metric_value AS old_value,
        f.metric_value AS new_value, computed_at
    FROM stored_metric_values AS s
    FULL JOIN {calendar_metrics} AS f USING (metric_date, metric_name)
    WHERE metric_date BETWEEN DATE '2025-02-10' AND DATE '2025-04-06'
), outcomes AS (
    SELECT metric_date,
        CASE WHEN bool_or(metric_name = 'DAU' AND computed_at >= DATE '2025-03-20') THEN 'skipped'
            WHEN bool_or(is_new AND length(metric_name) > 128) THEN 'failed'
            ELSE 'published' END AS outcome
    FROM pairs GROUP BY metric_date
)
SELECT metric_date, outcome,
    count(*) FILTER (outcome = 'published' AND is_new AND NOT is_old) AS inserted,
    count(*) FILTER (outcome = 'published' AND is_new AND is_old) AS updated,
    count(*) FILTER (is_old) - updated AS untouched,
    max(CASE WHEN outcome = 'published' THEN new_value ELSE old_value END)
        FILTER (metric_name = 'DAU') AS dau
FROM pairs JOIN outcomes USING (metric_date)
GROUP BY metric_date, outcome
