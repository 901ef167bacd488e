WITH wide AS (
    SELECT metric_date,
        max(metric_value) FILTER (metric_name = 'DAU') AS dau,
        max(metric_value) FILTER (metric_name = 'avg_view_time') AS avg_view_time,
        max(metric_value) FILTER (metric_name = 'conversion') AS conversion,
        max(metric_value) FILTER (metric_name = 'retention_D1') AS retention_d1,
        max(metric_value) FILTER (metric_name = 'retention_D7') AS retention_d7
    FROM stored_metric_values GROUP BY metric_date
), leaders AS (
    SELECT metric_date, substr(metric_name, 17) AS top_title, metric_value AS top_views
    FROM stored_metric_values
    WHERE starts_with(metric_name, 'top_movie_views:') AND metric_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY metric_date ORDER BY metric_value DESC, metric_name) = 1
)
SELECT wide.*, top_title, top_views,
    CAST(CAST(wide.dau AS DECIMAL(19, 6)) - earlier.dau AS DECIMAL(19, 6)) AS dau_week_change
FROM wide
LEFT JOIN leaders USING (metric_date)
LEFT JOIN wide AS earlier ON earlier.metric_date = wide.metric_date - 7
