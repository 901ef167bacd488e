WITH earlier AS {metrics_published},
remaining AS (
    SELECT * FROM raw_events WHERE NOT starts_with(event_id, 'test_event_')
), emptied AS (
    SELECT event_day FROM {events} GROUP BY ALL HAVING bool_and(starts_with(event_id, 'test_event_'))
), later AS (
    WITH raw_events AS (SELECT * FROM remaining)
    SELECT * FROM {metrics_published}
    UNION ALL
    SELECT event_day, unnest(['DAU', 'processed_records', 'view_started', 'view_finished',
                              'conversion', 'avg_view_time']), 0
    FROM emptied
)
SELECT metric_date, metric_name, earlier.metric_value AS old_value,
    coalesce(later.metric_value, earlier.metric_value) AS metric_value,
    later.metric_value IS NULL AS stale
FROM earlier FULL JOIN later USING (metric_date, metric_name)
