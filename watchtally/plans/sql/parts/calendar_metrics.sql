-- Named metrics, with zeros for the days of the traffic period that have no events.
SELECT * FROM {named_metrics}
UNION ALL
SELECT CAST(day AS DATE), name, 0
FROM generate_series(DATE '2025-02-10', DATE '2025-04-06', INTERVAL 1 DAY) AS days(day),
    unnest(['DAU', 'processed_records', 'view_started', 'view_finished', 'conversion',
            'avg_view_time']) AS names(name)
WHERE CAST(day AS DATE) NOT IN (SELECT event_day FROM {events})
