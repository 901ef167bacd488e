WITH history AS (SELECT * FROM raw_events WHERE stored_at < DATE '2025-03-17'),
    arrived AS (SELECT * FROM raw_events WHERE stored_at < DATE '2025-03-18'),
    batch AS (SELECT * FROM {events} WHERE CAST(stored_at AS DATE) = DATE '2025-03-17'),
    before AS (WITH raw_events AS (SELECT * FROM history) SELECT * FROM {retention_cohorts}),
    afterwards AS (WITH raw_events AS (SELECT * FROM arrived) SELECT * FROM {retention_cohorts})
SELECT 'day' AS family, event_day AS metric_date, count(*) AS changes FROM batch GROUP BY ALL
UNION ALL
SELECT 'top', event_day, count(DISTINCT movie_id)
FROM batch WHERE event_type = 'VIEW_STARTED' AND movie_id <> '' GROUP BY ALL
UNION ALL
SELECT 'retention', cohort_date, count(*)
FROM before FULL JOIN afterwards USING (cohort_date, days_since)
WHERE before.returning_users IS DISTINCT FROM afterwards.returning_users
GROUP BY ALL
