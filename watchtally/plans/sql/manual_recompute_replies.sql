WITH calls AS (
    SELECT *, CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
        THEN try_cast(date_text AS DATE) END AS metric_date
    FROM recompute_calls
)
SELECT call_id,
    CASE WHEN coalesce(date_text, '') = '' THEN 'missing date'
        WHEN metric_date IS NULL THEN 'invalid date format' ELSE 'ok' END AS status,
    metric_date,
    CASE WHEN metric_date IS NOT NULL THEN count(user_id) END AS records,
    CASE WHEN metric_date IS NOT NULL THEN count(DISTINCT user_id) END AS dau
FROM calls LEFT JOIN {events} ON event_day = metric_date AND stored_at <= called_at
GROUP BY call_id, date_text, metric_date
