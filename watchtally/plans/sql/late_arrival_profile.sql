WITH arrivals AS (
    SELECT event_day, user_id, CAST(greatest(CAST(stored_at AS DATE) - event_day, 0) AS INT) AS days_late
    FROM {events}
)
SELECT event_day, waited.days_late,
    count(*) FILTER (a.days_late = waited.days_late) AS row_count,
    count(*) FILTER (a.days_late <= waited.days_late) AS rows_so_far,
    count(DISTINCT user_id) FILTER (a.days_late <= waited.days_late) AS dau_so_far,
    rows_so_far / count(*) AS completeness
FROM (SELECT DISTINCT event_day, days_late FROM arrivals) AS waited
JOIN arrivals AS a USING (event_day)
GROUP BY event_day, waited.days_late
