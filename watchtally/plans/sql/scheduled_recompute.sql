WITH ticks AS (
    SELECT CAST(day AS DATE) AS metric_date, day + INTERVAL '47 hours 50 minutes' AS tick
    FROM generate_series(DATE '2025-02-10', DATE '2025-04-05', INTERVAL 1 DAY) AS days(day)
), figures AS (
    SELECT metric_date,
        count(DISTINCT user_id) AS dau,
        coalesce(avg(progress_seconds) FILTER (event_type = 'VIEW_FINISHED'), 0) AS avg_view_time,
        count(*) FILTER (event_type = 'VIEW_STARTED') AS view_started,
        count(*) FILTER (event_type = 'VIEW_FINISHED') AS view_finished,
        coalesce(view_finished / nullif(view_started, 0), 0) AS conversion,
        count(user_id) AS processed_records
    FROM ticks LEFT JOIN {events} ON event_day = metric_date AND stored_at <= tick
    GROUP BY metric_date
), members AS (
    SELECT metric_date, user_id, bool_or(event_day = metric_date + 1) AS is_back
    FROM ticks JOIN {events} ON stored_at <= tick
    GROUP BY metric_date, user_id
    HAVING min(event_day) = metric_date
)
SELECT *,
    (SELECT count(*) FROM members AS m WHERE m.metric_date = f.metric_date) AS cohort_size,
    (SELECT count(*) FROM members AS m WHERE m.metric_date = f.metric_date AND is_back) AS d1_users
FROM figures AS f
