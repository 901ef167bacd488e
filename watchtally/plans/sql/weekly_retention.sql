WITH weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', cohort_date) AS DATE) AS cohort_week,
        CAST((CAST(date_trunc('week', event_day) AS DATE) - cohort_week) // 7 AS INT) AS weeks_since
    FROM {user_days}
)
SELECT cohort_week, cell.weeks_since, count(DISTINCT user_id) AS cohort_size,
    count(DISTINCT user_id) FILTER (w.weeks_since = cell.weeks_since) AS active_users,
    count(DISTINCT user_id) FILTER (w.weeks_since >= cell.weeks_since) AS surviving_users,
    active_users / cohort_size AS retention
FROM (SELECT DISTINCT cohort_week, weeks_since FROM weeks) AS cell
JOIN weeks AS w USING (cohort_week)
GROUP BY cohort_week, cell.weeks_since
