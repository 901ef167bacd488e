WITH days AS {user_days}
SELECT cohort_date, CAST(event_day - cohort_date AS INT) AS days_since, cohort_size,
    count(*) AS returning_users, count(*) / cohort_size AS retention
FROM days
JOIN (SELECT cohort_date, count(DISTINCT user_id) AS cohort_size FROM days GROUP BY ALL) USING (cohort_date)
WHERE event_day - cohort_date <= 7
GROUP BY cohort_date, event_day, cohort_size
