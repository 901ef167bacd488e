WITH days AS {user_days}
SELECT coalesce(today.event_day, yesterday.event_day + 1) AS metric_date,
    count(today.user_id) AS dau,
    count(*) FILTER (today.event_day = today.cohort_date) AS new_users,
    count(*) FILTER (today.user_id = yesterday.user_id) AS retained_users,
    count(*) FILTER (today.event_day > today.cohort_date AND yesterday.user_id IS NULL) AS revived_users,
    count(*) FILTER (today.user_id IS NULL) AS lapsed_users
FROM days AS today
FULL JOIN days AS yesterday
    ON yesterday.user_id = today.user_id AND yesterday.event_day + 1 = today.event_day
GROUP BY metric_date
