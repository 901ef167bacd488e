SELECT user_id, event_day, min(event_day) OVER (PARTITION BY user_id) AS cohort_date
FROM (SELECT DISTINCT user_id, event_day FROM {events})
