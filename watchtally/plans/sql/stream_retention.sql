SELECT user_id, cohort_date,
    string_agg(event_day - cohort_date, ',' ORDER BY event_day) AS return_days,
    bool_or(event_day = cohort_date + 1) AS returned_d1, bool_or(event_day = cohort_date + 7) AS returned_d7
FROM {user_days}
WHERE event_day <= cohort_date + 7
GROUP BY user_id, cohort_date
