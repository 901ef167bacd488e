WITH users AS (
    SELECT min(event_day) = DATE '2025-03-12' AS is_member,
        coalesce(min(event_day) FILTER (stored_at < DATE '2025-03-14') = DATE '2025-03-12', false)
            AS was_member
    FROM {events} GROUP BY user_id
)
SELECT *,
    (SELECT count(*) FROM users WHERE is_member AND NOT was_member) AS cohort_gained,
    (SELECT count(*) FROM users WHERE was_member AND NOT is_member) AS cohort_lost
FROM {retention_cohorts}
WHERE cohort_date = DATE '2025-03-12'
