SELECT cohort_date, days_since, cohort_size, returning_users, retention
FROM (
    SELECT * FROM stored_retention
    QUALIFY computed_at = max(computed_at) OVER (PARTITION BY cohort_date)
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY cohort_date, days_since
    ORDER BY cohort_size DESC, returning_users DESC, retention DESC)
