SELECT * FROM {retention_cohorts} WHERE cohort_date = DATE '2025-03-12'
