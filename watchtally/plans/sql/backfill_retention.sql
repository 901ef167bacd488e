SELECT * FROM stored_retention WHERE cohort_date NOT BETWEEN DATE '2025-02-20' AND DATE '2025-03-20'
UNION ALL
SELECT *, TIMESTAMP '2025-04-07 03:00:00'
FROM {retention_cohorts} WHERE cohort_date BETWEEN DATE '2025-02-20' AND DATE '2025-03-20'
