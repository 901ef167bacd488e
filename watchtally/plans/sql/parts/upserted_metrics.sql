-- The published table after upserting the rows of a relation named fresh.
SELECT *, TIMESTAMP '2025-04-07 03:00:00' AS computed_at FROM fresh
UNION ALL
SELECT * FROM stored_metric_values ANTI JOIN fresh USING (metric_date, metric_name)
