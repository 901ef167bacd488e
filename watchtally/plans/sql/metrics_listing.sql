SELECT row_number() OVER (ORDER BY metric_date DESC, metric_name) AS place, *
FROM stored_metric_values
