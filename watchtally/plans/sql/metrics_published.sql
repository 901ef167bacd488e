SELECT * FROM {named_metrics}
QUALIFY max(length(metric_name)) OVER (PARTITION BY metric_date) <= 128
