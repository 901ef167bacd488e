SELECT * FROM {top_movies_daily} WHERE metric_date = DATE '2025-03-12'
