SELECT metric_date, processed_records, view_started, conversion, movie_id
FROM {day_metrics}
LEFT JOIN (SELECT * FROM {top_movies_daily} WHERE place = 1) USING (metric_date)
