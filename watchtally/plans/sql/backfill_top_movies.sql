SELECT * FROM stored_top_movies WHERE metric_date NOT BETWEEN DATE '2025-02-20' AND DATE '2025-03-20'
UNION ALL
SELECT metric_date, movie_id, view_count, TIMESTAMP '2025-04-07 03:00:00'
FROM {top_movies_daily} WHERE metric_date BETWEEN DATE '2025-02-20' AND DATE '2025-03-20'
