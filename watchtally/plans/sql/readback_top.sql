SELECT metric_date,
    CAST(row_number() OVER (PARTITION BY metric_date ORDER BY max(view_count) DESC, movie_id) AS INT) AS place,
    movie_id, max(view_count) AS view_count
FROM (
    SELECT * FROM stored_top_movies
    QUALIFY computed_at = max(computed_at) OVER (PARTITION BY metric_date)
)
GROUP BY metric_date, movie_id
QUALIFY place <= 10
