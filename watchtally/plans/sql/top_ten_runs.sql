SELECT movie_id, min(metric_date) AS first_day, max(metric_date) AS last_day,
    CAST(count(*) AS INT) AS run_days, first(place ORDER BY metric_date) AS entry_place,
    min(place) AS best_place, CAST(sum(view_count) AS BIGINT) AS view_count
FROM (
    SELECT *, metric_date - CAST(row_number() OVER (PARTITION BY movie_id ORDER BY metric_date) AS INT) AS run
    FROM {top_movies_daily}
)
GROUP BY movie_id, run
