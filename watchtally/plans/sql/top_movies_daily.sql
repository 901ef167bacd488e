SELECT metric_date,
    CAST(row_number() OVER (PARTITION BY metric_date ORDER BY view_count DESC, movie_id) AS INT) AS place,
    movie_id, view_count
FROM (
    SELECT event_day AS metric_date, movie_id, count(*) AS view_count
    FROM {events} WHERE event_type = 'VIEW_STARTED' AND movie_id <> '' GROUP BY ALL
)
QUALIFY place <= 10
