WITH best AS (
    SELECT movie_id, event_day AS best_day FROM {events} WHERE event_type = 'VIEW_STARTED'
    GROUP BY movie_id, event_day
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, event_day) = 1
)
SELECT movie_id, count(*) FILTER (event_type = 'VIEW_STARTED') AS view_count,
    count(*) FILTER (event_type = 'VIEW_FINISHED') AS finishes,
    count(DISTINCT user_id) FILTER (event_type = 'VIEW_STARTED') AS viewers,
    count(DISTINCT user_id) FILTER (event_type = 'LIKED') AS likers,
    coalesce(finishes / nullif(view_count, 0), 0) AS conversion,
    coalesce(avg(progress_seconds) FILTER (event_type = 'VIEW_FINISHED'), 0) AS avg_view_time,
    coalesce(view_count / nullif(sum(view_count) OVER (), 0), 0) AS view_share,
    best_day
FROM raw_events LEFT JOIN best USING (movie_id)
WHERE movie_id <> ''
GROUP BY movie_id, best_day
