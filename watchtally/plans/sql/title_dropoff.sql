WITH playbacks AS (
    SELECT movie_id, greatest(max(progress_seconds), 0) // 300 * 300 AS mark_seconds,
        bool_or(event_type = 'VIEW_FINISHED') AS finished
    FROM {playback_events} GROUP BY user_id, session_id, movie_id
)
SELECT movie_id, mark_seconds, count(*) AS ended, count(*) FILTER (NOT finished) AS abandoned,
    CAST(sum(ended) OVER (PARTITION BY movie_id ORDER BY mark_seconds DESC) AS BIGINT) AS reached,
    sum(ended) OVER (PARTITION BY movie_id ORDER BY mark_seconds DESC)
        / sum(ended) OVER (PARTITION BY movie_id) AS share_reached
FROM playbacks
GROUP BY movie_id, mark_seconds
