WITH steps AS (
    SELECT event_type, lag(event_type, 1, 'BEGIN') OVER playback AS previous_type,
        progress_seconds < lag(progress_seconds) OVER playback AS falls,
        lead(event_type) OVER playback IS NULL AS is_last
    FROM (SELECT DISTINCT * FROM {playback_events})
    WINDOW playback AS (
        PARTITION BY user_id, session_id, movie_id ORDER BY timestamp_ms, stage, progress_seconds)
), moves(from_type, to_type, falls) AS (
    SELECT previous_type, event_type, falls FROM steps
    UNION ALL SELECT event_type, 'END', false FROM steps WHERE is_last
)
SELECT from_type, to_type, count(*) AS transitions, count(*) FILTER (falls) AS backward,
    transitions / sum(transitions) OVER (PARTITION BY from_type) AS share
FROM moves
GROUP BY from_type, to_type
