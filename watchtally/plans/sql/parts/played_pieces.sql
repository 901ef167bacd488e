WITH steps AS (
    SELECT *, lead(timestamp_ms) OVER (
        PARTITION BY user_id, session_id, movie_id ORDER BY timestamp_ms, stage) AS next_ms
    FROM (SELECT DISTINCT * EXCLUDE (progress_seconds) FROM {playback_events})
), stretches AS (
    SELECT *, unnest(list_distinct([
        CAST(epoch_ms(timestamp_ms) AS DATE), CAST(epoch_ms(next_ms - 1) AS DATE)])) AS metric_date
    FROM steps
    WHERE event_type IN ('VIEW_STARTED', 'VIEW_RESUMED') AND next_ms - timestamp_ms BETWEEN 1 AND 21600000
)
SELECT metric_date, user_id, movie_id,
    greatest(timestamp_ms, epoch_ms(metric_date)) AS from_ms,
    least(next_ms, epoch_ms(metric_date + 1)) AS until_ms
FROM stretches
