SELECT event_day, CAST(year(event_day) * 100 + month(event_day) AS INT) AS month_key,
    count(*) AS row_count, count(DISTINCT user_id) AS users,
    min(event_date) AS first_event, max(event_date) AS last_event,
    CAST(sum(progress_seconds) AS BIGINT) AS progress_sum
FROM (SELECT *, epoch_ms(timestamp_ms - (timestamp_ms % 1000 + 1000) % 1000) AS event_date FROM {events})
GROUP BY event_day
