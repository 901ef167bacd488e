SELECT user_id, min(event_day) FILTER (stored_at < DATE '2025-03-17') AS old_first_day,
    min(event_day) AS first_day, max(event_day) AS last_day,
    CASE WHEN old_first_day IS NULL THEN 'new' WHEN first_day < old_first_day THEN 'moved'
        ELSE 'same' END AS outcome
FROM {events}
GROUP BY user_id
