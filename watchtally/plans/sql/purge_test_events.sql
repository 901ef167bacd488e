SELECT event_day, count(*) FILTER (is_test) AS deleted, count(*) FILTER (NOT is_test) AS remaining,
    count(DISTINCT user_id) FILTER (NOT is_test) AS users_remaining
FROM (SELECT *, starts_with(event_id, 'test_event_') AS is_test FROM {events})
GROUP BY event_day
