SELECT request_id, given_id AS event_id, count(e.event_id) AS copies,
    count(*) FILTER (e.event_type = r.event_type AND e.session_id = r.session_id
        AND e.progress_seconds = r.progress_seconds AND e.timestamp_ms <> 0) AS matching,
    CASE WHEN copies = 0 THEN 'missing' WHEN matching = 0 THEN 'altered' ELSE 'stored' END AS verdict
FROM {judged_requests} AS r
LEFT JOIN raw_events AS e ON e.event_id = given_id
WHERE reason IS NULL AND given_id IS NOT NULL
GROUP BY request_id, given_id
