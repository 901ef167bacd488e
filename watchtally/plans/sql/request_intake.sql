SELECT request_id,
    CASE WHEN reason IS NULL THEN 200 WHEN reason = 'kafka produce failed' THEN 500 ELSE 400 END AS status,
    reason,
    CASE WHEN reason IS NULL THEN event_id END AS event_id
FROM {judged_requests}
