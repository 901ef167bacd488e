SELECT request_id, given_id,
    coalesce(
        time_text[1:19] || CASE WHEN time_text[-1] = 'Z' OR time_text[-5:] = '00:00' THEN 'Z'
            ELSE time_text[-6:] END,
        strftime(received_at, '%Y-%m-%dT%H:%M:%SZ')) AS timestamp_utc,
    CAST(json_object('event_id', event_id, 'status', 'accepted', 'timestamp_utc', timestamp_utc)
        AS VARCHAR) AS receipt
FROM {judged_requests}
WHERE reason IS NULL
