SELECT received_day, outcome, requests,
    requests / sum(requests) OVER (PARTITION BY received_day) AS share, first_request_id
FROM (
    SELECT CAST(received_at AS DATE) AS received_day, coalesce(reason, 'accepted') AS outcome,
        count(*) AS requests, min(request_id) AS first_request_id
    FROM {judged_requests} GROUP BY ALL
)
