WITH messages AS (
    SELECT m.*, coalesce(o.next_offset, 0) AS start_offset, message_offset >= start_offset AS is_due,
        nullif(j ->> 'event_id', '') IN (SELECT event_id FROM raw_events) AS is_known
    FROM {judged_messages} AS m
    LEFT JOIN consumer_offsets AS o ON o.partition_id = m.partition_id AND group_name = 'store_loader'
)
SELECT partition_id, start_offset,
    count(*) FILTER (is_due AND cause IS NULL) AS appended,
    count(*) FILTER (is_due AND cause IS NOT NULL) AS quarantined,
    count(*) FILTER (is_due AND cause IS NULL AND is_known) AS redelivered,
    coalesce(max(message_offset + 1) FILTER (is_due), start_offset) AS next_offset
FROM messages
GROUP BY partition_id, start_offset
