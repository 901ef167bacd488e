WITH positions AS (
    SELECT group_name, partition_id, coalesce(next_offset, 0) AS next_offset
    FROM (
        SELECT partition_id,
            unnest((SELECT list(DISTINCT group_name) FROM consumer_offsets)) AS group_name
        FROM (SELECT partition_id FROM topic_messages UNION SELECT partition_id FROM consumer_offsets)
    )
    LEFT JOIN consumer_offsets USING (group_name, partition_id)
)
SELECT group_name, o.partition_id, next_offset, count(message_offset) AS unread,
    max(message_offset) AS last_unread_offset, min(message_time) AS earliest_unread_time
FROM positions AS o
LEFT JOIN topic_messages AS m ON m.partition_id = o.partition_id AND message_offset >= next_offset
GROUP BY group_name, o.partition_id, next_offset
