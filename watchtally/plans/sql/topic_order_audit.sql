SELECT message_key, count(*) AS messages, count(DISTINCT partition_id) AS partition_count,
    count(*) FILTER (lag_us > 0) AS out_of_order,
    coalesce(max(lag_us // 1000) FILTER (lag_us > 0), 0) AS max_lag_ms
FROM (
    SELECT *, max(epoch_us(message_time)) OVER (
        PARTITION BY message_key, partition_id ORDER BY message_offset) - epoch_us(message_time) AS lag_us
    FROM topic_messages WHERE message_key IS NOT NULL
)
GROUP BY message_key
