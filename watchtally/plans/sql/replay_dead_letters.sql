WITH mended AS (
    SELECT partition_id, message_offset,
        (CASE WHEN try(json_array_length(message_value)) = 1
            THEN regexp_extract(message_value, '(?s)\[(.*)\]', 1) ELSE message_value END)
            .regexp_replace('("(?:timestamp_ms|progress_seconds)"\s*:\s*)"(-?\d+)"', '\1\2', 'g')
            .regexp_replace('("timestamp_ms"\s*:\s*\d{13})\d{3}(\s*[,}])', '\1\2', 'g')
            .regexp_replace('("progress_seconds"\s*:\s*\d+)\.\d+(\s*[,}])', '\1\2', 'g')
            AS message_value
    FROM {quarantine_messages}
)
SELECT * FROM (WITH topic_messages AS (SELECT * FROM mended) SELECT * FROM {decode_messages})
