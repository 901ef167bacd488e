SELECT partition_id, message_offset, message_key, message_value, cause, bad_field
FROM {judged_messages}
WHERE cause IS NOT NULL
