SELECT *, CASE WHEN json_valid(message_value)
    THEN CASE WHEN json_type(message_value) = 'OBJECT' THEN message_value END END AS j
FROM topic_messages
