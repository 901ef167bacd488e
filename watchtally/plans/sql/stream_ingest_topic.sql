SELECT * EXCLUDE (event_day),
    epoch_ms(timestamp_ms - (timestamp_ms % 1000 + 1000) % 1000) AS event_date, event_day
FROM {decode_messages}
