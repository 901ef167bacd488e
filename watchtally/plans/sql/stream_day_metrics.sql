WITH raw_events AS (SELECT * EXCLUDE (event_day) FROM {decode_messages})
SELECT * FROM {day_metrics}
