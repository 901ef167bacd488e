SELECT *, CAST(epoch_ms(timestamp_ms) AS DATE) AS event_day FROM raw_events
