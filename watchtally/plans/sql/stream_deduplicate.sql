SELECT * EXCLUDE (event_day) FROM {distinct_events}
