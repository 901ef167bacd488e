SELECT * EXCLUDE (stored_at) FROM {events}
