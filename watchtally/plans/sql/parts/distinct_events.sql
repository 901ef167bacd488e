SELECT DISTINCT * EXCLUDE (stored_at) FROM {events}
