SELECT * FROM {events} WHERE event_id = 'canary-0007'
