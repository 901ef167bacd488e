"""DataFrame-to-DataFrame transformations.

``events`` always refers to a DataFrame with the eight event fields and ``event_day``. It may be
heavily skewed towards a single user, title, session or duplicate row, so operators pre-aggregate
before shuffling and only use window partitions and arrays of bounded size, for example one entry
per calendar day or per millisecond of an hour.
"""
