"""Default dates and ids for query parameters."""

from datetime import date, datetime

# Logical run time of recomputes, written as their ``computed_at``.
RUN_TIME = datetime(2025, 4, 7, 3)

FIRST_DAY = date(2025, 2, 10)
LAST_DAY = date(2025, 4, 6)

RECOMPUTE_DAY = date(2025, 3, 12)
# The first-seen table covers events stored before this day.
FIRST_SEEN_CUTOFF = date(2025, 3, 14)
BACKFILL_FIRST = date(2025, 2, 20)
BACKFILL_LAST = date(2025, 3, 20)
INTERRUPTED_RUN_START = datetime(2025, 3, 20)

FIRST_TICK = datetime(2025, 2, 11)
LAST_TICK = datetime(2025, 4, 6, 23, 50)

# Events arriving on this day are compared with all previously stored events.
ARRIVAL_DAY = date(2025, 3, 17)
# The first day with a full week of baseline traffic.
FIRST_COMPARABLE_DAY = date(2025, 2, 17)

# Boundaries between the models' training and holdout data.
HOLDOUT_START = date(2025, 3, 24)
LAST_TRAINING_COHORT = date(2025, 3, 9)
FIRST_SCORED_COHORT = date(2025, 3, 17)
LAST_SCORED_COHORT = date(2025, 3, 30)
FORECAST_START = date(2025, 3, 31)

# The event id of the monitor's canary events.
MONITOR_EVENT_ID = "canary-0007"
