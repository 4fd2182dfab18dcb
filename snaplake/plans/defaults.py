"""Default query parameters."""

from datetime import UTC, date, time

YEAR = 2026
MONTH = "2026-06"

# Start, middle and end dates for snapshot comparisons.
EARLIER_DAY = date(2026, 6, 22)
MIDDLE_DAY = date(2026, 6, 23)
LATER_DAY = date(2026, 6, 24)

# Daily load schedule. Files uploaded by the last run time belong to that day's snapshot.
RUN_TIMES = tuple(time(hour, 30, tzinfo=UTC) for hour in (0, 6, 12))
CUTOFF = RUN_TIMES[-1]
